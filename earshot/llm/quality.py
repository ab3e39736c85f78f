"""Quality filtering on text statistics: two fixed rules, followed by a decision list learned from labels."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import divide_or_zero
from earshot.llm.decision_list import DecisionList, learn_decision_list
from earshot.llm.tables import bounded_sample, evaluate_once, text_or_empty
from earshot.operators.frames import explode_structs, named_struct
from earshot.sources.scratch import staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_EXAMPLES = 20_000

# Ratio features available to the rules, as (numerator, denominator) columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*RATIOS, "n_words")


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DecisionList:
    """Learn rejection rules from ``labels``, where 0 or false marks a low-quality document.

    Samples at most ``max_examples`` labels by id hash. Null labels, unmatched ids and documents that fail
    the fixed rules are ignored. Duplicate labels count once, and conflicting labels count once each.
    If no labels are usable, returns an empty decision list that rejects nothing.
    """
    valid = labels.select(
        F.col(id_column).alias("id"),
        (~F.col(label_column).cast("boolean")).alias("junk"),
    ).dropna()
    sampled = F.broadcast(bounded_sample(valid, max_examples, "id"))
    labelled = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).join(sampled, "id")
    examples = _with_statistics(labelled, "text", F.col("junk")).filter(
        ~F.col("base_failed")
    )
    return learn_decision_list(
        staged(examples.select("junk", *FEATURES)), FEATURES, "junk"
    )


def assess_quality(
    docs: DataFrame,
    rules: DecisionList,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``text_statistics`` fields, ``RATIOS`` and quality check results.

    ``base_failed`` flags texts with fewer than 10 words or with over 20% of their words in repeated 5-grams.
    ``rule`` is the first matching learned rule, and ``kept`` is true if neither applies. Null text is treated
    as empty: all its statistics are 0 and it is rejected. Rows are evaluated independently, without a shuffle,
    so null and duplicate ids are allowed. Other columns are ignored.
    """
    return _apply_quality_rules(docs, rules, text_column, F.col(id_column))


def filter_by_quality(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns regardless of their names."""
    return (
        _apply_quality_rules(docs, rules, text_column, F.struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )


def text_statistics(text: Column) -> Column:
    """Compute a struct of counts over the full text, splitting words on ASCII whitespace.

    The fields are ``n_words``, ``n_distinct_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_non_letters``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (those duplicating an
    earlier line) and ``n_repeat_words`` (words in a 5-gram that occurs more than once).
    """

    def build_stats(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return named_struct(
            **{name: count.cast("long") for name, count in fields.items()}
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(all_lines, lambda lines: build_stats(words, lines)),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent.

    The first pass sorts integers that pack a hash into the high bits and the start index into the low bits.
    Only the few candidates with a duplicate hash are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return named_struct(text=F.concat_ws(" ", *get_ngram(start)), start=start)

    def count_words(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda acc, x: acc + x)

    all_starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    candidates = _find_duplicates(
        F.transform(all_starts, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    dups = _find_duplicates(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["text"]
    )
    return F.when(
        F.size(words) > WINDOW_WORDS,
        evaluate_once(F.sort_array(dups["start"]), count_words),
    ).otherwise(0)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all array elements with a duplicate ``key``. The elements must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def key_at(index: Column) -> Column:
            return key(F.get(sorted_values, index))

        return F.filter(
            sorted_values,
            lambda value, index: key(value).isin(key_at(index - 1), key_at(index + 1)),
        )

    return evaluate_once(F.sort_array(values), keep_adjacent_duplicates)


def _with_statistics(
    docs: DataFrame, text_column: str, passthrough: Column
) -> DataFrame:
    """Select ``passthrough`` and the text statistics, using a generator so later filters cannot recompute them."""
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    ratios = {
        name: divide_or_zero(numerator, denominator)
        for name, (numerator, denominator) in RATIOS.items()
    }
    stats = docs.select(
        passthrough, explode_structs(text_statistics(text_or_empty(text_column)))
    )
    return stats.withColumns({**ratios, "base_failed": too_short | too_repetitive})


def _apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text_column: str, passthrough: Column
) -> DataFrame:
    return (
        _with_statistics(docs, text_column, passthrough)
        .withColumn("rule", rules.first_match())
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )
