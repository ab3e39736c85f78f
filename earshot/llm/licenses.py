"""Detect licence notices with an exact set-containment join between text blocks and templates.

A block matches a template if it contains at least ``threshold`` of the template's distinct words. Both
token lists are sorted by ascending corpus frequency. If they share ``needed`` tokens, their first
common token is followed by at least ``needed - 1`` more in each list. The join therefore indexes only a
template's first few tokens (prefix filter), and skips blocks with too few tokens (length filter) and
hits too close to the end of a block (positional filter). The remaining candidates are verified exactly.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from earshot.llm.tables import ascii_lower, evaluate_once, row_key, text_or_empty
from earshot.operators.frames import select_constants, explode_structs, named_struct
from earshot.sources.scratch import staged

# Digits, lowercase letters and all non-ASCII characters. Java matches this much faster than the negated equivalent.
WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"
# A blank line, or a line break after the end of a sentence. Wrapped lines stay in the same block.
BLOCK_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
CONTAINMENT_THRESHOLD = 0.9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Label each document with the licences found by phrase or template matching.

    The result contains the id; ``n_words``; ``n_base``, the number of occurrences of ``phrases``;
    ``first_word`` and ``last_word``, the zero-based word offsets of the first and last occurrence;
    ``base_labels``, the phrase labels; ``labels``, the union of phrase and template labels; and ``score``,
    the highest containment, or 1 for a phrase match. Labels are deduplicated, sorted and comma-separated.
    Within a family, a block gets the label with the highest containment, with ties broken by the largest
    overlap, then by the label that sorts last.

    Null or empty text yields zero words, null offsets, empty labels and a score of 0. There is one output row
    per input row, even if ids are null or duplicated; other columns are ignored.
    """
    vocabulary = _build_validated_vocabulary(templates, threshold)
    tokenized = _tokenize_documents(docs, vocabulary, phrases, id_column, text_column)
    ranking_key = F.struct("containment", "overlap", "label")
    template_matches = (
        _find_template_matches(tokenized, vocabulary, templates, threshold)
        .groupBy("key", "block", "family")
        .agg(F.max(ranking_key).alias("best"))
        .groupBy("key")
        .agg(
            F.collect_set("best.label").alias("quoted"),
            F.max("best.containment").alias("containment"),
        )
    )
    phrase_stats = tokenized.select(
        "key",
        F.col("n_words").cast("long"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.array_distinct("places.label").alias("named"),
    )
    return phrase_stats.join(template_matches, "key", "left").select(
        F.col("key.id").alias(id_column),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.sort_array("named"), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union("named", F.coalesce("quoted", "named"))), ","
        ).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0)
        .otherwise(F.zeroifnull("containment"))
        .alias("score"),
    )


def match_templates(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every block-template pair that meets the containment threshold.

    The result contains the id and ``block, template, label, overlap, containment``. Block and template
    indices are zero-based. Null texts and templates without words never match, and rows with the same
    id and text are deduplicated.
    """
    vocabulary = _build_validated_vocabulary(templates, threshold)
    tokenized = _tokenize_documents(docs, vocabulary, {}, id_column, text_column)
    return (
        _find_template_matches(tokenized, vocabulary, templates, threshold)
        .distinct()
        .select(
            F.col("key.id").alias(id_column),
            "block",
            "template",
            "label",
            "overlap",
            "containment",
        )
    )


def _build_validated_vocabulary(
    templates: Sequence[LicenseTemplate], threshold: float
) -> list[str]:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_string(template.text)}
    )
    if not vocabulary:
        raise ValueError("At least one template must have a word")
    return vocabulary


def _tokenize_documents(
    docs: DataFrame,
    vocabulary: Sequence[str],
    phrases: Mapping[str, str],
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Tokenize each text once and materialise ``key, n_words``, phrase matches (``places``) and encoded ``blocks``."""

    def summarize_blocks(blocks: Column) -> Column:
        # Block breaks never split a word, so flattening the blocks gives the words of the full text.
        tokens = F.transform(blocks, lambda words: _block_tokens(words, vocabulary))
        return evaluate_once(
            F.flatten(blocks),
            lambda words: named_struct(
                n_words=F.size(words),
                places=_find_phrase_occurrences(words, phrases),
                blocks=tokens,
            ),
        )

    words_by_block = F.transform(
        F.split(text_or_empty(text_column), BLOCK_BREAK_PATTERN), _tokenize_column
    )
    return staged(
        docs.select(
            row_key(id_column, text_column).alias("key"),
            explode_structs(evaluate_once(words_by_block, summarize_blocks)),
        )
    )


def _find_template_matches(
    tokenized: DataFrame,
    vocabulary: Sequence[str],
    templates: Sequence[LicenseTemplate],
    threshold: float,
) -> DataFrame:
    word_sets = [set(_tokenize_string(template.text)) for template in templates]
    blocks = tokenized.select("key", F.posexplode("blocks").alias("block", "tokens"))
    ranks = _ranks_by_frequency(blocks, len(vocabulary))
    rank_by_word = dict(zip(vocabulary, ranks))
    required_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(words)) for words in word_sets
    ]
    entries = [
        named_struct(
            template=template_id,
            label=template.label,
            family=template.family or template.label,
            needed=required_overlaps[template_id],
            wanted=_int_array_literal(
                sorted(rank_by_word[word] for word in word_sets[template_id])
            ),
        )
        for template_id, template in enumerate(templates)
        if required_overlaps[template_id]
    ]
    prefix_index = select_constants(
        tokenized.sparkSession, explode_structs(*entries)
    ).withColumn("token", F.explode(_prefix("wanted", F.col("needed"))))

    min_overlap = min(filter(None, required_overlaps))
    rank_table = _int_array_literal(ranks)
    probes = (
        blocks.filter(F.size("tokens") >= min_overlap)
        .withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: F.get(rank_table, token))),
        )
        .select(
            "*",
            F.posexplode(_prefix("tokens", F.lit(min_overlap))).alias(
                "position", "token"
            ),
        )
    )
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    # The index is small enough to broadcast: at most one row per word of each template.
    candidates = probes.join(F.broadcast(prefix_index), "token").filter(
        length_filter & positional_filter
    )
    # A pair can join on several tokens. Keep only the row for its first common token to deduplicate without a shuffle.
    common = F.array_intersect("tokens", "wanted")
    return candidates.filter(
        (F.array_min(common) == F.col("token")) & (F.size(common) >= F.col("needed"))
    ).select(
        "key",
        "block",
        "template",
        "label",
        "family",
        F.size(common).alias("overlap"),
        (F.size(common) / F.size("wanted")).alias("containment"),
    )


def _block_tokens(words: Column, vocabulary: Sequence[str]) -> Column:
    """Encode a block's distinct words as ``vocabulary`` indices. Other words cannot add overlap and are dropped."""
    known_words = F.array_distinct(F.filter(words, lambda word: word.isin(*vocabulary)))
    vocabulary_array = F.split(F.lit(" ".join(vocabulary)), " ")
    return F.transform(
        known_words,
        lambda word: F.array_position(vocabulary_array, word).cast("int") - 1,
    )


def _ranks_by_frequency(blocks: DataFrame, vocabulary_size: int) -> list[int]:
    """Rank each token by the number of blocks in the corpus that contain it, rarest first."""
    counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        range(vocabulary_size), key=lambda token: counts.get(token, 0)
    )
    return sorted(range(vocabulary_size), key=tokens_by_frequency.__getitem__)


def _prefix(tokens_column: str, needed: Column) -> Column:
    return F.slice(tokens_column, 1, F.size(tokens_column) - needed + 1)


def _find_phrase_occurrences(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the ``start`` offset and ``label`` of every phrase occurrence."""

    def find_occurrences(phrase_words: list[str], label: str) -> Column:
        def match_at(_: Column, start: Column) -> Column:
            word_matches = [
                F.get(words, start + offset) == word
                for offset, word in enumerate(phrase_words)
            ]
            return F.when(
                reduce(and_, word_matches), named_struct(start=start, label=label)
            )

        return F.when(
            F.array_contains(words, phrase_words[-1]),
            F.array_compact(F.transform(words, match_at)),
        )

    empty_array = F.array().cast("array<struct<start: int, label: string>>")
    matches = [
        find_occurrences(phrase_words, label)
        for phrase, label in phrases.items()
        if (phrase_words := _tokenize_string(phrase))
    ]
    return F.flatten(F.array_compact(F.array(empty_array, *matches)))


def _tokenize_column(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def _tokenize_string(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _int_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")
