"""Detect benchmark contamination in a corpus, including paraphrased items.

Candidates are generated by comparing every document passage with the benchmark passages by cosine similarity
in a latent space. Passages are also checked against an index of item n-grams, so detecting exact copies never
depends on the similarity score. The item is then aligned word by word with the text around each candidate.
It matches if the longest common subsequence (LCS) covers most of the item, if the LCS covers half of it and
the answer is also present, or if an excerpt appears verbatim.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import chunk_texts, hash_ngrams, concat_ranges, top_bits
from earshot.llm.latent import (
    STRIDE,
    LatentSpace,
    Passages,
    Terms,
    fit_latent_space,
    extract_terms,
)
from earshot.llm.tables import row_key, text_or_empty
from earshot.operators.frames import stack
from earshot.sources.scratch import staged

BLOCK_BYTES = 2 << 20
COSINE_BATCH_SIZE = 1 << 18
PREFILTER_BITS = 20


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a span of text to a benchmark item.

    Attributes:
        min_cosine: Minimum cosine similarity for a candidate passage. Scaled down by the ratio of the vector
            norms when the item's is smaller, since even an exact copy embedded in other text scores no higher.
        min_share: Minimum fraction of the item's words that must appear in order.
        min_share_with_answer: Minimum fraction required when the answer also appears.
        min_words: Minimum LCS length for a match without further evidence. Shorter items match only in full
            and together with their answer, so they never match if they have none. A passage containing this
            many consecutive words of an item, or all of a shorter item, is a candidate regardless of similarity.
        excerpt_words: Number of consecutive item words that count as a match, regardless of item length.
        closing_words: Number of trailing words used as a fallback answer for items that have none.
    """

    min_cosine: float = 0.45
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13
    closing_words: int = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    space: LatentSpace | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Return the best match per document and item: the document id and ``item_id, lcs_share, answer_found, cosine``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. It is processed in blocks of about 2 MB; each block
    is shipped to the tasks and requires another scan of the corpus. ``space`` is fitted on ``docs`` if omitted.

    Matching ignores case and punctuation. Null and empty texts on either side never match. Results are
    deduplicated by document id, document text and item id. Other columns are ignored.
    """
    matches = _match_benchmark(
        docs, benchmark, criteria, space, id_column, text_column, answer_column
    )
    best = matches.groupBy("key", "item_id").agg(
        F.max(F.struct("lcs_share", "answer_found", "cosine")).alias("best")
    )
    return best.select(F.col("key.id").alias(id_column), "item_id", "best.*")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    space: LatentSpace | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Return each input row's id, ``contaminated``, ``n_items`` and max ``lcs_share``. See ``find_contamination``."""
    match_stats = (
        _match_benchmark(
            docs, benchmark, criteria, space, id_column, text_column, answer_column
        )
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("lcs_share").alias("lcs_share"),
        )
    )
    return (
        docs.select(row_key(id_column, text_column).alias("key"))
        .join(match_stats, "key", "left")
        .select(
            F.col("key.id").alias(id_column),
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.zeroifnull("lcs_share").alias("lcs_share"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    space: LatentSpace | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Drop the rows matched by ``find_contamination``, preserving all columns."""
    matches = _match_benchmark(
        docs, benchmark, criteria, space, id_column, text_column, answer_column
    )
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )
    return keyed_docs.join(matches, "key", "left_anti").select("row.*")


def lcs_length(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs each DP row into one integer (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(item)) - 1
    for word_mask in filter(None, map(position_masks.get, text)):
        matched = row & word_mask
        row = (row + matched | row - matched) & full_mask
    return len(item) - row.bit_count()


@dataclass(frozen=True)
class _PhraseIndex:
    """An index of item n-grams: their sorted ``hashes``, each one's ``query`` passage, and the distinct ``lengths``.

    ``sieve`` is a prefilter on the top bits of each hash that lets most document n-grams skip the binary search.
    """

    hashes: np.ndarray
    query: np.ndarray
    lengths: list[int]
    sieve: np.ndarray


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, embedded and indexed for search."""

    item_ids: pa.Array
    items: Terms
    answers: Terms
    queries: Passages
    phrases: _PhraseIndex


def _match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria,
    space: LatentSpace | None,
    id_column: str,
    text_column: str,
    answer_column: str | None,
) -> DataFrame:
    space = space or fit_latent_space(docs, text_column=text_column)
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    answer = text_or_empty(answer_column) if answer_column else F.lit("")
    items = benchmark.select(
        "item_id", text_or_empty("text").alias("text"), answer.alias("answer")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer") + 8)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    schema = (
        f"key {keyed_docs.schema['key'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, "
        "lcs_share double, answer_found boolean, cosine double"
    )

    def search_block(block_index: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), n_blocks) == block_index
        ).toArrow()
        search = partial(
            _search_batches,
            space=space,
            block=_build_benchmark_block(block_items, space, criteria),
            criteria=criteria,
        )
        return staged(keyed_docs.mapInArrow(search, schema))

    return stack(map(search_block, range(n_blocks)))


def _build_benchmark_block(
    items: pa.Table, space: LatentSpace, criteria: MatchCriteria
) -> _BenchmarkBlock:
    item_ids, texts, answers = (column.combine_chunks() for column in items.columns)
    terms = extract_terms(texts)
    answer_terms = extract_terms(answers)
    passages = space.embed(terms)
    can_match = (np.diff(terms.offsets) >= criteria.min_words) | (
        np.diff(answer_terms.offsets) > 0
    )
    queries = Passages(*(field[can_match[passages.text]] for field in passages))
    phrase_index = _index_phrases(
        terms, queries, min(criteria.min_words, criteria.excerpt_words)
    )
    return _BenchmarkBlock(item_ids, terms, answer_terms, queries, phrase_index)


def _index_phrases(terms: Terms, queries: Passages, n_words: int) -> _PhraseIndex:
    """Index the n-grams of length ``n_words`` in items that have queries. Shorter items are indexed whole."""
    items = np.unique(queries.text)
    item_lengths = np.diff(terms.offsets)[items]
    ngram_lengths = np.minimum(item_lengths, max(n_words, 1))
    counts = item_lengths - ngram_lengths + 1
    lengths = np.unique(ngram_lengths).tolist()
    starts = concat_ranges(terms.offsets[items], counts)
    hashes = np.empty(len(starts), np.uint64)
    prefilter = np.zeros(1 << PREFILTER_BITS, bool)
    for length in lengths:
        mask = np.repeat(ngram_lengths == length, counts)
        hashes[mask] = hash_ngrams(terms.hashes, length)[starts[mask]]
    prefilter[top_bits(hashes, PREFILTER_BITS)] = True
    order = np.argsort(hashes)
    return _PhraseIndex(
        hashes[order], _passage_at(queries, starts[order]), lengths, prefilter
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch],
    space: LatentSpace,
    block: _BenchmarkBlock,
    criteria: MatchCriteria,
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_texts(batch["text"])
    ):
        terms = extract_terms(chunk["text"])
        passages, best_matches = space.embed(terms), {}
        for passage, item, cosine in _find_candidates(terms, passages, block, criteria):
            row = passages.text[passage]
            position = passages.first_word[passage] - terms.offsets[row]
            if alignment := _align_item(
                _word_hashes(terms, row), position, block, item, criteria
            ):
                best_matches[row, item] = max(
                    best_matches.get((row, item), ()), (*alignment, cosine)
                )
        if best_matches:
            (row_indices, item_indices), metrics = zip(*best_matches), zip(
                *best_matches.values()
            )
            yield pa.record_batch(
                [
                    chunk["key"].take(list(row_indices)),
                    block.item_ids.take(list(item_indices)),
                    *map(pa.array, metrics),
                ],
                names=["key", "item_id", "lcs_share", "answer_found", "cosine"],
            )


def _find_candidates(
    terms: Terms, passages: Passages, block: _BenchmarkBlock, criteria: MatchCriteria
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(passage, item, cosine)`` for pairs that meet the similarity threshold or share an n-gram."""
    queries, (hit_passages, entry_starts, counts) = block.queries, _find_shared_phrases(
        terms, passages, block.phrases
    )
    n_queries = max(len(queries.text), 1)
    batch_size = max(COSINE_BATCH_SIZE // n_queries, 64)
    for start in range(0, len(passages.text), batch_size):
        batch = slice(start, start + batch_size)
        hits = slice(*np.searchsorted(hit_passages, [start, start + batch_size]))
        cosines = passages.vectors[batch] @ queries.vectors.T
        is_candidate = cosines >= criteria.min_cosine * np.minimum(
            queries.norms / passages.norms[batch, None], 1
        )
        hit_queries = block.phrases.query[
            concat_ranges(entry_starts[hits], counts[hits])
        ]
        is_candidate[
            np.repeat(hit_passages[hits] - start, counts[hits]), hit_queries
        ] = True
        passage, query = np.divmod(np.flatnonzero(is_candidate), n_queries)
        yield from zip(
            (start + passage).tolist(),
            queries.text[query].tolist(),
            cosines[passage, query].tolist(),
        )


def _find_shared_phrases(
    terms: Terms, passages: Passages, phrase_index: _PhraseIndex
) -> np.ndarray:
    """Return one column of (passage, first index entry, entry count) per matching n-gram, sorted by passage."""
    matches = [np.empty((3, 0), np.int64)]
    for length in phrase_index.lengths:
        hashes = hash_ngrams(terms.hashes, length)
        starts = np.flatnonzero(phrase_index.sieve[top_bits(hashes, PREFILTER_BITS)])
        first, end = (
            np.searchsorted(phrase_index.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        within_doc = (
            starts + length
            <= terms.offsets[np.searchsorted(terms.offsets, starts, "right")]
        )
        matches.append(
            np.stack([_passage_at(passages, starts), first, end - first])[
                :, within_doc & (end > first)
            ]
        )
    hits = np.hstack(matches)
    return hits[:, np.argsort(hits[0])]


def _passage_at(passages: Passages, word_indices: np.ndarray) -> np.ndarray:
    return np.searchsorted(passages.first_word, word_indices, "right") - 1


def _align_item(
    text: np.ndarray,
    position: int,
    block: _BenchmarkBlock,
    item: int,
    criteria: MatchCriteria,
) -> tuple[float, bool] | None:
    """Return ``(lcs_share, answer_found)`` if the item matches around the passage at ``position``, else None."""
    item_words = _word_hashes(block.items, item).tolist()
    answer = (
        _word_hashes(block.answers, item).tolist()
        or item_words[-criteria.closing_words :]
    )
    context = text[
        max(position - len(item_words), 0) : position
        + 2 * STRIDE
        + len(item_words)
        + len(answer)
    ].tolist()
    min_share = min(criteria.min_share, criteria.min_share_with_answer)
    min_lcs = max(min(criteria.min_words, len(item_words)), min_share * len(item_words))
    if lcs_length(item_words, context) < min(min_lcs, criteria.excerpt_words):
        return None

    # Widely scattered matches are coincidental, so limit the LCS to a sliding window of twice the item's length.
    starts = range(
        0, max(len(context) - len(item_words), 1), max(len(item_words) // 4, 1)
    )
    best_lcs = max(
        lcs_length(item_words, context[start : start + 2 * len(item_words)])
        for start in starts
    )
    lcs_share = best_lcs / len(item_words)
    answer_found = tuple(answer) in _ngrams(context, len(answer))
    is_paraphrase = best_lcs >= criteria.min_words and lcs_share >= criteria.min_share
    is_quoted = not _ngrams(item_words, criteria.excerpt_words).isdisjoint(
        _ngrams(context, criteria.excerpt_words)
    )
    return (
        (lcs_share, answer_found)
        if is_paraphrase or is_quoted or (answer_found and best_lcs >= min_lcs)
        else None
    )


def _ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


def _word_hashes(terms: Terms, text: int) -> np.ndarray:
    return terms.hashes[terms.offsets[text] : terms.offsets[text + 1]]
