"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance comparisons.

The search is exact. Each fingerprint is split into ``radius + 2`` bands. Two fingerprints within the radius
match on at least two full bands, so they share the bucket for that band pair. Identical fingerprints
are deduplicated first. Oversized buckets are recursively split on the bits in which their members
can still differ, while moderately large buckets are split into a few tiles. Each task emits only a spanning
forest of its edges, so large duplicate groups are never sent to a single task or expanded into all pairs.
"""

import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from earshot.llm.arrays import lengths_to_offsets, slice_by_size
from earshot.llm.bit_planes import BITS, find_close_pairs
from earshot.llm.components import connected_components
from earshot.llm.tables import row_key, text_or_empty
from earshot.operators.frames import named_struct, stack
from earshot.operators.lanes import salted_lookup, with_group_aggregates
from earshot.sources.scratch import staged

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42
MATCHING_BANDS = 2
TILE_SIZE = 4_096
HASH_BATCH_SIZE = 1 << 14
FINGERPRINT_BATCH_SIZE = 1 << 18


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` (a signed long), ``component_id`` and ``component_size``.

    Fingerprints are connected if they differ in at most ``radius`` bits. ``component_id`` is the smallest id
    in the connected component, and is null only if all its ids are null. Null texts and texts with no words
    have fingerprint 0, which is matched like any other. Returns one row per input row, including duplicates.
    Other columns are ignored.
    """
    return _assign_components(
        docs, shingle_words, radius, id_column, text_column
    ).select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, with all its columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text.
    """
    components = _assign_components(docs, shingle_words, radius, id_column, text_column)
    canonical_keys = components.filter(F.col("key") == F.col("leader")).select(
        "key", F.lit(True).alias("leads")
    )
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )
    # A single aggregation finds the canonical rows and deduplicates them, so the text is shuffled only once.
    merged = (
        stack([keyed_docs, canonical_keys])
        .groupBy("key")
        .agg(F.first("row", True).alias("row"), F.max("leads").alias("leads"))
    )
    return merged.filter("leads").select("row.*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    Duplicate shingles are counted. Words are split on ASCII whitespace, and only A to Z are lowercased.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_spanning_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``a, b`` that form the same components as all ``fingerprint`` pairs within ``radius``."""
    if not 0 <= radius <= BITS - MATCHING_BANDS:
        raise ValueError(f"radius must be from 0 to {BITS - MATCHING_BANDS}")
    fingerprint_col = F.col("fingerprint")
    n_tiles = F.ceil(F.col("members") / tile_size)
    tile_pairs = (
        stack(
            _candidate_buckets(fingerprints.select(fingerprint_col), radius, tile_size)
        )
        .select(
            "bucket",
            fingerprint_col,
            F.pmod(F.xxhash64(fingerprint_col), n_tiles).alias("tile"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("partner"),
        )
        .groupBy("bucket", F.least("tile", "partner"), F.greatest("tile", "partner"))
        .agg(
            F.collect_list(
                F.when(F.col("tile") <= F.col("partner"), fingerprint_col)
            ).alias("queries"),
            F.collect_list(
                F.when(F.col("tile") >= F.col("partner"), fingerprint_col)
            ).alias("stored"),
        )
    )
    return tile_pairs.select("queries", "stored").mapInArrow(
        partial(_link_tiles, radius=radius), "a long, b long"
    )


def _candidate_buckets(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> Iterator[DataFrame]:
    """For each level, yield the rows of buckets with multiple ``members``, which match on the ``fixed`` bits.

    Tiling replicates a row once per tile and splitting once per band pair, so the cheaper option is used.
    Each split fixes more bits, so the radius, not the data, bounds the number of levels and of masks
    collected and inlined in the query plan. The defaults give at most four levels and 10,000 masks.
    """
    fingerprint_col = F.col("fingerprint")
    fixed = F.col("fixed")
    n_bands = radius + MATCHING_BANDS
    is_splittable = F.bit_count(fixed) <= BITS - n_bands
    needs_split = is_splittable & (
        F.col("members") > tile_size * math.comb(n_bands, MATCHING_BANDS)
    )
    to_split, masks = fingerprints.withColumn("fixed", F.lit(0)), [0]
    while masks:
        refinements_json = json.dumps(
            {mask: _refine_masks(mask, n_bands) for mask in masks}
        )
        refined_masks = F.from_json(
            F.lit(refinements_json), "map<string, array<long>>"
        )[fixed.cast("string")]
        bucketed = (
            to_split.distinct()
            .select(fingerprint_col, F.explode(refined_masks).alias("fixed"))
            .withColumn("bucket", F.xxhash64(fixed, fingerprint_col.bitwiseAND(fixed)))
        )
        with_counts = with_group_aggregates(
            bucketed, "bucket", "fingerprint", members=F.count("*")
        )
        candidates = staged(with_counts.filter(F.col("members") > 1))
        yield candidates.filter(~needs_split)
        to_split = candidates.filter(needs_split).select(fingerprint_col, fixed)
        masks = [row.fixed for row in to_split.select(fixed).distinct().collect()]


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, id_column: str, text_column: str
) -> DataFrame:
    fingerprints = staged(
        docs.select(
            row_key(id_column, text_column).alias("key"),
            fingerprint(text_or_empty(text_column), shingle_words).alias("fingerprint"),
        )
    )
    roots = connected_components(
        find_spanning_edges(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = salted_lookup(fingerprints, roots, "fingerprint", "key").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    sort_key = named_struct(unnamed=F.col("key.id").isNull(), key=F.col("key"))
    return with_group_aggregates(
        with_roots,
        "root",
        "key",
        leader=F.min(sort_key)["key"],
        component_size=F.count("*"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _refine_masks(fixed: int, n_bands: int) -> list[int]:
    """Extend ``fixed`` with each band combination of the free bits. Bands are interleaved so scans exit early."""
    signed_bits = [*(1 << bit for bit in range(BITS - 1)), -1 << BITS - 1]
    free_bits = [bit for bit in signed_bits if not fixed & bit]
    bands = [sum(free_bits[band::n_bands]) for band in range(n_bands)]
    return [
        fixed | sum(selected_bands)
        for selected_bands in combinations(bands, MATCHING_BANDS)
    ]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_queries, n_candidates = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        for chunk in slice_by_size(n_queries + n_candidates, FINGERPRINT_BATCH_SIZE):
            queries, candidates = (
                column[chunk].flatten().to_numpy() for column in batch.columns
            )
            offsets = lengths_to_offsets(n_candidates[chunk])
            starts = np.repeat(offsets[:-1], n_queries[chunk])
            ends = np.repeat(offsets[1:], n_queries[chunk])
            nodes, node_indices = np.unique(
                np.concatenate([queries, candidates]), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for query_indices, match_indices in find_close_pairs(
                queries, candidates, starts, ends, radius
            ):
                roots = _union_pairs(
                    roots,
                    node_indices[query_indices],
                    node_indices[len(queries) + match_indices],
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach roots to smaller ones and compress paths until each pair shares a root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
