"""Test SimHash grouping against a bitwise reference implementation and a brute-force search."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64

from earshot.llm import queries, simhash
from earshot.llm.bit_planes import find_close_pairs
from tests.compare import physical_plan, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    edge_case_documents,
    reference_connected_components,
    read_corpus_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((int(a) ^ int(b)) % 2**64).bit_count()


def generate_clustered_fingerprints(rng, count):
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(4)]]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(count)
    )
    return np.array(
        [rng.choice(centres) ^ mask for mask in flip_masks], np.uint64
    ).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30])
def test_find_close_pairs_matches_brute_force_within_ranges(rng, radius):
    probes = generate_clustered_fingerprints(rng, 90)
    candidates = generate_clustered_fingerprints(rng, 300)
    starts, ends = np.array([sorted(rng.sample(range(301), 2)) for _ in probes]).T
    actual = [
        pair
        for batch in find_close_pairs(probes, candidates, starts, ends, radius)
        for pair in zip(*batch)
    ]
    candidate_pairs = [(i, j) for i in range(90) for j in range(starts[i], ends[i])]
    assert actual == [
        (i, j)
        for i, j in candidate_pairs
        if hamming_distance(probes[i], candidates[j]) <= radius
    ]


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 4_096), (3, 7), (5, 50), (0, 7)])
def test_spanning_edges_preserve_connected_components(spark, rng, radius, tile_size):
    values = generate_clustered_fingerprints(rng, 400).tolist()
    edges = rows(
        simhash.find_spanning_edges(
            spark.createDataFrame(pa.table({"fingerprint": values})), radius, tile_size
        )
    )
    close_pairs = [
        pair
        for pair in combinations(set(values), 2)
        if hamming_distance(*pair) <= radius
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs)
    assert len(edges) <= 2 * len(values)


def test_skewed_bucket_is_split_to_avoid_quadratic_comparisons(spark, rng):
    band_mask = np.int64(simhash._refine_masks(0, 5)[0])
    values = np.array([rng.getrandbits(63) for _ in range(20_000)]) & ~band_mask
    values[1] = values[0] ^ 0b11100
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": values}))
    levels = list(simhash._candidate_buckets(fingerprints, radius=3, tile_size=16))
    assert len(levels) == 2
    assert (
        max(
            bucket_size
            for level in levels
            for (bucket_size,) in rows(level.select("members"))
        )
        <= 160
    )
    assert (max(values[:2]), min(values[:2])) in rows(
        simhash.find_spanning_edges(fingerprints, tile_size=16)
    )


def test_near_duplicate_groups_match_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_corpus_rows(data_dir, "documents")
    }
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = reference_connected_components(fingerprints, close_pairs)
    result = queries.near_duplicate_groups(spark, data_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert rows(result) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )


def test_edge_case_documents_are_fingerprinted_and_grouped(spark, shuffled_joins):
    docs = edge_case_documents()
    actual = rows(simhash.simhash_groups(create_corpus_df(spark, docs, clashing=True)))
    assert sorted(row[1] % 2**64 for row in actual) == sorted(
        reference_simhash(text) for _, text in docs
    )
    assert [row for row in actual if row[1] == 0] == [
        (None, 0, 0, 4),
        (0, 0, 0, 4),
        (1, 0, 0, 4),
        (2, 0, 0, 4),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = [
        *[(n, "The same  old TEXT again") for n in range(300, 100, -1)],
        (None, "the same old text again"),
    ]
    docs += [(1, "twice the row"), (1, "twice the row"), (1, "another text, same id")]
    docs += [(None, "nameless"), (2, None), (3, "")]
    deduplicated = simhash.drop_near_duplicates(
        create_corpus_df(spark, docs, clashing=True)
    )
    expected_docs = [
        (None, "nameless"),
        (1, "another text, same id"),
        (1, "twice the row"),
        (2, None),
        docs[199],
    ]
    assert rows(deduplicated) == [(*doc, *CONFLICTING_COLUMNS) for doc in expected_docs]


def test_staged_plans_have_no_cross_joins(spark, monkeypatch):
    plans, original_staged = [], simhash.staged

    def record_plan_and_stage(df):
        plans.append(physical_plan(df))
        return original_staged(df)

    monkeypatch.setattr(simhash, "staged", record_plan_and_stage)
    simhash.simhash_groups(
        create_corpus_df(spark, [(1, "one two three"), (2, "four five six")])
    )
    assert plans
    assert [plan for plan in plans if "NestedLoop" in plan or "Cartesian" in plan] == []
