"""Test connected components, sampling and word hashing against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.arrays import find_words, hash_spans, slice_by_size
from earshot.llm.components import connected_components
from earshot.llm.tables import bounded_sample
from tests.compare import rows
from tests.llm.corpus import reference_connected_components


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark, rng):
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, n) for n in range(500, 700)],
        (1, 2),
        (2, 1),
        (1, 2),
        (3, 3),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame([*edges, (None, 1), (4, None)], "a long, b long")
    assert rows(connected_components(edges_df)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        rows(bounded_sample(spark.range(0, 5_000, numPartitions=n), 50, "id"))
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert len(single_partition) == 50


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab1 é.\n", max_size=60)))
def test_hashes_match_iff_words_are_equal(texts):
    spans = find_words(pa.array(texts, pa.string()))
    words = [
        spans.data[start:end].decode() for start, end in zip(spans.starts, spans.ends)
    ]
    words_by_text = [
        words[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])
    ]
    assert words_by_text == [re.findall(r"\w+", text or "") for text in texts]
    hashes = hash_spans(spans.data, spans.starts, spans.ends).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_oversized_item_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
