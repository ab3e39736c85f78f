"""Test the Feistel permutation, row sharding and binary token shards."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from earshot.llm import queries, sharding, training_order
from earshot.llm.feistel import FeistelPermutation
from tests.compare import ordered_rows, physical_plan, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_corpus_rows,
)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1_025, 9_901])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=2**40)
    permuted_df = spark.range(size).withColumn("place", permutation.apply(F.col("id")))
    ids, positions, restored_ids = zip(
        *rows(permuted_df.withColumn("back", permutation.invert(F.col("place"))))
    )
    assert tuple(sorted(positions)) == restored_ids == ids


def test_permutation_is_uncorrelated_across_adjacent_ids_and_seeds(spark):
    permuted_columns = [
        FeistelPermutation(20_000, seed).apply(F.col("id")).alias(f"seed{seed}")
        for seed in (1, 2)
    ]
    ids, first, second = np.array(
        rows(spark.range(20_000).select("id", *permuted_columns))
    ).T
    assert (
        np.abs(np.corrcoef([ids, first, second, np.roll(first, 1)]) - np.eye(4)).max()
        < 0.03
    )


def test_shards_are_balanced_and_contiguous_regardless_of_partitioning(
    spark, shuffled_joins
):
    docs = [*edge_case_documents(), *[(1, "copy")] * 40]
    docs_df = create_corpus_df(spark, docs, clashing=True).withColumn(
        "slot", F.lit("old")
    )
    single_partition, multi_partition = (
        rows(
            sharding.assign_shards(
                docs_df.repartition(n), ["doc_id", "text", "a.b"], shards=4
            )
        )
        for n in (1, 6)
    )
    assert single_partition == multi_partition
    assert sorted((shard, slot) for *_, slot, shard in single_partition) == sorted(
        (n % 4, n // 4) for n in range(54)
    )
    assert Counter(row[:-2] for row in single_partition) == Counter(
        (*doc, *CONFLICTING_COLUMNS) for doc in docs
    )


def test_written_shards_are_in_slot_order(spark, shuffled_joins, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(spark.range(100), ["id"], shards=3),
        str(tmp_path / "out"),
    )
    part_files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(33))


def test_shard_index_covers_every_document(spark, sample):
    index_df = queries.document_shards(spark, sample)
    contents = [
        (doc_id, text.encode())
        for doc_id, text in read_corpus_rows(sample, "documents")
    ]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in contents
    ]
    assert [row[:4] for row in rows(index_df)] == sorted(expected)
    assert not re.search("Python|Arrow", physical_plan(index_df))


@pytest.fixture
def write(spark, tokenizer, tmp_path):
    def write_shards(docs_df, dir_name, **options):
        output_dir = str(tmp_path / dir_name)
        return output_dir, training_order.write_training_shards(
            docs_df, output_dir, tokenizer, 50, 64, **options
        )

    return write_shards


def test_token_shards_round_trip_all_documents(
    spark, tokenizer, write, tmp_path, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(training_order, "CHUNK_BYTES", 300)
    docs = edge_case_documents()
    output_dir, index_df = write(
        create_corpus_df(spark, docs, clashing=True), "token shards"
    )
    manifest = training_order.read_manifest(output_dir)
    entries = index_df.orderBy("sequence").collect()
    sequences = list(training_order.read_sequences(output_dir))
    slots = [entry.slot for entry in entries]
    assert sorted(slots) == list(range(manifest.n_sequences)) != slots

    stream = np.concatenate(
        [sequences[entry.slot][: entry.n_tokens] for entry in entries]
    )
    tokens_by_doc = np.split(stream, np.flatnonzero(stream == manifest.separator) + 1)[
        :-1
    ]
    doc_ids = [
        doc_id
        for entry in entries
        for doc_id in entry.doc_ids[
            : np.count_nonzero(
                sequences[entry.slot][: entry.n_tokens] == manifest.separator
            )
        ]
    ]
    encoded = tokenizer.encode(pa.array([text for _, text in docs])).to_pylist()
    assert Counter(
        (doc_id, *tokens[:-1]) for doc_id, tokens in zip(doc_ids, tokens_by_doc)
    ) == Counter((doc_id, *ids) for (doc_id, _), ids in zip(docs, encoded))
    for entry in entries:
        content = (
            tmp_path / "token shards" / training_order.shard_name(entry.shard)
        ).read_bytes()
        assert (
            zlib.crc32(content[entry.byte_offset :][: manifest.stride]) == entry.crc32
        )
    for start_slot in (1, 64, 130, manifest.n_sequences):
        assert [
            row.tolist()
            for row in training_order.read_sequences(output_dir, start_slot)
        ] == [row.tolist() for row in sequences[start_slot:]]


def test_seed_determines_order_and_existing_output_is_not_overwritten(
    spark, rng, write
):
    docs_df = create_corpus_df(spark, [(n, generate_text(rng, 30)) for n in range(40)])
    index_dfs = [
        write(docs_df, dir_name, seed=seed)[1]
        for dir_name, seed in zip("abc", (1, 1, 2))
    ]
    baseline, same_seed, different_seed = (
        ordered_rows(index_df.orderBy("slot")) for index_df in index_dfs
    )
    assert baseline == same_seed != different_seed
    with pytest.raises(FileExistsError):
        write(docs_df, "a")


def test_token_stream_is_ordered_by_doc_id_regardless_of_partitioning(
    spark, rng, tokenizer, write, shuffled_joins
):
    docs = [
        *[(n, generate_text(rng, rng.randrange(60))) for n in range(80)],
        *[(80, "the same row")] * 40,
    ]
    docs_df = create_corpus_df(spark, rng.sample(docs, len(docs)))
    (single_partition_dir, index_df), (multi_partition_dir, _) = (
        write(docs_df.repartition(n), f"in [{n}] parts") for n in (1, 7)
    )
    sequences = np.stack(list(training_order.read_sequences(single_partition_dir)))
    assert np.array_equal(
        sequences, np.stack(list(training_order.read_sequences(multi_partition_dir)))
    )

    manifest = training_order.read_manifest(single_partition_dir)
    encoded = tokenizer.encode(pa.array([text for _, text in docs])).to_pylist()
    expected = [token for ids in encoded for token in (*ids, manifest.separator)]
    stream = (
        sequences[[slot for _, slot in rows(index_df.select("sequence", "slot"))]]
        .ravel()
        .tolist()
    )
    assert manifest.n_tokens == len(expected)
    assert stream == expected + [manifest.separator] * (
        -len(expected) % manifest.sequence_length
    )
    doc_spans = pq.read_table(
        f"{multi_partition_dir}/{training_order.DOCUMENTS}"
    ).to_pylist()
    assert len({span["first_token"] for span in doc_spans}) == len(docs)
    for span in doc_spans:
        assert (
            stream[span["first_token"] :][: span["n_tokens"] - 1]
            == encoded[span["doc_id"]]
        )


def test_rejects_input_that_changes_between_passes(spark, write):
    nondeterministic_text = F.regexp_replace(
        F.expr("reflect('java.util.UUID', 'randomUUID')"), "[a-f-]", ""
    )
    docs_df = spark.range(0, 2_000, numPartitions=4).select(
        F.col("id").alias("doc_id"), nondeterministic_text.alias("text")
    )
    with pytest.raises(PythonException, match="changed between counting and packing"):
        write(docs_df, "fickle")
