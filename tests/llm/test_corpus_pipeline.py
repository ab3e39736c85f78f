"""Test the pipeline on a synthetic corpus with one case per stage, and every query on empty tables."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from earshot.llm import queries
from tests.compare import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    generate_text,
    token_digests,
    write_corpus,
)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, tokenizer, rng, tmp_path
):
    clean_docs = [(n, generate_text(rng, 120)) for n in range(30)]
    benchmark_item = generate_text(rng, 30)
    low_quality_docs = [
        (n, generate_text(rng, 120).replace(" ", "### ")) for n in range(30, 45)
    ]
    secret_template = generate_text(rng, 60) + " password: {} " + generate_text(rng, 60)
    docs_to_drop = [
        (50, None),
        (51, clean_docs[0][1].replace(" ", "  ")),
        clean_docs[1],
        (52, f"{generate_text(rng, 80)} {benchmark_item}"),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *clean_docs,
            *low_quality_docs,
            *docs_to_drop,
            (53, secret_template.format("made-up-4711")),
        ],
        labels=[(n, int(n < 30)) for n in range(10, 40)],
        benchmark=[(1, benchmark_item)],
    )
    expected = [*clean_docs, (53, secret_template.format("[SECRET]"))]
    encoded = tokenizer.encode(pa.array([text for _, text in expected]))
    assert rows(corpus_pipeline.run(spark, data_dir)) == [
        (doc_id, ids, *token_digests(ids, decoded))
        for (doc_id, _), ids, decoded in zip(
            expected, encoded.to_pylist(), tokenizer.decode(encoded).to_pylist()
        )
    ]


def test_redaction_updates_char_count_and_preserves_columns(spark, empty_corpus):
    docs_df = create_corpus_df(
        spark, [(1, "token=made-up-4711"), (None, None)], clashing=True
    ).withColumn("n_chars", F.lit(18))
    assert rows(corpus_pipeline.redact_secrets(spark, docs_df, empty_corpus)) == [
        (None, None, *CONFLICTING_COLUMNS, 18),
        (1, "token=[SECRET]", *CONFLICTING_COLUMNS, 14),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.quality_verdicts,
        queries.benchmark_contamination,
        queries.near_duplicate_groups,
        queries.page_texts,
        queries.secret_scan,
        queries.token_round_trip,
        queries.training_sequences,
        queries.document_shards,
        queries.url_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
