"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and ``benchmark``
tables. All stages except the last preserve the columns of ``docs``. Each stage's output is materialized as
Parquet in the shared directory, so losing an executor never triggers recomputation of an earlier stage.
Empty input produces empty output at every stage.

Usage: ``spark-submit corpus_pipeline.py INPUT OUTPUT``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import build_session
from earshot.llm import bpe, decontamination, quality, secrets, simhash
from earshot.sources.raw import RawTables
from earshot.sources.scratch import staged


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the fixed and learned quality rules. Rows with null or empty text are dropped."""
    return quality.filter_by_quality(
        docs, quality.learn_quality_rules(docs, RawTables(spark, sf_dir)["labels"])
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates and SimHash near-duplicates, keeping one row with the smallest ID per group."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents without text are kept."""
    return decontamination.drop_contaminated(
        docs, RawTables(spark, sf_dir)["benchmark"]
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if present. Keeps all rows; null text stays null."""
    redacted_df = secrets.redact_secrets(docs, secrets.train_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE, treating null text as empty.

    Replaces ``text`` with ``ids``, ``n_tokens`` and digests of the token IDs and the decoded text.
    """
    return bpe.with_round_trip(docs, bpe.Tokenizer.load()).drop("text")


STAGES = [
    ("quality_rules", filter_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding_and_decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages in order on the ``documents`` table."""
    docs = RawTables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the encoded documents")
    folders = parser.parse_args()
    run(build_session(), folders.input).write.parquet(folders.output)
