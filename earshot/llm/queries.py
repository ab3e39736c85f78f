"""Queries that run each corpus operator on a full table with production parameters.

``data_dir`` contains ``documents`` (``doc_id, text``), ``labels`` (``doc_id, quality``), ``benchmark``
(``item_id, text``) and ``pages`` (``page_id, url, html``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import (
    bpe,
    decontamination,
    extraction,
    licenses,
    quality,
    secrets,
    sharding,
    simhash,
    training_order,
    urls,
)
from earshot.llm.tables import text_or_empty
from earshot.sources.raw import RawTables
from earshot.sources.scratch import new_scratch_path

# Crawl policy rules, as (action, host, path).
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences that it names or quotes."""
    return licenses.scan_licenses(RawTables(spark, data_dir)["documents"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rejection rules from the labels and apply them to each document."""
    tables = RawTables(spark, data_dir)
    rules = quality.learn_quality_rules(tables["documents"], tables["labels"])
    return quality.assess_quality(tables["documents"], rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a verbatim or paraphrased benchmark item."""
    tables = RawTables(spark, data_dir)
    return decontamination.flag_contamination(tables["documents"], tables["benchmark"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(RawTables(spark, data_dir)["documents"])
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extraction.extract_main_text(
        RawTables(spark, data_dir)["pages"], extraction.get_default_labeller()
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the full regex match spans."""
    docs = RawTables(spark, data_dir)["documents"]
    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secrets.TAGGED_KIND
    )
    counts = [
        (F.size("secrets") - F.size(F.array_remove("secrets.kind", kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind, *_ in secrets.PATTERNS
    ]
    return secrets.scan_secrets(
        docs, secrets.train_tagger(docs), whole_matches=True
    ).select(
        "doc_id",
        *counts,
        F.sha2(secrets.format_spans(pattern_spans), 256).alias("base_sha256"),
        secrets.format_spans(F.col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return the digests of both results."""
    return bpe.round_trip_digests(
        RawTables(spark, data_dir)["documents"], bpe.Tokenizer.load()
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled binary token shards to a new shared directory, and list their sequences."""
    docs = RawTables(spark, data_dir)["documents"]
    return training_order.write_training_shards(
        docs, new_scratch_path(spark), bpe.Tokenizer.load()
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards balanced by row count, returning each document's size and checksum."""
    content = text_or_empty("text").cast("binary")
    manifest = RawTables(spark, data_dir)["documents"].select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(manifest, ["doc_id", "text_crc32", "size"])
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the crawl policy, following redirects and canonical links."""
    verdicts = urls.apply_url_rules(
        RawTables(spark, data_dir)["pages"], urls.create_rule_table(spark, URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "reason", "alias_group"
    )
