"""Hot key detection and salted joins that avoid straggler tasks on skewed data."""

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_MERGERS = 256
HOT_KEY_MIN_SHARE = 0.001
SALT_BUCKETS_PER_TASK = 8


def estimate_hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Estimate which keys account for at least ``min_share`` of the rows with a non-null key.

    Returns ``key, estimated_rows, total_rows``. Every key at or above ``min_share`` is included, and
    none below half of it. The estimation error is less than ``min_share / 4`` of the total. Each task
    builds one fixed-size frequent-items sketch, so no input rows are shuffled.
    """
    # A sketch that tracks k items has an error of less than 3.5 / k of the total.
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    max_hot_keys = F.lit(math.ceil(2 / min_share))
    merged = (
        df.filter(F.col(key).isNotNull())
        .select(key, (F.spark_partition_id() % SKETCH_MERGERS).alias("merger"))
        .groupBy("merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(key), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit(True))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_hot_keys
    )
    return (
        merged.select(F.inline(frequent_items), "total_rows")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        .select(
            F.col("item").alias(key),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def collect_hot_key_shares(
    df: DataFrame, key: str, min_share: float = HOT_KEY_MIN_SHARE
) -> dict[object, float]:
    """Collect each hot key's estimated share of the rows. Returns at most ``2 / min_share`` entries."""
    return {
        value: count / total
        for value, count, total in estimate_hot_keys(df, key, min_share).collect()
    }


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_key_shares: Mapping[object, float],
    how: str = "inner",
    condition: Column | bool = True,
) -> DataFrame:
    """Join on ``key`` and ``condition``, salting the null and hot keys of ``facts`` across many tasks.

    A hot key gets salt buckets in proportion to its share, and its lookup rows are replicated to each,
    so replication scales with the task count rather than the data volume. The salt is a hash of a row's
    values and input partition ID. It is therefore deterministic across task retries, and even exact
    duplicates stay as distributed as they were in the input.

    Inner and left joins match the unsalted result for any ``hot_key_shares``. A ``right`` join emits an
    unmatched row for every bucket without a match, so only use it before an aggregate that ignores those.
    """
    total_buckets = SALT_BUCKETS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = _salt_bucket_count(F.col(key), hot_key_shares, total_buckets)
    salt = F.hash(F.spark_partition_id(), *facts.columns)
    salted = facts.withColumn(
        "_lane",
        F.pmod(salt, F.when(F.col(key).isNull(), total_buckets).otherwise(num_buckets)),
    )
    lookup_salt = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    replicated_lookup = lookup.withColumn(
        "_lookup_lane", lookup_salt
    ).withColumnRenamed(key, "_lookup_key")
    keys_match = (F.col(key) == F.col("_lookup_key")) & (
        F.col("_lane") == F.col("_lookup_lane")
    )
    joined = salted.join(replicated_lookup, keys_match & condition, how)
    if how == "right":
        joined = joined.withColumn(key, F.col("_lookup_key"))
    return joined.drop("_lane", "_lookup_lane", "_lookup_key")


def _salt_bucket_count(
    key: Column, hot_key_shares: Mapping[object, float], total_buckets: int
) -> Column:
    """Return a key's share of the salt buckets, rounded up to a power of two to need few ``isin`` checks."""
    keys_by_bucket_count = defaultdict(list)
    for value, share in hot_key_shares.items():
        if share * total_buckets > 1:
            keys_by_bucket_count[
                2 ** math.ceil(math.log2(share * total_buckets))
            ].append(value)
    return F.coalesce(
        *[
            F.when(key.isin(keys), count)
            for count, keys in keys_by_bucket_count.items()
        ],
        F.lit(1)
    )
