"""Salted joins and group aggregates that distribute skewed keys across all tasks.

Each row is assigned a salt bucket (``_lane``) by hashing ``salt_by``, then joined on its key and salt.
The other side is replicated only to the buckets that its key actually uses, so a rare key costs one
row and a hot key one row per bucket. Hot keys do not need to be known in advance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.frames import alias_columns

SALT_BUCKETS_PER_TASK = 4


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per ``key`` and add them to every row. Null keys form one group."""
    salted = _with_salt(df, salt_by)
    groups = (
        salted.groupBy(F.col(key).alias("_group"))
        .agg(*alias_columns(aggregates), F.collect_set("_lane").alias("_lanes"))
        .select("_group", *aggregates, F.explode("_lanes").alias("_group_lane"))
    )
    join_condition = F.col(key).eqNullSafe(F.col("_group")) & (
        F.col("_lane") == F.col("_group_lane")
    )
    return salted.join(groups, join_condition).drop("_lane", "_group", "_group_lane")


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``lookup`` on a salted key. It must have a bounded number of rows per ``key``."""
    salted = _with_salt(df, salt_by)
    replicated_lookup = salted.select(key, "_lane").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_lane"], "left").drop("_lane")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_buckets = SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn("_lane", F.pmod(F.hash(salt_by), F.lit(num_buckets)))
