"""Exact session counts over the full history, with bounded task sizes.

Nearly every row is a distinct session, so a plain distinct count holds a whole input split in a hash
table, and then all the shuffle partitions that Spark has coalesced into one task. These operators
repartition before aggregating instead, with a partition count proportional to the row count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.operators.activity import filter_timestamped_sessions
from earshot.operators.frames import alias_columns, stack
from earshot.operators.lanes import SALT_BUCKETS_PER_TASK
from earshot.operators.skew import collect_hot_key_shares

ROWS_PER_TASK = 500_000


class SkewProfile(NamedTuple):
    """The task count for a sessions table, and the hashes of hot sessions that would overload a task."""

    tasks: int
    heavy: Sequence[int] = ()


def profile_skew(sessions: DataFrame) -> SkewProfile:
    """Profile the size and key skew of raw or normalized sessions. This affects partitioning, never results."""
    row_count = sessions.count()
    rows_per_bucket = ROWS_PER_TASK / SALT_BUCKETS_PER_TASK
    shares = (
        collect_hot_key_shares(
            sessions.select(_session_hash().alias("session")), "session"
        )
        if row_count > rows_per_bucket
        else {}
    )
    return SkewProfile(
        tasks=max(
            math.ceil(row_count / ROWS_PER_TASK),
            sessions.sparkSession.sparkContext.defaultParallelism,
        ),
        heavy=[
            session_hash
            for session_hash, share in shares.items()
            if share * row_count > rows_per_bucket
        ],
    )


def salt_sessions(
    sessions: DataFrame, period: Column, sizing: SkewProfile
) -> DataFrame:
    """Return timestamped rows as ``period, customer_id, session_id, rows, lane``, partitioned by customer and salt.

    All rows of a session share a salt bucket (``lane``), while a hot customer is spread across all buckets.
    Only hot sessions are pre-aggregated by period before the shuffle; for all others, ``rows`` is 1.
    """
    session_keys = filter_timestamped_sessions(sessions).select(
        period, "customer_id", "session_id"
    )
    weighted = session_keys.withColumn("rows", F.lit(1))
    if sizing.heavy:
        is_hot = _session_hash().isin(*sizing.heavy)
        hot_counts = (
            session_keys.filter(is_hot)
            .groupBy(*session_keys.columns)
            .agg(F.count("*").alias("rows"))
        )
        weighted = stack([weighted.filter(~is_hot), hot_counts])
    salt = F.pmod(F.hash("session_id"), F.lit(SALT_BUCKETS_PER_TASK * sizing.tasks))
    return weighted.repartition(sizing.tasks, "customer_id", salt).withColumn(
        "lane", salt
    )


def count_sessions(
    sessions: DataFrame,
    period: Column,
    sizing: SkewProfile | None = None,
    by_customer: bool = False,
) -> DataFrame:
    """Count ``rows``, ``rows_with_id`` and distinct ``sessions`` per ``period`` and ``customer_id``.

    ``sizing`` defaults to :func:`profile_skew`. With ``by_customer``, the result is partitioned by customer,
    which avoids a downstream shuffle. This suits days or weeks, where even a hot customer has few rows.
    """
    sizing = sizing or profile_skew(sessions)
    salted = salt_sessions(sessions, period, sizing)
    keys = salted.columns[:2]
    aggregates = {
        "rows": F.sum("rows"),
        "rows_with_id": F.sum(F.when(F.col("session_id").isNotNull(), F.col("rows"))),
        "sessions": F.count("session_id"),
    }
    return (
        salted.groupBy(*keys, "lane", "session_id")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*keys, "lane")
        .agg(*alias_columns(aggregates))
        .repartition(sizing.tasks, *(["customer_id"] if by_customer else keys))
        .groupBy(*keys)
        .agg(*[total(name).alias(name) for name in aggregates])
    )


def _session_hash() -> Column:
    return F.xxhash64("customer_id", "session_id")
