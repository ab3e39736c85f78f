"""Deduplicate raw records and quarantine invalid rows instead of dropping them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.activity import valid_duration
from earshot.operators.timestamps import START

# Columns compared, in order, to select the latest subscription version. Higher values take
# precedence, and nulls sort lowest.
VERSION_ORDER = (
    "updated_at",
    "effective_end_date",
    "status",
    "subscription_type",
    "amount_paid",
    "effective_start_date",
    "customer_id",
)


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each session's valid records into one row, with the record count in ``n_copies``."""
    return (
        sessions.filter(_session_rejection_reason().isNull())
        .groupBy("customer_id", "session_id")
        .agg(
            F.min(START).alias(START),
            F.max(valid_duration()).alias("duration_seconds"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.count("*").alias("n_copies"),
        )
    )


def get_rejected_sessions(sessions: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`deduplicate_sessions`, with a ``reason`` column."""
    return sessions.withColumn("reason", _session_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_latest_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return the latest version of each ``subscription_id``, regardless of input row order."""
    return (
        subscriptions.filter(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(
            F.max_by(F.struct(*subscriptions.columns), F.struct(*VERSION_ORDER)).alias(
                "winner"
            )
        )
        .select("winner.*")
    )


def get_rejected_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`get_latest_subscriptions`, with a ``reason`` column."""
    rejected = subscriptions.filter(F.col("subscription_id").isNull())
    return rejected.withColumn("reason", F.lit("no subscription id"))


def _session_rejection_reason() -> Column:
    return F.when(F.col("session_id").isNull(), "no session id").when(
        F.col(START).isNull(), "no start time"
    )
