"""Listening activity metrics computed from normalized sessions.

A null ``customer_id`` is treated as a single customer. Sessions are counted by distinct non-null
``session_id``, so a customer whose session IDs are all null is active with a count of 0.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import utc_date, is_in_period
from earshot.operators.frames import alias_columns
from earshot.operators.ordering import top_n
from earshot.operators.timestamps import START
from earshot.settings import MIN_ENGAGED_SESSIONS, DateRange

SESSION_COUNT_COLUMN = "sessions_in_window"

_MASK_DAYS = 64


def filter_timestamped_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions with a non-null start time."""
    return sessions.filter(F.col(START).isNotNull())


def sessions_in_window(sessions: DataFrame, period: DateRange) -> DataFrame:
    """Return sessions that start within ``period``."""
    return sessions.filter(is_in_period(F.col(START), period))


def filter_identified(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``customer_id``."""
    return df.filter(F.col("customer_id").isNotNull())


def customer_base(customers: DataFrame) -> DataFrame:
    """Return the distinct IDs of registered customers."""
    return customers.select("customer_id").distinct()


def active_customers(sessions: DataFrame, period: DateRange) -> DataFrame:
    """Return the distinct IDs of customers with a session in ``period``, whether or not they are registered."""
    return customer_base(sessions_in_window(sessions, period))


def sessions_per_user(sessions: DataFrame, period: DateRange) -> DataFrame:
    """Return ``customer_id, sessions_in_window`` for each active customer.

    Spark shuffles the distinct count by both customer and session, which distributes even a hot key
    such as a shared account across all tasks. Only partial counts are shuffled by customer alone.
    """
    period_sessions = sessions_in_window(sessions, period)
    return period_sessions.groupBy("customer_id").agg(
        F.count_distinct("session_id").alias(SESSION_COUNT_COLUMN)
    )


def is_engaged(min_sessions: int = MIN_ENGAGED_SESSIONS) -> Column:
    """Check whether ``sessions_in_window`` is at least ``min_sessions``."""
    return F.col(SESSION_COUNT_COLUMN) >= min_sessions


def engaged_users(
    session_counts: DataFrame, min_sessions: int = MIN_ENGAGED_SESSIONS
) -> DataFrame:
    """Return users with at least ``min_sessions`` sessions."""
    return session_counts.filter(is_engaged(min_sessions))


def top_users(session_counts: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` users by session count, breaking ties by ascending ID with nulls first."""
    return top_n(session_counts, [F.desc(SESSION_COUNT_COLUMN), "customer_id"], n)


def usage_bucket(session_count: Column) -> Column:
    """Map a session count to a usage bucket. A user with a count of 0 is still active and goes in the first."""
    return (
        F.when(session_count <= 1, "1 session")
        .when(session_count == 2, "2 sessions")
        .otherwise("3+ sessions")
    )


def session_buckets(session_counts: DataFrame) -> DataFrame:
    """Count the users in each non-empty usage bucket, returning ``bucket, count``."""
    return session_counts.groupBy(
        usage_bucket(F.col(SESSION_COUNT_COLUMN)).alias("bucket")
    ).count()


def valid_duration() -> Column:
    """Return ``duration_seconds``, or null where the player reported a negative sentinel value."""
    return F.when(F.col("duration_seconds") >= 0, F.col("duration_seconds"))


def summarize_activity(
    sessions: DataFrame, periods: Mapping[str, DateRange]
) -> DataFrame:
    """Aggregate activity over several named periods for each customer active in any of them.

    A period ``p`` produces ``p_sessions`` and ``p_days`` (distinct counts), ``p_first`` and ``p_last``
    (start times) and ``p_seconds`` (mean session duration, if available). Active days are encoded
    as per-session bitmasks, so all distinct counts share one shuffle instead of each duplicating
    the session rows. Spark prunes any metrics that are not selected.
    """
    start = F.col(START)
    has_id = F.col("session_id").isNotNull()
    duration = (
        valid_duration()
        if "duration_seconds" in sessions.columns
        else F.lit(None).cast("int")
    )
    session_aggs, customer_aggs = {}, {}
    for p, period in periods.items():
        in_period = is_in_period(start, period)
        masks = {
            f"{p}_mask{i}": F.bit_or(mask)
            for i, mask in enumerate(_day_bitmasks(start, period))
        }
        session_aggs |= {
            f"{p}_first": F.min(F.when(in_period, start)),
            f"{p}_last": F.max(F.when(in_period, start)),
            f"{p}_seconds": F.max(F.when(in_period, duration)),
            **masks,
        }
        customer_aggs |= {
            f"{p}_sessions": F.count(F.when(has_id, F.col(f"{p}_first"))),
            f"{p}_days": sum(
                F.bit_count(F.bit_or(mask)).cast("bigint") for mask in masks
            ),
            f"{p}_first": F.min(f"{p}_first"),
            f"{p}_last": F.max(f"{p}_last"),
            f"{p}_seconds": F.avg(f"{p}_seconds"),
        }
    return (
        sessions.filter(
            reduce(operator.or_, (is_in_period(start, p) for p in periods.values()))
        )
        .groupBy("customer_id", "session_id")
        .agg(*alias_columns(session_aggs))
        .groupBy("customer_id")
        .agg(*alias_columns(customer_aggs))
    )


def _day_bitmasks(start: Column, period: DateRange) -> list[Column]:
    """Build one 64-bit mask per 64 days of ``period``, setting the bit for the date of ``start``."""
    offset = F.datediff(utc_date(start), F.lit(period.first))
    return [
        F.when(
            offset.between(base, min(base + _MASK_DAYS, period.days) - 1),
            F.call_function("shiftleft", F.lit(1).cast("bigint"), offset - base),
        ).otherwise(0)
        for base in range(0, period.days, _MASK_DAYS)
    ]
