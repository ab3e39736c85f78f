"""Windowed traffic counts over a stream of normalised sessions. Each window is emitted once, when it closes.

Only a few windows are open at a time, so a live stream is always skewed by window. Every count
therefore uses partial aggregation within each task before shuffling by window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.sketches import distinct_sketch, estimate_merged_distinct
from earshot.functions.times import utc_date
from earshot.operators.skew import salted_join
from earshot.operators.timestamps import START
from earshot.operators.traffic import (
    WINDOW_MINUTES,
    session_rate,
    window_customers,
    window_start,
)
from earshot.settings import WATERMARK_MINUTES
from earshot.streaming.runner import BacklogPreview, with_watermark


def window_counts(
    sessions: DataFrame,
    minutes: int = WINDOW_MINUTES,
    delay_minutes: int = WATERMARK_MINUTES,
) -> DataFrame:
    """Count rows and estimate distinct customers per window. The state is one small sketch per open window."""
    return (
        with_watermark(sessions, delay_minutes)
        .groupBy(_tumbling_window(minutes))
        .agg(F.count("*").alias("sessions"), window_customers(exact=False))
        .select(*_window_bounds(), "sessions", "customers")
    )


def sliding_counts(
    sessions: DataFrame,
    window_minutes: int = 60,
    slide_minutes: int = WINDOW_MINUTES,
    delay_minutes: int = WATERMARK_MINUTES,
) -> DataFrame:
    """Count rows and estimate distinct customers over ``window_minutes``, sliding every ``slide_minutes``.

    Each row is counted once, in its tumbling window. Only those windows' totals and sketches are
    then merged into the overlapping sliding windows.
    """
    if window_minutes % slide_minutes:
        raise ValueError(
            f"A span of {window_minutes} minutes does not divide into steps of {slide_minutes}"
        )
    windows = (
        with_watermark(sessions, delay_minutes)
        .groupBy(_tumbling_window(slide_minutes))
        .agg(
            F.count("*").alias("sessions"),
            distinct_sketch("customer_id").alias("sketch"),
        )
        .groupBy(
            F.window("window", f"{window_minutes} minutes", f"{slide_minutes} minutes")
        )
        .agg(
            F.sum("sessions").alias("sessions"),
            estimate_merged_distinct("sketch").alias("customers"),
        )
    )
    return session_rate(windows, window_minutes).select(
        *_window_bounds(), "sessions", "sessions_per_min", "customers"
    )


def tier_counts(
    sessions: DataFrame,
    paid_intervals: DataFrame,
    minutes: int = WINDOW_MINUTES,
    delay_minutes: int = WATERMARK_MINUTES,
    preview: BacklogPreview | None = None,
) -> DataFrame:
    """Count rows per window and ``tier``: ``paid``, ``free`` or ``anonymous``.

    The tier is resolved by the run that closes the window. Until then, rows are counted per window and customer,
    so even a shared account contributes only one row per window to the join. A customer's ``paid_intervals`` never
    overlap, so the join cannot duplicate rows.

    A ``preview`` identifies the windows that this run will close. Their tiers are resolved up front, so they need
    three state keys per window instead of one per customer. Pass it in every run of a checkpoint or in none.
    """
    rows = with_watermark(sessions, delay_minutes).select(
        _tumbling_window(minutes), "customer_id"
    )
    tier = _tier()
    if preview:
        rows = _resolve_closing_window_tiers(
            rows, paid_intervals, preview, minutes, delay_minutes
        )
        tier = F.coalesce("settled", tier)
    payer_intervals = paid_intervals.withColumnRenamed("customer_id", "payer")
    start, end = _window_bounds()
    return (
        rows.groupBy(*rows.columns)
        .count()
        .join(
            payer_intervals,
            (F.col("customer_id") == F.col("payer")) & _in_paid_interval(start),
            "left",
        )
        .groupBy("window", tier.alias("tier"))
        .agg(F.sum("count").alias("sessions"))
        .select(start, "tier", end, "sessions")
    )


def _resolve_closing_window_tiers(
    rows: DataFrame,
    paid_intervals: DataFrame,
    preview: BacklogPreview,
    minutes: int,
    delay_minutes: int,
) -> DataFrame:
    """Replace ``customer_id`` with the resolved tier (``settled``) for rows in windows that are about to close."""
    # window_time preserves the watermark and is cheaper to shuffle and sort than the two window bounds.
    projected_df = rows.select(F.window_time("window").alias(START), "customer_id")
    is_closing = F.unix_seconds(START) < preview.newest_start - delay_minutes * 60
    customer_id = F.col("customer_id")
    # Rows in windows that stay open get a null join key, so the salted join spreads them across all tasks.
    keyed_df = projected_df.withColumns(
        {
            "customer_id": F.when(is_closing, customer_id),
            "waiting": F.when(~is_closing, customer_id),
        }
    )
    joined_df = salted_join(
        keyed_df,
        paid_intervals,
        "customer_id",
        preview.hot_customers,
        "left",
        _in_paid_interval(window_start(minutes)),
    )
    resolved_tier = F.when(is_closing, _tier()).alias("settled")
    return joined_df.select(
        _tumbling_window(minutes), F.col("waiting").alias("customer_id"), resolved_tier
    )


def _in_paid_interval(timestamp: Column) -> Column:
    day = utc_date(timestamp)
    return day.between(F.col("first_day"), F.coalesce("last_day", day))


def _tier() -> Column:
    return (
        F.when(F.col("customer_id").isNull(), "anonymous")
        .when(F.col("first_day").isNull(), "free")
        .otherwise("paid")
    )


def _tumbling_window(minutes: int) -> Column:
    return F.window(START, f"{minutes} minutes")


def _window_bounds() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
