"""Batch aggregation of session traffic in clock-aligned tumbling windows ``[window_start, window_end)``.

Traffic measures load, so ``sessions`` is a row count that includes duplicates and rows with null ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numbers import percentage, total
from earshot.functions.sketches import estimate_distinct
from earshot.functions.times import (
    floor_to_minutes,
    utc_midnight,
    add_minutes,
    is_in_period,
)
from earshot.operators.activity import sessions_in_window, filter_timestamped_sessions
from earshot.operators.frames import (
    build_date_spine,
    explode_structs,
    named_struct,
    stack,
)
from earshot.operators.ordering import (
    with_preceding_max,
    with_row_number,
    with_running_totals,
)
from earshot.operators.timestamps import START
from earshot.settings import WATERMARK_MINUTES, DateRange
from earshot.sources.scratch import materialize

WINDOW_MINUTES = 5
MINUTES_PER_DAY = 1_440
CANDIDATE_WATERMARK_DELAYS = (5, 15, 60, 360, 1_440, 4_320)


def window_start(minutes: int = WINDOW_MINUTES) -> Column:
    """Return the start of the window that contains the session's start time."""
    return floor_to_minutes(F.col(START), minutes).alias("window_start")


def window_end(minutes: int = WINDOW_MINUTES) -> Column:
    """Return the exclusive end of the window that begins at ``window_start``."""
    return add_minutes(F.col("window_start"), minutes).alias("window_end")


def window_customers(exact: bool = True) -> Column:
    """Return the ``customers`` aggregate: an exact or sketch-based count of distinct non-null ids."""
    count_fn = F.count_distinct if exact else estimate_distinct
    return count_fn("customer_id").alias("customers")


def is_streamable() -> Column:
    """Check whether a session starts in 1970 or later; a watermark cannot precede the Unix epoch."""
    return F.col(START) >= F.timestamp_seconds(F.lit(0))


def traffic_windows(
    sessions: DataFrame, minutes: int = WINDOW_MINUTES, exact: bool = True
) -> DataFrame:
    """Return ``window_start, window_end, sessions, customers`` for every non-empty window."""
    return (
        filter_timestamped_sessions(sessions)
        .groupBy(window_start(minutes))
        .agg(F.count("*").alias("sessions"), window_customers(exact))
        .select("window_start", window_end(minutes), "sessions", "customers")
    )


def closed_windows(
    sessions: DataFrame,
    minutes: int = WINDOW_MINUTES,
    delay_minutes: int = WATERMARK_MINUTES,
) -> DataFrame:
    """Reproduce in batch the windows that the traffic stream writes when it reads all of ``sessions`` at once."""
    windows = materialize(
        sessions.filter(is_streamable())
        .groupBy(window_start(minutes))
        .agg(
            F.count("*").alias("sessions"),
            window_customers(exact=False),
            F.max(START).alias("newest"),
        )
    )
    watermark = windows.agg(add_minutes(F.max("newest"), -delay_minutes)).scalar()
    return windows.select(
        "window_start", window_end(minutes), "sessions", "customers"
    ).filter(F.col("window_end") <= watermark)


def build_window_spine(
    spark: SparkSession, period: DateRange, minutes: int
) -> DataFrame:
    """Generate ``day, minute_of_day, window_start`` for every window in ``period``."""
    if MINUTES_PER_DAY % minutes:
        raise ValueError(f"A day does not divide into windows of {minutes} minutes")
    minute_offsets = F.sequence(
        F.lit(0), F.lit(MINUTES_PER_DAY - minutes), F.lit(minutes)
    )
    return (
        build_date_spine(spark, period)
        .withColumn("minute_of_day", F.explode(minute_offsets))
        .withColumn(
            "window_start",
            add_minutes(utc_midnight(F.col("day")), F.col("minute_of_day")),
        )
    )


def build_traffic_grid(
    sessions: DataFrame, period: DateRange, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Join ``sessions`` counts onto :func:`build_window_spine` for ``period``, filling empty windows with 0."""
    counts = (
        sessions_in_window(sessions, period)
        .groupBy(window_start(minutes))
        .agg(F.count("*").alias("sessions"))
    )
    spine = build_window_spine(sessions.sparkSession, period, minutes)
    return spine.join(counts, "window_start", "left").fillna({"sessions": 0})


def session_rate(windows: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Add ``sessions_per_min``, rounded half up to 2 decimals."""
    return windows.withColumn(
        "sessions_per_min", F.round(F.col("sessions") / minutes, 2)
    )


def latest_windows(windows: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` windows, newest first."""
    return windows.orderBy(F.desc("window_start")).limit(n)


def traffic_timeline(windows: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Return all windows in chronological order, with a row number ``seq`` and sessions per minute."""
    numbered_df = with_row_number(windows, ["window_start"])
    timeline_df = numbered_df.select(
        "window_start", "window_end", "seq", "sessions", "customers"
    )
    return session_rate(timeline_df, minutes).orderBy("window_start")


def day_kind() -> Column:
    """Classify a calendar row as ``holiday``, ``weekend`` or ``workday``."""
    day_type = F.when(F.col("is_holiday"), "holiday").when(
        F.col("is_weekend"), "weekend"
    )
    return day_type.otherwise("workday").alias("day_kind")


def traffic_calendar_profile(
    sessions: DataFrame, dates: DataFrame, period: DateRange
) -> DataFrame:
    """Compute average, p95 and peak sessions per window by hour for workdays, weekends and holidays."""
    day_types = dates.filter(
        F.col("calendar_date").between(period.first, period.last)
    ).select(F.col("calendar_date").alias("day"), day_kind())
    return (
        build_traffic_grid(sessions, period)
        .join(day_types, "day")
        .groupBy(
            "day_kind", (F.col("minute_of_day") / 60).cast("int").alias("hour_of_day")
        )
        .agg(
            F.count("*").alias("n_windows"),
            F.count_if(F.col("sessions") == 0).alias("empty_windows"),
            F.avg("sessions").alias("avg_sessions"),
            F.percentile("sessions", 0.95).alias("p95_sessions"),
            F.max("sessions").alias("max_sessions"),
        )
    )


def concurrent_sessions(sessions: DataFrame, period: DateRange) -> DataFrame:
    """Return peak session concurrency per hour as ``hour_start, peak_sessions, peak_at``.

    A sweep line avoids pairwise comparisons: each session increments a running total at its start second
    and decrements it when its duration ends. Rows with the same customer, session and start second are
    deduplicated into one interval, null ids included. A session resumed later is a separate interval.
    """
    start = F.col("begins")
    duration = F.col("duration_seconds")
    period_start, period_end = (
        F.unix_seconds(utc_midnight(day)) for day in (period.first, period.day_after)
    )
    intervals = (
        sessions.withColumn("begins", F.unix_seconds(START))
        .filter(
            (duration > 0) & (start < period_end) & (start + duration > period_start)
        )
        .groupBy("customer_id", "session_id", start)
        .agg(F.max(duration).alias("duration_seconds"))
    )
    endpoints = explode_structs(
        named_struct(second=start, change=1),
        named_struct(second=start + duration, change=-1),
    )
    # Add hour boundaries so that hours in which no session starts or ends still get a row.
    hour_spine = build_window_spine(sessions.sparkSession, period, 60).select(
        F.unix_seconds("window_start").alias("second")
    )
    deltas = (
        stack([intervals.select(endpoints), hour_spine])
        .groupBy(F.timestamp_seconds("second").alias("instant"))
        .agg(total("change").alias("change"))
    )
    timestamp = F.col("instant")
    concurrency = F.col("running_change")
    return (
        with_running_totals(deltas, [timestamp], ["change"])
        .filter(is_in_period(timestamp, period))
        .groupBy(floor_to_minutes(timestamp, 60).alias("hour_start"))
        .agg(
            F.max(concurrency).alias("peak_sessions"),
            F.min_by(timestamp, F.struct(-concurrency, timestamp)).alias("peak_at"),
        )
    )


def arrival_lateness(
    sessions: DataFrame, delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS
) -> DataFrame:
    """Count the late rows a stream would drop, and the windows affected, per watermark delay in minutes.

    A row is dropped when its window ends at or before the watermark: the maximum start time among
    strictly earlier arrivals, minus the delay. Rows with the same arrival time and window have the
    same outcome, so they are pre-aggregated before sorting.
    """
    arrivals = (
        filter_timestamped_sessions(sessions)
        .groupBy("arrived_at", window_start())
        .agg(F.count("*").alias("rows"), F.max(START).alias("newest"))
    )
    dropped_by_delay = {
        delay: F.when(add_minutes(window_end(), delay) <= F.col("seen"), F.col("rows"))
        for delay in delays
    }
    delay_metrics = [
        named_struct(
            delay_minutes=delay,
            timed_rows=total("rows"),
            lost_rows=total(f"lost_{delay}"),
            windows_hit=F.count(f"lost_{delay}"),
        ).alias(f"delay_{delay}")
        for delay in dropped_by_delay
    ]
    return (
        with_preceding_max(arrivals, "arrived_at", "newest", "seen")
        .groupBy("window_start")
        .agg(
            F.sum("rows").alias("rows"),
            *[F.sum(n).alias(f"lost_{d}") for d, n in dropped_by_delay.items()],
        )
        .agg(*delay_metrics)
        .select(
            explode_structs(*[F.col(f"delay_{delay}") for delay in dropped_by_delay])
        )
        .withColumn("lost_pct", percentage("lost_rows", "timed_rows"))
    )
