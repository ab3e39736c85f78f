"""Traffic anomaly detection: compare time windows with a baseline and break down the outliers.

The recent baseline is the last ``n`` non-empty windows, including the one being evaluated, regardless
of their age. With the defaults, a window is a spike if it is strictly the largest of the 12.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import percentage, total
from earshot.functions.times import add_minutes
from earshot.operators import traffic
from earshot.operators.frames import alias_columns
from earshot.operators.ordering import with_row_number, with_rolling_aggregates
from earshot.operators.tallies import SkewProfile, count_sessions
from earshot.settings import DateRange

BASELINE_WINDOWS = 12
SPIKE_PERCENTILE = 0.95

# With this many expected sessions, the probability of seeing none by chance is about 1 in 500 million.
OUTAGE_MIN_EXPECTED_SESSIONS = 20


def recent_baseline(
    windows: DataFrame, n: int = BASELINE_WINDOWS, p: float = SPIKE_PERCENTILE
) -> DataFrame:
    """Return one row with the mean and interpolated percentile of sessions in the latest ``n`` windows."""
    return traffic.latest_windows(windows, n).agg(
        *alias_columns(_baseline_aggregates(p))
    )


def attach_baseline(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``baseline`` to every row of ``df`` using a scalar subquery."""
    baseline_struct = baseline.select(F.struct(*baseline.columns)).scalar()
    return df.withColumn("baseline", baseline_struct).select(*df.columns, "baseline.*")


def spike_alert(
    windows: DataFrame, n: int = BASELINE_WINDOWS, p: float = SPIKE_PERCENTILE
) -> DataFrame:
    """Return the latest window with its baseline and ``spike_flag``, or no rows for empty input."""
    latest_window = traffic.latest_windows(windows, 1)
    return _with_spike_flag(
        attach_baseline(latest_window, recent_baseline(windows, n, p))
    )


def spike_history(
    windows: DataFrame, n: int = BASELINE_WINDOWS, p: float = SPIKE_PERCENTILE
) -> DataFrame:
    """Compute the point-in-time spike alert for every window, using a rolling baseline."""
    return _with_spike_flag(
        with_rolling_aggregates(windows, ["window_start"], n, _baseline_aggregates(p))
    )


def spike_episodes(
    history: DataFrame, window_minutes: int = traffic.WINDOW_MINUTES
) -> DataFrame:
    """Merge each run of consecutive flagged windows from :func:`spike_history` into one episode."""
    return _aggregate_consecutive_windows(
        history.filter("spike_flag"),
        window_minutes,
        episode_start=F.min("window_start"),
        episode_end=F.max("window_end"),
        n_windows=F.count("*"),
        sessions=F.sum("sessions"),
        peak_sessions=F.max("sessions"),
        baseline_avg=F.min_by("recent_avg", "window_start"),
    )


def window_composition(
    sessions: DataFrame, sizing: SkewProfile | None = None
) -> DataFrame:
    """Summarize each window's customer count, anonymous rows, duplicate rows and top customer."""
    customer_id = F.col("customer_id")
    row_count = F.col("rows")
    identified_rows = F.when(customer_id.isNotNull(), row_count)
    return (
        count_sessions(sessions, traffic.window_start(), sizing)
        .groupBy("window_start")
        .agg(
            F.sum(row_count).alias("sessions"),
            F.count(customer_id).alias("customers"),
            total(F.when(customer_id.isNull(), row_count)).alias("anonymous_rows"),
            F.sum(F.col("rows_with_id") - F.col("sessions")).alias("repeated_rows"),
            F.min_by(
                customer_id, F.struct(-F.zeroifnull(identified_rows), customer_id)
            ).alias("top_customer_id"),
            F.zeroifnull(F.max(identified_rows)).alias("top_customer_rows"),
        )
        .withColumn("top_customer_pct", percentage("top_customer_rows", "sessions"))
    )


def spike_causes(sessions: DataFrame, sizing: SkewProfile | None = None) -> DataFrame:
    """Return the :func:`window_composition` of every window flagged as a spike."""
    windows = window_composition(sessions, sizing)
    return spike_history(windows).filter("spike_flag").select(*windows.columns)


def seasonal_anomalies(
    sessions: DataFrame, period: DateRange, baseline_days: int = BASELINE_WINDOWS
) -> DataFrame:
    """Compare every window in ``period``, including empty ones, with the same time of day on recent days."""
    baseline_window = (
        Window.partitionBy("minute_of_day")
        .orderBy("day")
        .rowsBetween(1 - baseline_days, 0)
    )
    count = F.col("sessions")
    low = F.col("band")[0]
    high = F.col("band")[1]
    return (
        traffic.build_traffic_grid(sessions, period.widened(before=baseline_days - 1))
        .withColumn("baseline_avg", F.avg(count).over(baseline_window))
        .withColumn("band", F.percentile(count, [0.05, 0.95]).over(baseline_window))
        .filter(F.col("day") >= period.first)
        .select(
            "window_start",
            count,
            "baseline_avg",
            low.alias("baseline_p05"),
            high.alias("baseline_p95"),
            F.when(count > high, "spike")
            .when(count < low, "drop")
            .otherwise("normal")
            .alias("verdict"),
        )
    )


def traffic_outages(
    anomalies: DataFrame, min_expected: float = OUTAGE_MIN_EXPECTED_SESSIONS
) -> DataFrame:
    """Find runs of empty windows in :func:`seasonal_anomalies` with at least ``min_expected`` expected sessions.

    The spike alert cannot detect these because its input has no rows for empty windows.
    """
    traffic_gaps = _aggregate_consecutive_windows(
        anomalies.filter(F.col("sessions") == 0).select("window_start", "baseline_avg"),
        traffic.WINDOW_MINUTES,
        outage_start=F.min("window_start"),
        outage_end=F.max(traffic.window_end()),
        n_windows=F.count("*"),
        expected_sessions=F.round(F.sum("baseline_avg"), 2),
    )
    return traffic_gaps.filter(F.col("expected_sessions") >= min_expected)


def _aggregate_consecutive_windows(
    windows: DataFrame, window_minutes: int, **aggregates: Column
) -> DataFrame:
    """Aggregate each maximal run of consecutive windows into one row."""
    # Gaps and islands: start time and row number advance together within a run, so their difference identifies it.
    run_id = add_minutes(F.col("window_start"), -window_minutes * F.col("seq"))
    numbered = with_row_number(windows, ["window_start"])
    return (
        numbered.groupBy(run_id.alias("run"))
        .agg(*alias_columns(aggregates))
        .drop("run")
    )


def _baseline_aggregates(p: float) -> dict[str, Column]:
    return {"recent_avg": F.avg("sessions"), "recent_p95": F.percentile("sessions", p)}


def _with_spike_flag(windows: DataFrame) -> DataFrame:
    return windows.withColumn("spike_flag", F.col("sessions") > F.col("recent_p95"))
