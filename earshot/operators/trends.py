"""KPI time series.

To avoid duplicating sessions into every period they count towards, each customer's history is
reduced to the days on which their status changes. The trends are running totals of those deltas.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import times
from earshot.functions.numbers import indicator, percentage, total
from earshot.operators import activity, kpis, tallies
from earshot.operators.activity import SESSION_COUNT_COLUMN
from earshot.operators.frames import (
    build_date_spine,
    explode_structs,
    named_struct,
    stack,
)
from earshot.operators.intervals import count_interval_changes, merge_intervals
from earshot.operators.ordering import calendar_running_total
from earshot.operators.subscriptions import (
    filter_paying_periods,
    filter_overlapping_subscriptions,
)
from earshot.operators.timestamps import START
from earshot.settings import MIN_ENGAGED_SESSIONS, DateRange
from earshot.sources.scratch import materialize

_REPORTED_COLUMNS = ("active_users", "engaged_users", "paid_customers")


def engagement_milestones(
    sessions: DataFrame, period: DateRange, min_sessions: int = MIN_ENGAGED_SESSIONS
) -> DataFrame:
    """Return ``customer_id, active_on, engaged_on``: each customer's first active and engaged dates in ``period``."""
    cumulative_sessions = F.sum("new_sessions").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return (
        activity.sessions_in_window(sessions, period)
        .groupBy("customer_id", "session_id")
        .agg(F.min(_start_day()).alias("day"))
        .groupBy("customer_id", "day")
        .agg(F.count("session_id").alias("new_sessions"))
        .withColumn(
            "engaged_day", F.when(cumulative_sessions >= min_sessions, F.col("day"))
        )
        .groupBy("customer_id")
        .agg(F.min("day").alias("active_on"), F.min("engaged_day").alias("engaged_on"))
    )


def time_to_engagement(milestones: DataFrame) -> DataFrame:
    """Count users by days to engagement, with the cumulative percentage of active users engaged."""
    days_to_engage = F.datediff("engaged_on", "active_on").alias("days_to_engage")
    histogram = materialize(
        milestones.groupBy(days_to_engage).agg(F.count("*").alias("users"))
    )
    engaged_users = F.when(F.col("days_to_engage").isNotNull(), F.col("users"))
    return (
        histogram.withColumn(
            "engaged_by_then", calendar_running_total(engaged_users, "days_to_engage")
        )
        .withColumn(
            "engaged_pct",
            percentage("engaged_by_then", histogram.agg(F.sum("users")).scalar()),
        )
        .filter(F.col("days_to_engage").isNotNull())
    )


def kpi_trend(
    sessions: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    period: DateRange,
    min_sessions: int = MIN_ENGAGED_SESSIONS,
) -> DataFrame:
    """Compute period-to-date KPIs for each day in ``period``; the last day holds the full-period values."""
    user_deltas = engagement_milestones(sessions, period, min_sessions).select(
        explode_structs(
            named_struct(day=F.col("active_on"), active_users=1, engaged_users=0),
            named_struct(day=F.col("engaged_on"), active_users=0, engaged_users=1),
        )
    )
    first_paid_day = F.greatest(
        times.ceil_to_day(F.min("sub_start_ts")), F.lit(period.first)
    )
    paid_deltas = (
        filter_overlapping_subscriptions(filter_paying_periods(subscriptions), period)
        .groupBy("customer_id")
        .agg(first_paid_day.alias("day"), F.lit(1).alias("paid_customers"))
    )
    registered_count = kpis.count_registered_customers(customers).withColumn(
        "day", F.lit(period.first)
    )
    count_columns = (*_REPORTED_COLUMNS, "all_customers")
    return (
        stack(
            [
                user_deltas,
                paid_deltas,
                registered_count,
                build_date_spine(sessions.sparkSession, period),
            ]
        )
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumns(
            {name: calendar_running_total(name, "day") for name in count_columns}
        )
        .select("day", *_REPORTED_COLUMNS, *kpis.kpi_percentages())
    )


def kpis_by_month(
    sessions: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    min_sessions: int = MIN_ENGAGED_SESSIONS,
    sizing: tallies.SkewProfile | None = None,
) -> DataFrame:
    """Compute the KPIs for every calendar month in which a session starts."""
    monthly_users = (
        tallies.count_sessions(
            sessions, times.month_start(_start_day()).alias("month_start"), sizing
        )
        .withColumnRenamed("sessions", SESSION_COUNT_COLUMN)
        .groupBy("month_start")
        .agg(*kpis.user_count_aggregates(min_sessions))
        .withColumn("unit", times.month_number(F.col("month_start")))
    )
    paid_intervals = filter_paying_periods(subscriptions).select(
        "customer_id",
        times.month_number(times.ceil_to_day(F.col("sub_start_ts"))).alias("first"),
        times.month_number(times.utc_date(F.col("sub_end_ts"))).alias("last"),
    )
    return (
        monthly_users.join(
            count_interval_changes(merge_intervals(paid_intervals, "customer_id")),
            "unit",
            "full",
        )
        .withColumn(
            "paid_customers",
            calendar_running_total(F.col("gained") - F.col("lost"), "unit"),
        )
        .filter(F.col("month_start").isNotNull())
        .withColumn(
            "all_customers", kpis.count_registered_customers(customers).scalar()
        )
        .select("month_start", *_REPORTED_COLUMNS, *kpis.kpi_percentages())
    )


def rolling_active_users(
    sessions: DataFrame, week_days: int = 7, month_days: int = 30
) -> DataFrame:
    """Compute exact daily, trailing-week and trailing-month active users for each day with a session.

    Each customer is counted once, attributed to their most recent active day. Only the histogram
    of gaps between active days is exploded over the following days, not the per-customer rows.
    """
    max_window_days = max(week_days, month_days)
    next_active_day = F.lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )

    def count_active_within(days: int) -> Column:
        return total(F.when(F.col("age") < days, F.col("count")))

    return (
        activity.filter_timestamped_sessions(sessions)
        .select("customer_id", _start_day().alias("day"))
        .distinct()
        .withColumn(
            "wait", F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days))
        )
        .groupBy("day", "wait")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1)))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            count_active_within(1).alias("daily_users"),
            count_active_within(week_days).alias("weekly_users"),
            count_active_within(month_days).alias("monthly_users"),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness_pct", percentage("daily_users", "monthly_users"))
    )


def rolling_engagement_rate(
    sessions: DataFrame,
    window_days: int = 62,
    min_sessions: int = MIN_ENGAGED_SESSIONS,
    sizing: tallies.SkewProfile | None = None,
) -> DataFrame:
    """Compute the engagement rate over the trailing ``window_days`` days for each day with a session."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")

    def detect_threshold_crossing(delta_column: str, threshold: int) -> Column:
        running_total = F.sum(delta_column).over(customer_window)
        return indicator(running_total >= threshold) - indicator(
            running_total - F.col(delta_column) >= threshold
        )

    count_columns = ("engaged_users", "active_users")
    return (
        _sliding_window_deltas(
            sessions, window_days, sizing or tallies.profile_skew(sessions)
        )
        .select(
            "day",
            "observed",
            detect_threshold_crossing("counted", min_sessions).alias("engaged_users"),
            detect_threshold_crossing("present", 1).alias("active_users"),
        )
        .groupBy("day")
        .agg(
            F.bool_or("observed").alias("observed"),
            *[F.sum(c).alias(c) for c in count_columns]
        )
        .withColumns(
            {name: calendar_running_total(name, "day") for name in count_columns}
        )
        .filter("observed")
        .select(
            "day", *count_columns, percentage(*count_columns).alias("engaged_users_pct")
        )
    )


def bucket_transitions(
    sessions: DataFrame, sizing: tallies.SkewProfile | None = None
) -> DataFrame:
    """Count customers by week-over-week usage bucket transition, including to and from ``none``."""
    week = F.col("week_start")
    session_count = F.col("sessions")

    def aggregate_bucket(column: str) -> Column:
        count = F.max(column)
        return (
            F.when(count.isNull(), "none")
            .otherwise(activity.usage_bucket(count))
            .alias(column)
        )

    week_has_activity = F.bool_or(F.col("to_bucket") != "none").over(
        Window.partitionBy(week)
    )
    return (
        tallies.count_sessions(
            sessions,
            times.week_start(_start_day()).alias("week_start"),
            sizing,
            by_customer=True,
        )
        .select(
            "customer_id",
            explode_structs(
                named_struct(
                    week_start=week, from_bucket=None, to_bucket=session_count
                ),
                named_struct(
                    week_start=week + 7, from_bucket=session_count, to_bucket=None
                ),
            ),
        )
        .groupBy("customer_id", week)
        .agg(aggregate_bucket("from_bucket"), aggregate_bucket("to_bucket"))
        .groupBy(week, "from_bucket", "to_bucket")
        .agg(F.count("*").alias("customers"))
        .withColumn("observed", week_has_activity)
        .filter("observed")
        .drop("observed")
    )


def _start_day() -> Column:
    return times.utc_date(F.col(START))


def _sliding_window_deltas(
    sessions: DataFrame, window_days: int, sizing: tallies.SkewProfile
) -> DataFrame:
    """Compute the net change in the sliding-window session count per customer and day.

    A session enters the window on a day it has a row and leaves ``window_days`` later, unless a later
    row extends it. ``present`` includes the null session id and ``counted`` excludes it. ``observed``
    is false on days when sessions only expire. Skew is bounded: deduplication leaves at most one row
    per session and day, and only partial sums are shuffled by customer.
    """
    day = F.col("day")
    has_id = F.col("session_id").isNotNull()
    session_window = Window.partitionBy("customer_id", "lane", "session_id").orderBy(
        day
    )

    def flag_gap(adjacent_day: Column) -> Column:
        return 1 - indicator(
            F.abs(F.datediff(adjacent_day.over(session_window), day)) < window_days
        )

    return (
        tallies.salt_sessions(sessions, _start_day().alias("day"), sizing)
        .drop("rows")
        .distinct()
        .withColumns({"enters": flag_gap(F.lag(day)), "leaves": flag_gap(F.lead(day))})
        .groupBy("customer_id", "lane", "day")
        .agg(
            F.sum("enters").alias("all_in"),
            F.sum("leaves").alias("all_out"),
            total(F.when(has_id, F.col("enters"))).alias("ids_in"),
            total(F.when(has_id, F.col("leaves"))).alias("ids_out"),
        )
        .repartition(sizing.tasks, "customer_id")
        .select(
            "customer_id",
            explode_structs(
                named_struct(
                    day=day,
                    observed=True,
                    present=F.col("all_in"),
                    counted=F.col("ids_in"),
                ),
                named_struct(
                    day=day + window_days,
                    observed=False,
                    present=-F.col("all_out"),
                    counted=-F.col("ids_out"),
                ),
            ),
        )
        .groupBy("customer_id", "day")
        .agg(
            F.bool_or("observed").alias("observed"),
            *[F.sum(c).alias(c) for c in ("present", "counted")]
        )
    )
