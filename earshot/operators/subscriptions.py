"""Paid status and plan history per customer. All subscription rows count, including superseded versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.functions.text import normalize_label
from earshot.functions.times import (
    CALENDAR_END_SECONDS,
    SECONDS_PER_DAY,
    epoch_day,
    utc_midnight,
    month_start,
)
from earshot.operators.activity import (
    customer_base,
    filter_identified,
    filter_timestamped_sessions,
)
from earshot.operators.frames import named_struct, stack
from earshot.operators.intervals import count_interval_changes, merge_intervals
from earshot.operators.ordering import calendar_running_total
from earshot.operators.skew import collect_hot_key_shares, salted_join
from earshot.operators.timestamps import START, parse_timestamps
from earshot.settings import DateRange

# Statuses for which a subscription is in effect. A null status is also treated as live.
LIVE_STATUSES = ("active", "trialing")


def normalize_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Add ``sub_start_ts``, ``sub_end_ts`` and ``has_period``, which the other operators require.

    A null end date means open-ended. An unparseable end date must not be mistaken for that, so it
    sets ``has_period`` to false, as an unparseable start date does.
    """
    parsed = parse_timestamps(
        subscriptions, "effective_start_date", "sub_start_ts", text_epochs=False
    )
    parsed = parse_timestamps(
        parsed, "effective_end_date", "sub_end_ts", text_epochs=False
    )
    has_valid_end = (
        F.col("effective_end_date").isNull() | F.col("sub_end_ts").isNotNull()
    )
    return parsed.withColumn(
        "has_period", F.col("sub_start_ts").isNotNull() & has_valid_end
    )


def overlaps(period: DateRange) -> Column:
    """Return whether a subscription starts by 00:00 on the last day and lasts until at least 00:00 on the first."""
    end = F.col("sub_end_ts")
    has_started = F.col("sub_start_ts") <= utc_midnight(period.last)
    return (
        F.col("has_period")
        & has_started
        & (end.isNull() | (end >= utc_midnight(period.first)))
    )


def is_paid() -> Column:
    """Return whether a plan is paid, based on ``subscription_type`` or, if that is null, ``amount_paid``."""
    plan = F.col("subscription_type")
    has_payment = F.zeroifnull(F.col("amount_paid").try_cast("double")) > 0
    return F.when(plan.isNull(), has_payment).otherwise(~F.lower(plan).contains("free"))


def is_live(statuses: Sequence[str] = LIVE_STATUSES) -> Column:
    """Return whether the status is null or one of ``statuses`` (case-insensitive)."""
    return F.col("status").isNull() | F.lower("status").isin(
        [s.lower() for s in statuses]
    )


def filter_overlapping_subscriptions(
    subscriptions: DataFrame, period: DateRange
) -> DataFrame:
    """Return the subscriptions that overlap ``period``."""
    return subscriptions.filter(overlaps(period))


def filter_paid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return the paid subscriptions, regardless of status."""
    return subscriptions.filter(is_paid())


def filter_live_subscriptions(
    subscriptions: DataFrame, statuses: Sequence[str] = LIVE_STATUSES
) -> DataFrame:
    """Return the subscriptions with a live status."""
    return subscriptions.filter(is_live(statuses))


def filter_paying_periods(subscriptions: DataFrame) -> DataFrame:
    """Return the paid, live subscriptions that have a valid period."""
    return filter_paid_subscriptions(filter_live_subscriptions(subscriptions)).filter(
        "has_period"
    )


def get_paid_customers(subscriptions: DataFrame, period: DateRange) -> DataFrame:
    """Return each distinct ``customer_id``, including null, with a paid, live subscription overlapping ``period``."""
    return customer_base(
        filter_overlapping_subscriptions(filter_paying_periods(subscriptions), period)
    )


def with_paid_flag(
    users: DataFrame, subscriptions: DataFrame, period: DateRange
) -> DataFrame:
    """Add ``paid`` to a table with few rows per customer. It is always false for a null ``customer_id``."""
    paid_customers = get_paid_customers(subscriptions, period).withColumn(
        "paid", F.lit(True)
    )
    return users.join(paid_customers, "customer_id", "left").fillna({"paid": False})


def classify_subscriptions(subscriptions: DataFrame, period: DateRange) -> DataFrame:
    """Add the non-null flags ``in_window``, ``is_paid``, ``is_live`` and ``qualifies``."""
    return subscriptions.withColumns(
        {"in_window": overlaps(period), "is_paid": is_paid(), "is_live": is_live()}
    ).withColumn("qualifies", F.col("in_window") & F.col("is_paid") & F.col("is_live"))


def get_paid_intervals(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's contiguous paid intervals, with the number of unpaid days before each."""
    return _merge_paid_intervals(subscriptions).select(
        "customer_id",
        F.col("number").alias("spell_number"),
        F.date_from_unix_date("first").alias("first_day"),
        F.date_from_unix_date("last").alias("last_day"),
        F.col("gap").alias("gap_days"),
    )


def daily_paid_customers(subscriptions: DataFrame, dates: DataFrame) -> DataFrame:
    """Return ``day, paid_customers, gained, lost`` for every day in the calendar table."""
    calendar_days = dates.select(
        F.unix_date("calendar_date").alias("unit"), F.col("calendar_date").alias("day")
    )
    return (
        stack(
            [
                count_interval_changes(_merge_paid_intervals(subscriptions)),
                calendar_days,
            ]
        )
        .groupBy("unit")
        .agg(
            F.max("day").alias("day"),
            total("gained").alias("gained"),
            total("lost").alias("lost"),
        )
        .withColumn(
            "paid_customers",
            calendar_running_total(F.col("gained") - F.col("lost"), "unit"),
        )
        .filter(F.col("day").isNotNull())
        .select("day", "paid_customers", "gained", "lost")
    )


def sessions_by_plan(sessions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return ``day, plan, sessions, customers``, using each customer's most recently started live plan that day.

    Before the join, sessions are aggregated by customer and day, and plans are deduplicated by customer and
    date range. Both sides are then bounded by the number of dates, and customers with many plans are salted.
    """
    customer_days = (
        filter_timestamped_sessions(sessions)
        .groupBy("customer_id", epoch_day(F.col(START)).alias("day"))
        .agg(F.count("*").alias("sessions"))
    )
    return (
        _with_effective_plan(customer_days, filter_live_subscriptions(subscriptions))
        .groupBy(F.date_from_unix_date("day").alias("day"), "plan")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("customer_id").alias("customers"),
        )
    )


def plan_changes(subscriptions: DataFrame) -> DataFrame:
    """Count monthly plan transitions as ``month_start, from_plan, to_plan, changes``.

    A customer's effective plan is the most recently started one covering the day, regardless of status, or
    ``none``. An expiry is therefore a transition on the day after the end date, and resubscribing is another.
    """
    boundary_days = (
        filter_identified(subscriptions.filter("has_period"))
        .select("customer_id", *_interval_day_bounds())
        .select(
            "customer_id", F.explode(F.array("first", F.col("last") + 1)).alias("day")
        )
        .filter(F.col("day") < CALENDAR_END_SECONDS // SECONDS_PER_DAY)
        .distinct()
    )
    previous_plan = F.lag("to_plan", 1, "none").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return (
        _with_effective_plan(boundary_days, subscriptions)
        .withColumnRenamed("plan", "to_plan")
        .withColumn("from_plan", previous_plan)
        .filter(F.col("from_plan") != F.col("to_plan"))
        .groupBy(
            month_start(F.date_from_unix_date("day")).alias("month_start"),
            "from_plan",
            "to_plan",
        )
        .agg(F.count("*").alias("changes"))
    )


def _with_effective_plan(
    customer_days: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Add the effective ``plan`` to a table with one row per ``customer_id`` and epoch ``day``."""
    plans = (
        filter_identified(subscriptions.filter("has_period"))
        .groupBy("customer_id", *_interval_day_bounds())
        .agg(F.min(_plan_priority()).alias("claim"))
    )
    day = F.col("day")
    in_effect = day.between(F.col("first"), F.coalesce("last", day))
    return (
        salted_join(
            plans,
            customer_days,
            "customer_id",
            collect_hot_key_shares(subscriptions, "customer_id"),
            "right",
            in_effect,
        )
        .groupBy(*customer_days.columns)
        .agg(F.coalesce(F.min("claim")["plan"], F.lit("none")).alias("plan"))
    )


def _plan_priority() -> Column:
    """Return a struct that sorts plans by start time descending, then by name ascending."""
    return named_struct(
        age=-F.unix_micros("sub_start_ts"),
        plan=normalize_label("subscription_type", "unknown"),
    )


def _interval_day_bounds() -> list[Column]:
    return [
        epoch_day(F.col("sub_start_ts")).alias("first"),
        epoch_day(F.col("sub_end_ts")).alias("last"),
    ]


def _merge_paid_intervals(subscriptions: DataFrame) -> DataFrame:
    intervals = filter_identified(filter_paying_periods(subscriptions)).select(
        "customer_id", *_interval_day_bounds()
    )
    return merge_intervals(intervals, "customer_id")
