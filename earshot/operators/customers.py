"""Customer profiles and KPI breakdowns by funnel stage, segment, device and churn risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import percentage, total
from earshot.functions.text import normalize_label
from earshot.functions.times import utc_midnight, is_in_period
from earshot.operators import activity, kpis
from earshot.operators.activity import SESSION_COUNT_COLUMN, filter_identified
from earshot.operators.frames import (
    select_constants,
    alias_columns,
    explode_structs,
    named_struct,
    stack,
)
from earshot.operators.subscriptions import (
    filter_paying_periods,
    filter_overlapping_subscriptions,
)
from earshot.operators.timestamps import START
from earshot.settings import MIN_ENGAGED_SESSIONS, DateRange

FUNNEL_STAGES = ("registered", "active", "engaged", "paid")


def customer_profile(
    sessions: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    period: DateRange,
    min_sessions: int = MIN_ENGAGED_SESSIONS,
) -> DataFrame:
    """Build one row per non-null ``customer_id`` that is registered, active or paying in ``period``."""
    paid_subscriptions = filter_overlapping_subscriptions(
        filter_paying_periods(subscriptions), period
    )
    sources = [
        activity.summarize_activity(sessions, {"window": period}),
        customers.select("customer_id", F.lit(True).alias("registered")),
        paid_subscriptions.select("customer_id", F.lit(True).alias("paid")),
    ]
    return (
        filter_identified(stack(sources))
        .groupBy("customer_id")
        .agg(
            (F.count("registered") > 0).alias("registered"),
            (F.count("window_sessions") > 0).alias("active"),
            (F.count("paid") > 0).alias("paid"),
            total("window_sessions").alias(SESSION_COUNT_COLUMN),
            total("window_days").alias("active_days"),
            F.min("window_first").alias("first_start"),
            F.max("window_last").alias("last_start"),
        )
        .withColumn("engaged", activity.is_engaged(min_sessions))
        .select(
            "customer_id",
            *FUNNEL_STAGES,
            SESSION_COUNT_COLUMN,
            "active_days",
            "first_start",
            "last_start"
        )
    )


def engagement_funnel(profiles: DataFrame) -> DataFrame:
    """Count the customers who qualify for each funnel stage and all preceding stages."""
    stage_counts, stage_structs = [], []
    reached_stage = F.lit(True)
    previous_count = F.lit(None)
    for stage_number, stage in enumerate(FUNNEL_STAGES, start=1):
        reached_stage &= F.col(stage)
        stage_counts.append(F.count_if(reached_stage).alias(stage))
        stage_structs.append(
            named_struct(
                stage_number=stage_number,
                stage=stage,
                customers=F.col(stage),
                pct_of_registered=percentage(stage, "registered"),
                pct_of_previous=percentage(stage, previous_count),
            )
        )
        previous_count = F.col(stage)
    return profiles.agg(*stage_counts).select(explode_structs(*stage_structs))


def kpis_by_segment(profiles: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute KPIs by country and signup channel. A null in either column marks a subtotal.

    A customer with conflicting records belongs to several segments but counts only once per subtotal.
    Memberships are therefore deduplicated before counting, which a plain cube would not do.
    """
    country = normalize_label("country", "unknown")
    channel = normalize_label("signup_channel", "unknown")
    segments = explode_structs(
        *[
            named_struct(country=a, signup_channel=b)
            for a in (country, None)
            for b in (channel, None)
        ]
    )
    memberships = (
        filter_identified(customers).select("customer_id", segments).distinct()
    )
    grand_total_placeholder = select_constants(
        customers.sparkSession, F.lit(None).alias("country")
    )
    counts = {
        "all_customers": F.count("customer_id"),
        "active_users": F.count_if("active"),
        "engaged_users": F.count_if("engaged"),
        "paid_active_customers": F.count_if(F.col("active") & F.col("paid")),
    }
    return (
        stack(
            [memberships.join(profiles, "customer_id", "left"), grand_total_placeholder]
        )
        .groupBy("country", "signup_channel")
        .agg(*alias_columns(counts))
        .select("*", *kpis.kpi_percentages(paid="paid_active_customers"))
    )


def device_usage(
    sessions: DataFrame, engaged_users: DataFrame, period: DateRange
) -> DataFrame:
    """Count distinct sessions, users and engaged users per device type in ``period``.

    As in the KPIs, all anonymous sessions are attributed to a single user.
    """
    engaged_flags = engaged_users.select(
        F.col("customer_id").alias("engaged_id"), F.lit(True).alias("engaged")
    )
    return (
        activity.sessions_in_window(sessions, period)
        .groupBy(
            normalize_label("device_type", "unknown").alias("device"), "customer_id"
        )
        .agg(F.count_distinct("session_id").alias("sessions"))
        .join(
            engaged_flags, F.col("customer_id").eqNullSafe(F.col("engaged_id")), "left"
        )
        .groupBy("device")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("users"),
            F.count_if("engaged").alias("engaged_users"),
        )
        .withColumn("engaged_users_pct", percentage("engaged_users", "users"))
    )


def dormant_paid_customers(
    sessions: DataFrame, subscriptions: DataFrame, period: DateRange
) -> DataFrame:
    """Return customers who are paying but inactive in ``period``, with their previous and next session times."""
    start = F.col(START)
    paying_customers = (
        filter_identified(
            filter_overlapping_subscriptions(
                filter_paying_periods(subscriptions), period
            )
        )
        .groupBy("customer_id")
        .agg(F.min("sub_start_ts").alias("paid_since"))
    )
    session_stats = sessions.groupBy("customer_id").agg(
        F.count_if(is_in_period(start, period)).alias("rows_in_window"),
        F.max(F.when(start < utc_midnight(period.first), start)).alias(
            "last_session_ts"
        ),
        F.min(F.when(start >= utc_midnight(period.day_after), start)).alias(
            "next_session_ts"
        ),
    )
    return (
        paying_customers.join(session_stats, "customer_id", "left")
        .filter(F.zeroifnull("rows_in_window") == 0)
        .drop("rows_in_window")
    )
