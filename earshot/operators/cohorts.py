"""Retention and paid conversion by signup cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import percentage
from earshot.functions.times import month_start, utc_date, week_start
from earshot.operators.activity import filter_identified, filter_timestamped_sessions
from earshot.operators.subscriptions import filter_paid_subscriptions
from earshot.operators.timestamps import START

QUICK_CONVERSION_DAYS = 30


def get_signup_dates(customers: DataFrame) -> DataFrame:
    """Return the earliest ``signup_date`` for each ``customer_id`` that has one."""
    signups = filter_identified(customers).filter(F.col("signup_date").isNotNull())
    return signups.groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))


def retention_cohorts(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the percentage of each weekly signup cohort that starts a session in each week since signup."""
    cohort_members = get_signup_dates(customers).select(
        "customer_id", week_start(F.col("signup_date")).alias("cohort_week")
    )
    cohort_sizes = cohort_members.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    active_weeks = (
        filter_timestamped_sessions(sessions)
        .select("customer_id", week_start(utc_date(F.col(START))).alias("week"))
        .distinct()
    )
    week_number = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.join(cohort_members, "customer_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(F.count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_week")
        .select(
            "cohort_week",
            "week_number",
            "cohort_size",
            "active_customers",
            percentage("active_customers", "cohort_size").alias("retention_pct"),
        )
    )


def paid_conversion_cohorts(
    customers: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute paid conversions and time to convert for each monthly signup cohort.

    Status is ignored because a later cancellation does not undo a conversion. The exact median
    stores one count per distinct number of days, so its aggregation buffer stays small for any cohort.
    """
    paid_starts = (
        filter_paid_subscriptions(subscriptions)
        .filter("has_period")
        .select("customer_id", utc_date(F.col("sub_start_ts")).alias("paid_on"))
        .distinct()
    )
    days_to_convert = F.datediff("paid_on", "signup_date")
    return (
        get_signup_dates(customers)
        .join(paid_starts, "customer_id", "left")
        .groupBy("customer_id", "signup_date")
        .agg(F.min(F.when(days_to_convert >= 0, days_to_convert)).alias("days"))
        .groupBy(month_start(F.col("signup_date")).alias("cohort_month"))
        .agg(
            F.count("*").alias("customers"),
            F.count("days").alias("converted"),
            F.count_if(F.col("days") <= QUICK_CONVERSION_DAYS).alias("converted_30d"),
            percentage(F.count("days"), F.count("*")).alias("conversion_pct"),
            F.median("days").alias("median_days"),
        )
    )
