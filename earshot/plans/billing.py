"""Subscription jobs: paid customers, tenure, conversion and usage by plan."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import cohorts, customers, subscriptions
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings


def classify_subscriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each subscription row with the flags that determine whether it counts towards the paid share."""
    subscriptions_df = Run(spark, data_dir, settings).subscriptions
    flag_columns = ("has_period", "in_window", "is_paid", "is_live", "qualifies")
    return subscriptions.classify_subscriptions(
        subscriptions_df, settings.period
    ).select(
        "subscription_id", "customer_id", "sub_start_ts", "sub_end_ts", *flag_columns
    )


def subscriptions_overlapping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the subscription rows whose period overlaps the window."""
    subscriptions_df = Run(spark, data_dir, settings).subscriptions
    return subscriptions.filter_overlapping_subscriptions(
        subscriptions_df, settings.period
    )


def paid_subscriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the subscription rows for paid plans, regardless of status."""
    return subscriptions.filter_paid_subscriptions(
        Run(spark, data_dir, settings).subscriptions
    )


def live_subscriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the subscription rows with a live status."""
    return subscriptions.filter_live_subscriptions(
        Run(spark, data_dir, settings).subscriptions
    )


def paid_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the customers with a live paid plan in the window."""
    return subscriptions.get_paid_customers(
        Run(spark, data_dir, settings).subscriptions, settings.period
    )


def paid_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each customer's paid periods into contiguous intervals, showing tenure, churn and reactivation."""
    return subscriptions.get_paid_intervals(
        Run(spark, data_dir, settings).subscriptions
    )


def daily_paid_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total, gained and lost paying customers for each calendar day."""
    run = Run(spark, data_dir, settings)
    return subscriptions.daily_paid_customers(run.subscriptions, run.raw["dates"])


def paid_conversion_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report paid conversions and time to conversion for each monthly signup cohort."""
    run = Run(spark, data_dir, settings)
    return cohorts.paid_conversion_cohorts(run.raw["customers"], run.subscriptions)


def plan_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count monthly plan transitions to show which upgrades and downgrades affect the paid share."""
    return subscriptions.plan_changes(Run(spark, data_dir, settings).subscriptions)


def sessions_by_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each session to the customer's plan as of that day, to compare usage across plans."""
    run = Run(spark, data_dir, settings)
    return subscriptions.sessions_by_plan(run.sessions, run.subscriptions)


def dormant_paid_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the paying customers with no sessions in the window, a churn risk not visible in the paid share."""
    run = Run(spark, data_dir, settings)
    return customers.dormant_paid_customers(
        run.sessions, run.subscriptions, settings.period
    )
