"""Audience jobs: customer profiles, engagement, retention and product usage."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import activity, cohorts, customers, events, trends
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings


def sessions_in_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the session rows that the KPIs are computed from."""
    return Run(spark, data_dir, settings).window_sessions


def customer_base(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the distinct registered customers, the denominator of the adoption rate."""
    return activity.customer_base(Run(spark, data_dir, settings).raw["customers"])


def active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the customers with a session in the window."""
    return activity.active_customers(
        Run(spark, data_dir, settings).window_sessions, settings.period
    )


def sessions_per_user(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each active customer's distinct sessions in the window."""
    return Run(spark, data_dir, settings).per_user


def engaged_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the users whose session count meets the engagement threshold."""
    return Run(spark, data_dir, settings).engaged


def top_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the 20 users with the most sessions in the window."""
    return activity.top_users(Run(spark, data_dir, settings).per_user)


def session_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the active users by session bucket: one, two, or three or more sessions."""
    return activity.session_buckets(Run(spark, data_dir, settings).per_user)


def bucket_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count week-over-week transitions between session buckets, including to and from inactivity."""
    run = Run(spark, data_dir, settings)
    return trends.bucket_transitions(run.sessions, run.sizing)


def customer_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per customer with their registration, activity, engagement and payment status."""
    return Run(spark, data_dir, settings).profiles


def engagement_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the customer funnel: registered, active, engaged and paying."""
    return customers.engagement_funnel(Run(spark, data_dir, settings).profiles)


def retention_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the retention rate of each weekly signup cohort in each subsequent week."""
    run = Run(spark, data_dir, settings)
    return cohorts.retention_cohorts(run.sessions, run.raw["customers"])


def feature_adoption(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each player feature's adoption rate among users with events, with a breakdown of its users."""
    run = Run(spark, data_dir, settings)
    return events.feature_adoption(
        run.events, run.engaged, run.subscriptions, settings.period
    )


def artist_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute artist reach among all listeners and among engaged listeners."""
    run = Run(spark, data_dir, settings)
    return events.artist_reach(
        run.events, run.raw["tracks"], run.raw["artists"], run.engaged, settings.period
    )


def genre_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute genre reach among all listeners and among engaged listeners."""
    run = Run(spark, data_dir, settings)
    return events.genre_reach(
        run.events, run.raw["tracks"], run.raw["artists"], run.engaged, settings.period
    )


def device_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report usage and user engagement by device."""
    run = Run(spark, data_dir, settings)
    return customers.device_usage(run.window_sessions, run.engaged, settings.period)


def time_to_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the distribution of days from a user's first session in the window to engagement."""
    sessions = Run(spark, data_dir, settings).window_sessions
    milestones = trends.engagement_milestones(
        sessions, settings.period, settings.min_sessions
    )
    return trends.time_to_engagement(milestones)
