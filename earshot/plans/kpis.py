"""Jobs that compute the headline KPIs and their trends."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import customers, kpis, rollups, timestamps, trends
from earshot.operators.frames import stack
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings

LATER_WINDOW_DAYS = 14


def adoption_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``kpi1``: customers with a session in the window, as a share of registered customers."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "kpi1",
        kpis.adoption_rate(run.window_sessions, run.raw["customers"], settings.period),
    )


def engagement_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``kpi2``: the share of active users who meet the session threshold."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "kpi2",
        kpis.engagement_rate(
            run.window_sessions, settings.period, settings.min_sessions
        ),
    )


def paid_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``kpi3``: the ratio of customers with an active paid subscription to active customers."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "kpi3", kpis.paid_share(run.window_sessions, run.subscriptions, settings.period)
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``kpi_summary``: all three KPI percentages, computed in a single scan of the sessions."""
    run = Run(spark, data_dir, settings)
    counts = kpis.count_populations(
        run.per_user,
        run.raw["customers"],
        run.subscriptions,
        settings.period,
        settings.min_sessions,
    )
    return run.publish("kpi_summary", kpis.kpi_summary(counts, settings.min_sessions))


def partitioned_kpi_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write sessions partitioned by start date, then publish their KPIs for the window and one two weeks later."""
    run = Run(spark, data_dir, settings)
    rebalanced = timestamps.with_start_date(run.sessions).hint(
        "rebalance", timestamps.START_DATE
    )
    sessions = run.publish(
        "sessions_by_day", rebalanced, partition_by=[timestamps.START_DATE]
    )
    accounts = (run.raw["customers"], run.subscriptions)
    window_kpis = [
        kpis.compute_window_kpis(
            timestamps.normalize_window(sessions, period),
            *accounts,
            period,
            settings.min_sessions
        )
        for period in (settings.period, settings.period.shifted(LATER_WINDOW_DAYS))
    ]
    return run.publish("window_kpis", stack(window_kpis))


def paid_share_among_active(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the percentage of active customers who are also paying, which cannot exceed 100."""
    run = Run(spark, data_dir, settings)
    return kpis.paid_share_among_active(
        run.window_sessions, run.subscriptions, settings.period
    )


def engagement_cutoff_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the engagement rate and the paid share of engaged users across session thresholds."""
    run = Run(spark, data_dir, settings)
    return kpis.engagement_cutoff_curve(
        run.window_sessions, run.subscriptions, settings.period
    )


def kpis_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break the KPIs down by country and signup channel, with all subtotals."""
    run = Run(spark, data_dir, settings)
    return customers.kpis_by_segment(run.profiles, run.raw["customers"])


def kpi_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the window-to-date KPIs for each day of the window."""
    run = Run(spark, data_dir, settings)
    return trends.kpi_trend(
        run.window_sessions,
        run.raw["customers"],
        run.subscriptions,
        settings.period,
        settings.min_sessions,
    )


def kpis_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the KPIs for every calendar month of the session history."""
    run = Run(spark, data_dir, settings)
    return trends.kpis_by_month(
        run.sessions,
        run.raw["customers"],
        run.subscriptions,
        settings.min_sessions,
        run.sizing,
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily, rolling weekly and rolling monthly active users (DAU/WAU/MAU), plus stickiness."""
    return trends.rolling_active_users(Run(spark, data_dir, settings).sessions)


def rolling_engagement_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the engagement rate for each day over a rolling window the length of the analysis window."""
    run = Run(spark, data_dir, settings)
    return trends.rolling_engagement_rate(
        run.sessions, settings.period.days, settings.min_sessions, run.sizing
    )


def approx_active_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish compact daily summaries and roll them up to estimate active customers over longer periods."""
    run = Run(spark, data_dir, settings)
    daily_summaries = run.publish(
        "daily_activity", rollups.build_daily_summaries(run.sessions)
    )
    return rollups.roll_up(daily_summaries, settings.period)
