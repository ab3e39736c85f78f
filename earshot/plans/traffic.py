"""Batch jobs over the full traffic history, for alert tuning and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from earshot.models import forecast
from earshot.operators import spikes, traffic
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings

FORECAST_DAYS = 14
BACKTEST_LEAD_DAYS = 20


def traffic_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill exact session and customer counts per 5-minute window."""
    return traffic.traffic_windows(Run(spark, data_dir, settings).sessions)


def session_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute sessions per minute for each 5-minute window."""
    return traffic.session_rate(
        traffic_windows(spark, data_dir, settings).drop("customers")
    )


def window_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill 5-minute windows with approximate customer counts, shuffling sketches instead of IDs."""
    return traffic.traffic_windows(Run(spark, data_dir, settings).sessions, exact=False)


def latest_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest 12 windows, including those the stream has not yet finalized."""
    windows = traffic_windows(spark, data_dir, settings).drop("customers")
    return traffic.latest_windows(windows, spikes.BASELINE_WINDOWS)


def recent_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean and 95th percentile over the latest 12 windows, including open ones."""
    return spikes.recent_baseline(traffic_windows(spark, data_dir, settings))


def spike_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the spike alert by evaluating it as of each historical window."""
    return spikes.spike_history(traffic_windows(spark, data_dir, settings))


def spike_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group consecutive flagged windows into incidents, so that each surge raises a single alert."""
    windows = traffic_windows(spark, data_dir, settings).drop("customers")
    return spikes.spike_episodes(spikes.spike_history(windows))


def spike_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each spike's cause: many listeners, one high-volume account, anonymous traffic or duplicates."""
    run = Run(spark, data_dir, settings)
    return spikes.spike_causes(run.sessions, run.sizing)


def seasonal_traffic_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag spikes and drops relative to the same time on recent days, to control for daily seasonality."""
    sessions = Run(spark, data_dir, settings).sessions_around(
        before=spikes.BASELINE_WINDOWS
    )
    return spikes.seasonal_anomalies(sessions, settings.period)


def traffic_outages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List zero-traffic intervals in the analysis period where recent days predict substantial traffic."""
    return spikes.traffic_outages(seasonal_traffic_anomalies(spark, data_dir, settings))


def concurrent_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute peak concurrent sessions per hour, for sizing playback capacity."""
    return traffic.concurrent_sessions(
        Run(spark, data_dir, settings).sessions, settings.period
    )


def traffic_calendar_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute typical and peak 5-minute traffic by hour for workdays, weekends and holidays."""
    run = Run(spark, data_dir, settings)
    return traffic.traffic_calendar_profile(
        run.window_sessions, run.raw["dates"], settings.period
    )


def arrival_lateness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the late rows the stream would drop at each candidate delay, for tuning the watermark."""
    return traffic.arrival_lateness(Run(spark, data_dir, settings).sessions)


def traffic_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast hourly sessions for the two weeks after the analysis period, alongside actuals."""
    return forecast.traffic_forecast(
        Run(spark, data_dir, settings).sessions,
        settings.period.following(FORECAST_DAYS),
    )


def holiday_traffic_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest a holiday-aware two-week forecast starting 20 days before the analysis period ends."""
    run = Run(spark, data_dir, settings)
    horizon = settings.period.following(FORECAST_DAYS).shifted(-BACKTEST_LEAD_DAYS)
    return forecast.traffic_forecast(run.sessions, horizon, run.raw["dates"])
