"""Scheduled incremental jobs. Each processes the files added since its last run with the same output path."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.incremental.kpi_history import KpiHistory
from earshot.incremental.subscription_table import SubscriptionTable
from earshot.incremental.traffic_table import TrafficTable
from earshot.operators import spikes, subscriptions, traffic
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings
from earshot.streaming import ingest
from earshot.streaming.alerts import SpikeLog
from earshot.streaming.distinct import DistinctTraffic
from earshot.streaming.engaged import WORKING_COLUMNS, EngagedUsers
from earshot.streaming.health import HealthLog
from earshot.streaming.monitor import TrafficMonitor
from earshot.streaming.runner import (
    LARGE_STATE_CONF,
    SKETCH_STATE_CONF,
    apply_batches,
    preview_sessions,
    stream_catch_up,
    stream_files,
    stream_sessions,
)
from earshot.streaming.traffic import sliding_counts, tier_counts


def stream_traffic_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append finalized 5-minute windows with approximate customer counts, and log a heartbeat."""
    return catch_up_traffic(Run(spark, data_dir, settings))


def traffic_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the traffic stream on new files and return its windows in time order, with sessions per minute."""
    return traffic.traffic_timeline(stream_traffic_windows(spark, data_dir, settings))


def spike_alert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the traffic stream on new files and publish ``sessions_alerts`` with the latest window's spike status."""
    run = Run(spark, data_dir, settings)
    return run.publish("sessions_alerts", spikes.spike_alert(catch_up_traffic(run)))


def stream_sliding_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append session counts and approximate customer counts for a 1-hour window that slides every 5 minutes."""
    paths = Run(spark, data_dir, settings).stream_paths("traffic_trailing_hour")
    counts = sliding_counts(
        stream_sessions(spark, paths), delay_minutes=settings.watermark_minutes
    )
    return stream_catch_up(counts, paths, SKETCH_STATE_CONF)


def stream_distinct_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append exact 5-minute counts after deduplicating redelivered sessions."""
    paths = Run(spark, data_dir, settings).stream_paths("traffic_distinct")
    distinct_traffic = DistinctTraffic(spark, paths.output, paths.file_format)
    distinct_traffic.catch_up(
        stream_sessions(spark, paths), paths.checkpoint, settings.watermark_minutes
    )
    return distinct_traffic.read()


def stream_traffic_by_tier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append 5-minute counts by listener tier: paid, free or anonymous."""
    run = Run(spark, data_dir, settings)
    paths = run.stream_paths("traffic_by_tier")
    # Write the intervals to files so Spark has accurate size statistics when choosing a join strategy.
    paid_intervals = run.publish(
        "paid_spells", subscriptions.get_paid_intervals(run.subscriptions)
    )
    sessions = stream_sessions(spark, paths)
    preview = preview_sessions(sessions, paths)
    counts = tier_counts(
        sessions,
        paid_intervals,
        delay_minutes=settings.watermark_minutes,
        preview=preview,
    )
    return stream_catch_up(counts, paths, LARGE_STATE_CONF)


def update_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new sessions to the normalized table, partitioned by start date, evolving its schema for new columns."""
    paths = Run(spark, data_dir, settings).stream_paths("sessions_ingested")
    # Always write Parquet: downstream jobs may read this table, and they only accept Parquet input.
    return ingest.ingest_sessions(spark, paths._replace(file_format="parquet"))


def update_spike_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect spikes in the windows finalized by new session files and return the full spike log."""
    paths = Run(spark, data_dir, settings).stream_paths("spike_log")
    spike_log = SpikeLog(spark, paths.output, paths.file_format)
    spike_log.catch_up(
        stream_sessions(spark, paths), paths.checkpoint, settings.watermark_minutes
    )
    return spike_log.alerts()


def update_engaged_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update ``user_engagement`` with each customer's session count and the time they became engaged."""
    run = Run(spark, data_dir, settings)
    paths = run.stream_paths("user_engagement", windowed=True)
    users = EngagedUsers(
        spark, paths.output, settings.period, settings.min_sessions, paths.file_format
    )
    users.catch_up(stream_sessions(spark, paths), paths.checkpoint)
    return run.register("user_engagement", users.table, WORKING_COLUMNS)


def update_kpi_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a row to ``kpi_history`` for the new session files, without reprocessing earlier files."""
    run = Run(spark, data_dir, settings)
    paths = run.stream_paths("kpi_history", windowed=True)
    history = KpiHistory(
        paths.output,
        run.raw["customers"],
        run.subscriptions,
        settings.period,
        settings.min_sessions,
        paths.file_format,
    )
    apply_batches(stream_sessions(spark, paths), paths.checkpoint, history.apply)
    return run.register("kpi_history", history.table)


def update_exact_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update ``traffic_exact``, merging late-arriving rows into past windows with no limit on lateness."""
    run = Run(spark, data_dir, settings)
    paths = run.stream_paths("traffic_exact")
    traffic_table = TrafficTable(spark, paths.output, paths.file_format)
    apply_batches(stream_sessions(spark, paths), paths.checkpoint, traffic_table.apply)
    return run.register("traffic_exact", traffic_table.table)


def update_subscriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert new subscription exports into ``subscriptions_current``."""
    run = Run(spark, data_dir, settings)
    paths = run.stream_paths("subscriptions_current", "subscriptions")
    target = SubscriptionTable(spark, paths.output, paths.file_format)
    apply_batches(stream_files(spark, paths), paths.checkpoint, target.apply)
    return run.register("subscriptions_current", target.table)


def build_traffic_monitor(run: Run) -> TrafficMonitor:
    """Build a long-running traffic monitor that keeps ``traffic_live`` and ``sessions_alerts`` up to date."""
    return TrafficMonitor(
        run.spark,
        run.stream_paths("traffic_live"),
        partial(run.publish, "sessions_alerts"),
    )


def catch_up_traffic(run: Run) -> DataFrame:
    """Run the 5-minute traffic stream with health logging and return all windows written so far."""
    health_log = HealthLog(
        run.spark, run.location("traffic_health"), run.settings.file_format
    )
    return health_log.run_traffic_stream(
        run.stream_paths("traffic_5m"), run.settings.watermark_minutes
    )
