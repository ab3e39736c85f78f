"""Jobs that replay historical data through an incremental job in arrival order.

A replay shows what the job would have written, including the effects of late data and restarts. Use
it before scheduling a job or after changing its logic. Each run writes to a new directory under
``<output>/replays``, and upserted tables are registered as ``<name>_replay``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.incremental.kpi_history import KpiHistory
from earshot.incremental.subscription_table import SubscriptionTable
from earshot.incremental.traffic_table import TrafficTable, is_late
from earshot.operators.frames import combine_single_rows, stack
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings
from earshot.sources import catalog, files
from earshot.sources.deliveries import land_deliveries, split_by_time
from earshot.sources.scratch import materialize
from earshot.sources.time_columns import SOURCE_TIME_COLUMN
from earshot.streaming.alerts import SpikeLog
from earshot.streaming.engaged import WORKING_COLUMNS, EngagedUsers
from earshot.streaming.health import HealthLog
from earshot.streaming.monitor import TrafficMonitor
from earshot.streaming.runner import SKETCH_STATE_CONF, stream_catch_up, stream_sessions
from earshot.streaming.traffic import window_counts

DAILY_LOADS = 3
REPLAY_POLL_SECONDS = 0.1


def stream_traffic_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restart the 5-minute traffic stream after each monthly batch, dropping rows behind the watermark."""
    run = Run(spark, data_dir, settings)
    paths = run.replay_paths("traffic_5m")
    for _ in land_deliveries(_split_sessions_by_month(run), paths.source):
        windows = window_counts(
            stream_sessions(spark, paths), delay_minutes=settings.watermark_minutes
        )
        result = stream_catch_up(windows, paths, SKETCH_STATE_CONF)
    return result


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Log the spikes in each monthly batch, preserving the baseline across restarts."""
    run = Run(spark, data_dir, settings)
    paths = run.replay_paths("spike_log")
    spike_log = SpikeLog(spark, paths.output, paths.file_format)
    for _ in land_deliveries(_split_sessions_by_month(run), paths.source):
        spike_log.catch_up(
            stream_sessions(spark, paths), paths.checkpoint, settings.watermark_minutes
        )
    return spike_log.alerts()


def stream_engaged_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each customer's session count and the time they became engaged across monthly batches."""
    run = Run(spark, data_dir, settings)
    paths = run.replay_paths("user_engagement")
    users = EngagedUsers(
        spark, paths.output, settings.period, settings.min_sessions, paths.file_format
    )
    for _ in land_deliveries(_split_sessions_by_month(run), paths.source):
        users.catch_up(stream_sessions(spark, paths), paths.checkpoint)
    return run.register("user_engagement_replay", users.table, WORKING_COLUMNS)


def stream_health_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the traffic stream's health metrics, such as rows read and dropped, for each monthly batch."""
    run = Run(spark, data_dir, settings)
    paths = run.replay_paths("traffic_5m")
    health_log = HealthLog(
        spark, run.replay_paths("traffic_health").output, paths.file_format
    )
    for _ in land_deliveries(_split_sessions_by_month(run), paths.source):
        health_log.run_traffic_stream(paths, settings.watermark_minutes)
    return health_log.read()


def live_traffic_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep one traffic stream running across the monthly batches and snapshot its outputs after each."""
    run = Run(spark, data_dir, settings)
    paths = run.replay_paths("traffic_live")
    batches = _split_sessions_by_month(run)
    monitor = TrafficMonitor(
        spark,
        paths._replace(output=files.join(paths.output, "windows")),
        lambda alert: catalog.replace_folders(
            {"alert": alert}, paths.output, paths.file_format
        ),
    )
    # The stream starts before any data arrives, so write an empty file for schema inference.
    batches[0].limit(0).write.parquet(files.join(paths.source, "columns"))
    snapshots = []
    with monitor.running(settings.watermark_minutes, REPLAY_POLL_SECONDS) as query:
        for batch_id in land_deliveries(batches, paths.source):
            query.processAllAvailable()
            totals = monitor.windows().agg(
                F.lit(batch_id).alias("delivery"),
                F.count("*").alias("n_windows"),
                total("sessions").alias("total_sessions"),
            )
            alert = catalog.read_curated(
                spark, files.join(paths.output, "alert"), paths.file_format
            )
            snapshots.append(
                materialize(
                    combine_single_rows(totals, alert.drop("window_end", "customers"))
                )
            )
    return stack(snapshots)


def daily_kpi_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the KPIs in batches: a backfill, each of the window's last three days, then all later arrivals."""
    run = Run(spark, data_dir, settings)
    period = settings.period
    paths = run.replay_paths("kpi_history")
    history = KpiHistory(
        paths.output,
        run.raw["customers"],
        run.subscriptions,
        period,
        settings.min_sessions,
        paths.file_format,
    )
    cutoffs = [period.day_after - timedelta(days) for days in range(DAILY_LOADS + 1)]
    for batch_id, batch in enumerate(
        split_by_time(run.window_sessions, "arrived_at", cutoffs), start=1
    ):
        history.apply(batch, batch_id)
    return run.register("kpi_history_replay", history.table)


def traffic_late_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write traffic windows from the on-time rows, then merge in the late-arriving rows."""
    run = Run(spark, data_dir, settings)
    traffic_table = TrafficTable(
        spark, run.replay_paths("traffic_exact").output, settings.file_format
    )
    traffic_table.apply(run.sessions.filter(~is_late()), 1)
    traffic_table.apply(run.sessions.filter(is_late()), 2)
    return run.register("traffic_exact_replay", traffic_table.table)


def subscriptions_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the subscriptions as of the start of the window, then upsert all later versions."""
    run = Run(spark, data_dir, settings)
    target = SubscriptionTable(
        spark, run.replay_paths("subscriptions_current").output, settings.file_format
    )
    batches = split_by_time(
        run.raw["subscriptions"], "updated_at", [settings.period.first]
    )
    for batch_id, batch in enumerate(batches, start=1):
        target.apply(batch, batch_id)
    return run.register("subscriptions_current_replay", target.table)


def _split_sessions_by_month(run: Run) -> list[DataFrame]:
    """Split sessions by arrival at the window's month starts, normalizing first if time columns differ by file."""
    raw = run.raw.timed("sessions")
    sessions = run.sessions if SOURCE_TIME_COLUMN in raw.columns else raw
    return split_by_time(sessions, "arrived_at", run.settings.period.month_starts())
