"""End-to-end pipeline that produces the six dashboard tables."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import activity, kpis, spikes, star, traffic, validation
from earshot.operators.frames import stack
from earshot.operators.timestamps import START
from earshot.plans import classifier, live
from earshot.plans.run import Run
from earshot.session import run_concurrently
from earshot.settings import DEFAULTS, Settings
from earshot.sources import catalog, files
from earshot.sources.deliveries import split_by_time
from earshot.sources.scratch import materialize, new_scratch_path, staged

# Metrics reported when each dashboard table is read back; the last one is the headline metric.
METRIC_COLUMNS = {
    "kpi1": kpis.ADOPTION_COLUMNS,
    "kpi2": kpis.ENGAGEMENT_COLUMNS,
    "kpi3": kpis.PAID_SHARE_COLUMNS,
    "kpi_summary": ("value",),
    "sessions_5m": ("sessions",),
    "sessions_alerts": ("sessions", "spike_flag", "recent_avg", "recent_p95"),
}

FOLDER_FORMATS = ("parquet", "orc")

log = logging.getLogger(__name__)


def full_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate inputs, compute KPIs, update traffic and alerts, train the classifier and publish.

    Returns each published table's row count and headline metric, as read back from the catalog.
    The KPIs and the classifier share a single scan of the sessions. The traffic stream runs
    concurrently and reads only new files.
    """
    run = Run(
        spark,
        data_dir,
        replace(settings, output=settings.output or new_scratch_path(spark)),
    )
    _validate(run)

    def run_traffic_branch() -> dict[str, DataFrame]:
        return _build_traffic_tables(live.catch_up_traffic(run))

    def run_user_branch() -> dict[str, DataFrame]:
        per_user = materialize(run.per_user)
        steps = (
            partial(step, run, per_user)
            for step in (_build_kpi_tables, classifier.train_and_report)
        )
        return run_concurrently(spark, *steps)[0]

    user_tables, traffic_tables = run_concurrently(
        spark, run_user_branch, run_traffic_branch
    )
    return _summarize_tables(run.publish_all(user_tables | traffic_tables))


def publish_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the dashboard in batch as of the start of the window's last month, then refresh it.

    Returns all metrics from the six tables, as read back after the refresh.
    """
    run = Run(spark, data_dir, settings)
    for tables in _build_dashboard_snapshots(run):
        published = run.publish_all(tables)
    metrics = stack(_unpivot_metrics(name, table) for name, table in published.items())
    return metrics.select("table_name", "window_start", "metric", "value")


def publish_dashboard_folders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and then refresh the six tables as plain Parquet and ORC directories at ``<output>/<format>/<table>``.

    Returns each table's row count and headline metric after each publish, read by format and path without the catalog.
    """
    run = Run(spark, data_dir, settings)
    summaries = []
    for snapshot_id, tables in enumerate(_build_dashboard_snapshots(run), start=1):
        for file_format in FOLDER_FORMATS:
            root = run.location(file_format)
            catalog.replace_folders(tables, root, file_format)
            published = {
                name: catalog.read_curated(spark, files.join(root, name), file_format)
                for name in tables
            }
            metadata = {
                "publication": F.lit(snapshot_id),
                "format": F.lit(file_format),
                "path": F.col("table_name"),
            }
            summaries.append(
                materialize(_summarize_tables(published)).withColumns(metadata)
            )
    return stack(summaries).select(
        "publication", "format", "table_name", "path", "n_rows", "headline"
    )


def dashboard_star_schema(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``fact_daily_activity``, ``dim_customer`` and ``dim_date``, and return the denormalized join."""
    run = Run(spark, data_dir, settings)
    dim_customer = staged(star.build_customer_dimension(run.raw["customers"]))
    dim_date = star.build_date_dimension(run.raw["dates"])
    fact = staged(
        star.build_daily_activity_fact(
            run.sessions, run.subscriptions, dim_customer, dim_date, run.sizing
        )
    )
    tables = {star.FACT: fact, star.CUSTOMERS: dim_customer, star.CALENDAR: dim_date}
    star.require_referential_integrity(tables)
    return star.denormalize(run.publish_all(tables))


def _build_dashboard_snapshots(run: Run) -> Iterator[dict[str, DataFrame]]:
    """Yield the snapshot from before the window's last month, then the current one, parsing timestamps only once."""
    settings = run.settings
    all_sessions = staged(
        run.sessions.select("session_id", "customer_id", START, "arrived_at")
    )
    earlier_sessions, _ = split_by_time(
        all_sessions, "arrived_at", settings.period.month_starts()[-1:]
    )
    for sessions in (earlier_sessions, all_sessions):
        windows = traffic.closed_windows(
            sessions, delay_minutes=settings.watermark_minutes
        )
        yield _build_kpi_tables(
            run, activity.sessions_per_user(sessions, settings.period)
        ) | _build_traffic_tables(windows)


def _summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return stack(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.sum(METRIC_COLUMNS[name][-1]).cast("double").alias("headline"),
        )
        for name, table in tables.items()
    )


def _validate(run: Run) -> None:
    tables = run.raw.several(validation.ENTITY_TABLES)
    for name, columns in validation.REQUIRED_COLUMNS.items():
        validation.require_columns(name, tables[name], columns)
    for table_stats in validation.validate_tables(tables).collect():
        log.info("Table %s has %d rows and %d columns", *table_stats)


def _build_kpi_tables(run: Run, per_user: DataFrame) -> dict[str, DataFrame]:
    settings = run.settings
    counts = kpis.count_populations(
        per_user,
        run.raw["customers"],
        run.subscriptions,
        settings.period,
        settings.min_sessions,
    )
    return kpis.build_kpi_tables(materialize(counts), settings.min_sessions)


def _build_traffic_tables(windows: DataFrame) -> dict[str, DataFrame]:
    return {"sessions_5m": windows, "sessions_alerts": spikes.spike_alert(windows)}


def _unpivot_metrics(name: str, table: DataFrame) -> DataFrame:
    """Unpivot a table's metrics into ``metric, value`` rows. ``kpi_summary`` is already in long format."""
    if "metric" not in table.columns:
        id_columns = [column for column in table.columns if column == "window_start"]
        value_columns = [
            F.col(metric).cast("double").alias(metric)
            for metric in METRIC_COLUMNS[name]
        ]
        table = table.unpivot(id_columns, value_columns, "metric", "value")
    return table.withColumn("table_name", F.lit(name))
