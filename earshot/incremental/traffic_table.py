"""Exact windowed traffic counts that are updated when late data arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import add_minutes, utc_date
from earshot.operators.activity import filter_timestamped_sessions
from earshot.operators.traffic import WINDOW_MINUTES, window_end, window_start
from earshot.settings import WATERMARK_MINUTES
from earshot.sources import files
from earshot.sources.partitions import KeyedTable, PartitionedTable
from earshot.sources.scratch import staged


def is_late() -> Column:
    """Check whether a normalised row arrived more than an hour after its window ended."""
    deadline = add_minutes(window_start(), WINDOW_MINUTES + WATERMARK_MINUTES)
    return F.coalesce(F.col("arrived_at") > deadline, F.lit(False))


class TrafficTable:
    """Traffic windows upserted by ``window_start``, including a count of late rows per window.

    Distinct customer counts are not additive across loads, so each load also appends to ``visits``, which
    holds session counts per window and customer, partitioned by day. An update reads only the affected
    partitions and re-aggregates only the affected windows.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        self.table = KeyedTable(spark, root, "window_start", file_format)
        self.visits = PartitionedTable(
            spark, files.join(root, "_state", "visits"), "day", file_format
        )

    def apply(self, sessions: DataFrame, load_id: int) -> None:
        """Ingest normalised sessions and recompute the affected windows."""
        visits = (
            filter_timestamped_sessions(sessions)
            .groupBy(window_start(), "customer_id")
            .agg(
                F.count("*").alias("sessions"),
                F.count_if(is_late()).alias("late_sessions"),
            )
            .withColumns(
                {"day": utc_date(F.col("window_start")), "load": F.lit(load_id)}
            )
        )
        history = self.visits.read(self.visits.append(visits, load_id))
        load_windows = (
            history.filter(F.col("load") == load_id).select("window_start").distinct()
        )
        self.table.upsert(
            _aggregate_visits(
                history.join(staged(load_windows), "window_start", "left_semi")
            ),
            load_id,
        )


def _aggregate_visits(visits: DataFrame) -> DataFrame:
    session_count = F.col("sessions")
    late_count = F.col("late_sessions")
    action = (
        F.when(late_count == 0, "kept")
        .when(late_count == session_count, "inserted")
        .otherwise("updated")
    )
    return (
        visits.groupBy("window_start")
        .agg(
            F.sum(session_count).alias("sessions"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum(late_count).alias("late_sessions"),
        )
        .select(
            "window_start",
            window_end(),
            session_count,
            "customers",
            late_count,
            action.alias("action"),
        )
    )
