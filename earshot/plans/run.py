"""Shared job context: raw tables, settings and output locations."""

import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import (
    activity,
    customers,
    events,
    subscriptions,
    tallies,
    timestamps,
)
from earshot.settings import Settings
from earshot.sources import catalog, files
from earshot.sources.partitions import KeyedTable
from earshot.sources.raw import RawTables
from earshot.sources.scratch import new_scratch_path
from earshot.sources.versions import VersionedFolder
from earshot.streaming.runner import StreamPaths, require_checkpoint_consistency

# Tables that the dashboard queries frequently. Their size is bounded by the time range they cover.
DASHBOARD_TABLES = {
    "kpi1",
    "kpi2",
    "kpi3",
    "kpi_summary",
    "sessions_5m",
    "sessions_alerts",
}


class Run:
    """Context for one job run. Tables are loaded lazily, and only ``sizing`` triggers computation on access."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.spark = spark
        self.raw = RawTables(spark, data_dir, settings.table_paths)
        self.settings = settings

    @cached_property
    def sessions(self) -> DataFrame:
        """Sessions with normalized start timestamps."""
        return timestamps.normalize_sessions(self.raw.timed("sessions"))

    @cached_property
    def sizing(self) -> tallies.SkewProfile:
        """Skew profile for partitioning the full session history. Uses raw rows to avoid parsing timestamps."""
        return tallies.profile_skew(self.raw["sessions"])

    @cached_property
    def window_sessions(self) -> DataFrame:
        """Sessions that start in the analysis window. Cheaper to load than the full history."""
        return self.sessions_around()

    def sessions_around(self, before: int = 0, after: int = 0) -> DataFrame:
        """Return the sessions that start in the analysis window, extended by ``before`` and ``after`` days."""
        return timestamps.normalize_window(
            self.raw.timed("sessions"), self.settings.period.widened(before, after)
        )

    @cached_property
    def subscriptions(self) -> DataFrame:
        """Subscriptions with normalized periods."""
        return subscriptions.normalize_subscriptions(self.raw["subscriptions"])

    @cached_property
    def events(self) -> DataFrame:
        """Player events with normalized timestamps."""
        return events.normalize_events(self.raw.timed("session_events"))

    @cached_property
    def per_user(self) -> DataFrame:
        """Session count per active customer in the analysis window."""
        return activity.sessions_per_user(self.window_sessions, self.settings.period)

    @cached_property
    def engaged(self) -> DataFrame:
        """Users who meet the session threshold in the analysis window."""
        return activity.engaged_users(self.per_user, self.settings.min_sessions)

    @cached_property
    def profiles(self) -> DataFrame:
        """Activity and subscription status of each known customer in the analysis window."""
        return customers.customer_profile(
            self.window_sessions,
            self.raw["customers"],
            self.subscriptions,
            self.settings.period,
            self.settings.min_sessions,
        )

    @cached_property
    def output(self) -> str:
        """Root path of the curated layer."""
        return self.settings.output or new_scratch_path(self.spark)

    def location(self, *parts: str) -> str:
        """Return a path in the curated layer."""
        return files.join(self.output, *parts)

    def model_store(self, name: str) -> VersionedFolder:
        """Return the directory that stores every trained version of the model ``name``."""
        return VersionedFolder(self.spark, self.location("models", name))

    def stream_paths(
        self, name: str, source_table: str = "sessions", windowed: bool = False
    ) -> StreamPaths:
        """Return the paths for the stream ``name``, which reads the files of a raw table.

        The state of a ``windowed`` stream is only valid for one analysis window and session threshold.
        Both are part of the path, so changing either starts from empty state instead of mixing counts.
        """
        if windowed:
            period = self.settings.period
            name = f"{name}/{period.first}_{period.last}_{self.settings.min_sessions}"
        checkpoint_root = self.settings.checkpoint or self.location("checkpoints")
        paths = StreamPaths(
            self.raw.path(source_table),
            self.location(name),
            files.join(checkpoint_root, name),
            self.settings.file_format,
        )
        require_checkpoint_consistency(self.spark, paths)
        return paths

    def replay_paths(self, name: str) -> StreamPaths:
        """Return new, empty paths that isolate a replay from live streams. Output goes to the curated layer."""
        scratch = new_scratch_path(self.spark)
        output = self.location("replays", name, uuid.uuid4().hex[:12])
        landing = files.join(scratch, "landing")
        checkpoint = files.join(scratch, "checkpoint")
        return StreamPaths(landing, output, checkpoint, self.settings.file_format)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table, in the catalog and at ``<output>/<name>``, and read it back."""
        return self.publish_all({name: df}, partition_by)[name]

    def publish_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Overwrite several tables and read them back. No table is replaced until all have been written."""
        database = self.settings.database
        file_format = self.settings.file_format
        if DASHBOARD_TABLES.issuperset(tables):
            return catalog.publish_tables(tables, self.output, database, file_format)
        return catalog.replace_tables(
            tables, self.output, database, file_format, partition_by
        )

    def register(
        self, name: str, table: KeyedTable, hidden_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Register an upserted table in the catalog and read it back."""
        return catalog.register_keyed_table(
            table, name, self.settings.database, hidden_columns
        )
