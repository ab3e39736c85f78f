"""Ingestion jobs that normalize and clean the raw exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import utc_date
from earshot.operators import curation, events, timestamps
from earshot.operators.timestamps import START
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings
from earshot.sources import archive, raw
from earshot.sources.scratch import new_scratch_path, staged

log = logging.getLogger(__name__)


def normalize_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the sessions' mixed epochs and date strings into one timestamp column, keeping every row."""
    sessions = Run(spark, data_dir, settings).sessions
    return sessions.select(
        "session_id", "customer_id", timestamps.raw_time(sessions), START
    )


def normalize_epochs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert event epochs, whose unit varies by row, to timestamps."""
    event_epochs = (
        Run(spark, data_dir, settings).raw["session_events"].select("event_id", "ts")
    )
    return timestamps.normalize_epochs(event_epochs)


def normalize_subscriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse subscription date strings into periods, flagging rows without a valid period."""
    return Run(spark, data_dir, settings).subscriptions


def read_tree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write sessions to year/month directories by arrival time and read them back as one table."""
    sessions = Run(spark, data_dir, settings).raw["sessions"]
    root = new_scratch_path(spark)
    archive.write_dated_tree(sessions, root)
    log.info("Filed the sessions below %s", root)
    return raw.read_tree(spark, root, sessions.schema)


def file_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report file, byte and row counts for each year/month directory of sessions."""
    return archive.folder_inventory(
        archive.file_inventory(read_tree(spark, data_dir, settings))
    )


def clean_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish deduplicated sessions, partitioned by start year and month, and quarantine invalid rows."""
    run = Run(spark, data_dir, settings)
    start_date = utc_date(F.col(START))
    partition_columns = {
        "start_year": F.year(start_date),
        "start_month": F.month(start_date),
    }
    deduplicated = curation.deduplicate_sessions(run.sessions).withColumns(
        partition_columns
    )
    run.publish(
        "sessions_quarantine",
        curation.get_rejected_sessions(run.sessions).hint("rebalance"),
    )
    return run.publish(
        "sessions_clean", deduplicated, partition_by=list(partition_columns)
    ).drop(*partition_columns)


def merge_event_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the current and archived event exports as one table, deduplicating their overlap."""
    run = Run(spark, data_dir, settings)
    current = run.raw.timed("session_events")
    archived = run.raw.timed("archived_events")
    for column, types in events.diff_schemas(current, archived).items():
        current_type, archived_type = (dtype or "absent" for dtype in types)
        log.warning(
            "Column %s is %s in the current export and %s in the archive",
            column,
            current_type,
            archived_type,
        )
    return run.publish("player_events", events.merge_event_exports(current, archived))


def session_playback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish play, skip and listening metrics per session, and quarantine events with no matching session."""
    run = Run(spark, data_dir, settings)
    player_events = events.merge_event_exports(
        run.raw.timed("session_events"), run.raw.timed("archived_events")
    )
    joined_events = staged(
        events.match_events_to_sessions(
            player_events, curation.deduplicate_sessions(run.sessions)
        )
    )
    tables = {
        "session_playback": events.summarize_session_playback(joined_events),
        "playback_quarantine": joined_events.filter(F.col(START).isNull()).drop(START),
    }
    return run.publish_all(tables)["session_playback"]
