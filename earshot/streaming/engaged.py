"""Streaming table of each customer's session count and the time they became engaged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.activity import (
    SESSION_COUNT_COLUMN,
    is_engaged,
    sessions_in_window,
)
from earshot.operators.frames import stack
from earshot.operators.ordering import top_n_per_key
from earshot.operators.timestamps import START
from earshot.settings import MIN_ENGAGED_SESSIONS, DateRange
from earshot.sources.partitions import KeyedTable
from earshot.sources.scratch import materialize
from earshot.streaming.runner import LARGE_STATE_CONF, apply_batches

# Stored per customer for later loads, but excluded from the published table.
WORKING_COLUMNS = ("earliest",)


def session_changes(sessions: DataFrame, period: DateRange) -> DataFrame:
    """Return the earliest start and an ``is_new`` flag for each session in a micro-batch, in update mode.

    State is keyed by customer and session, which spreads a shared account across all tasks. Late rows
    are always accepted, so there is no watermark; ``period`` bounds the state instead. The current
    timestamp is fixed per batch, even on retry, so a session with only one batch timestamp is new.
    """
    return (
        sessions_in_window(sessions, period)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("customer_id", "session_id")
        .agg(
            F.min(START).alias(START),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


class EngagedUsers:
    """Engagement table with one row per customer, upserted from :func:`session_changes`.

    A late row can move ``engaged_at`` earlier, so each customer's ``min_sessions`` earliest sessions
    are stored. Any other session can only enter that set through a new row, which has its own
    timestamp, so the result is exact regardless of arrival order or batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: DateRange,
        min_sessions: int = MIN_ENGAGED_SESSIONS,
        file_format: str = "parquet",
    ) -> None:
        self.table = KeyedTable(spark, root, "customer_id", file_format)
        self.period = period
        self.min_sessions = min_sessions

    def catch_up(self, sessions: DataFrame, checkpoint: str) -> None:
        """Process all new data in a stream of normalised sessions."""
        apply_batches(
            session_changes(sessions, self.period),
            checkpoint,
            self.apply,
            "update",
            LARGE_STATE_CONF,
        )

    def apply(self, changes: DataFrame, load_id: int) -> None:
        """Upsert the customers affected by one micro-batch of session changes."""
        # The stream only commits its state once the rows are consumed, even for a replayed batch.
        changes = materialize(changes)
        has_id = F.col("session_id").isNotNull()
        deltas = changes.groupBy("customer_id").agg(
            F.count_if(has_id & F.col("is_new")).alias(SESSION_COUNT_COLUMN)
        )
        earliest_sessions = (
            top_n_per_key(
                changes.filter(has_id),
                "customer_id",
                [START, "session_id"],
                self.min_sessions,
            )
            .groupBy("customer_id")
            .agg(F.collect_list(F.struct(START, "session_id")).alias("earliest"))
        )
        self.table.upsert(stack([deltas, earliest_sessions]), load_id, self._merge)

    def read(self) -> DataFrame:
        """Return ``customer_id, sessions_in_window, engaged, engaged_at`` as of the latest batch."""
        return self.table.rows().drop(*WORKING_COLUMNS)

    def _merge(self, partial_aggregates: DataFrame) -> DataFrame:
        return (
            partial_aggregates.groupBy("customer_id")
            .agg(
                F.sum(SESSION_COUNT_COLUMN).alias(SESSION_COUNT_COLUMN),
                F.sort_array(F.flatten(F.collect_list("earliest"))).alias("earliest"),
            )
            .withColumn(
                "earliest",
                F.slice(
                    _deduplicate_session_entries(F.col("earliest")),
                    1,
                    self.min_sessions,
                ),
            )
            .withColumn("engaged", is_engaged(self.min_sessions))
            .withColumn("engaged_at", F.get("earliest", self.min_sessions - 1)[START])
        )


def _deduplicate_session_entries(sorted_entries: Column) -> Column:
    """Keep the first entry per session in a time-sorted array. Duplicates are rare, so filter only if any exist."""
    session_ids = sorted_entries["session_id"]
    deduped = F.filter(
        sorted_entries,
        lambda entry, i: F.array_position(session_ids, entry["session_id"]) == i + 1,
    )
    return F.when(
        F.size(F.array_distinct(session_ids)) < F.size(session_ids), deduped
    ).otherwise(sorted_entries)
