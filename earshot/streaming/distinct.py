"""Exact streaming traffic counts, deduplicated so that retried sessions cannot cause a false spike."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.timestamps import START
from earshot.operators.traffic import WINDOW_MINUTES, traffic_windows
from earshot.settings import WATERMARK_MINUTES
from earshot.sources import files
from earshot.sources.scratch import materialize
from earshot.sources.versions import VersionedFolder
from earshot.streaming.open_windows import OpenWindowStore
from earshot.streaming.runner import LARGE_STATE_CONF, apply_batches, with_watermark
from earshot.streaming.window_log import WindowedTableSink

# IDs compress so well that coalescing partitions by shuffle size would need far more memory per task.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def distinct_sessions(
    sessions: DataFrame,
    minutes: int = WINDOW_MINUTES,
    delay_minutes: int = WATERMARK_MINUTES,
) -> DataFrame:
    """Deduplicate by customer and session within each window. A stream emits the rows when the window closes.

    Uses an aggregation instead of ``dropDuplicates`` because only an aggregation combines duplicates
    before the shuffle. State is keyed by session, which also spreads a busy window across partitions.
    """
    return (
        with_watermark(sessions, delay_minutes)
        .groupBy(F.window(START, f"{minutes} minutes"), "customer_id", "session_id")
        .count()
        .select(F.col("window.start").alias(START), "customer_id", "session_id")
    )


class DistinctTraffic:
    """Append-only table of exact distinct session and customer counts per closed window.

    Each micro-batch is aggregated together with the rows of previously open windows. Only rows of windows that
    remain open are checkpointed, so a window that opens and closes within one batch needs no state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        minutes: int = WINDOW_MINUTES,
    ) -> None:
        self.log = WindowedTableSink(spark, root, file_format)
        self.file_format = file_format
        self.minutes = minutes

    def catch_up(
        self,
        sessions: DataFrame,
        checkpoint: str,
        delay_minutes: int = WATERMARK_MINUTES,
    ) -> None:
        """Process all new data in a stream of normalised sessions."""
        spark = sessions.sparkSession
        if files.exists(spark, files.join(checkpoint, "state")):
            # A checkpoint that keeps its open windows in Spark's state store must continue to use it.
            deduplicated = distinct_sessions(sessions, self.minutes, delay_minutes)
            apply_batches(deduplicated, checkpoint, self.apply, tuning=LARGE_STATE_CONF)
            return
        session_starts = sessions.select(START, "customer_id", "session_id")
        state_folder = VersionedFolder(
            spark, files.join(checkpoint, "open_windows"), self.file_format
        )
        window_store = OpenWindowStore(
            state_folder, session_starts.schema, self.minutes, delay_minutes
        )

        def process_batch(batch_df: DataFrame, load_id: int) -> None:
            rows = window_store.resume(batch_df, load_id)
            windows = materialize(
                traffic_windows(
                    distinct_sessions(rows, self.minutes, delay_minutes), self.minutes
                )
            )
            window_store.hold(rows, windows, load_id)
            self.log.append(
                windows.filter(
                    F.unix_seconds("window_end") <= window_store.watermark(load_id)
                ),
                load_id,
            )

        apply_batches(
            session_starts, checkpoint, process_batch, tuning=NO_COALESCE_CONF
        )

    def apply(self, deduplicated: DataFrame, load_id: int) -> None:
        """Aggregate one micro-batch of :func:`distinct_sessions` by window and append the counts."""
        # The stream only commits its state once the rows are consumed, even for a replayed batch.
        self.log.append(
            materialize(traffic_windows(deduplicated, self.minutes)), load_id
        )

    def read(self) -> DataFrame:
        """Return ``window_start, window_end, sessions, customers`` for all closed windows."""
        return self.log.read()
