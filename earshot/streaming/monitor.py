"""Long-running traffic stream that keeps the window counts and spike alert up to date."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.operators.spikes import BASELINE_WINDOWS, spike_alert
from earshot.settings import WATERMARK_MINUTES
from earshot.sources.scratch import materialize
from earshot.streaming.runner import (
    SKETCH_STATE_CONF,
    StreamPaths,
    start_batches,
    stream_sessions,
)
from earshot.streaming.traffic import window_counts
from earshot.streaming.window_log import WindowedTableSink

POLL_SECONDS = 30.0


class TrafficMonitor:
    """Appends each closed window once to a month-partitioned table and sends the latest alert to ``publish_alert``."""

    def __init__(
        self,
        spark: SparkSession,
        paths: StreamPaths,
        publish_alert: Callable[[DataFrame], object],
    ) -> None:
        self.spark = spark
        self.paths = paths
        self.publish_alert = publish_alert
        self.log = WindowedTableSink(spark, paths.output, paths.file_format)

    @contextmanager
    def running(
        self, delay_minutes: int = WATERMARK_MINUTES, poll_seconds: float = POLL_SECONDS
    ) -> Iterator[StreamingQuery]:
        """Run the stream for the duration of the ``with`` block. A restart resumes from the checkpoint.

        Call ``awaitTermination`` on the query to block until it is stopped. A stream failure is raised
        from that call, or at the latest when the block exits.
        """
        windows = window_counts(
            stream_sessions(self.spark, self.paths), delay_minutes=delay_minutes
        )
        query = start_batches(
            windows,
            self.paths.checkpoint,
            self.apply,
            "append",
            SKETCH_STATE_CONF,
            poll_seconds,
        )
        try:
            yield query
        finally:
            error = query.exception()
            query.stop()
        if error:
            raise error

    def apply(self, windows: DataFrame, load_id: int) -> None:
        """Append newly closed windows and refresh the alert. The first load also creates both outputs."""
        # The stream only commits its state once the rows are consumed, even for a replayed batch.
        closed_windows = materialize(windows)
        if load_id > 1 and closed_windows.isEmpty():
            return
        self.log.append(closed_windows, load_id)
        self.publish_alert(spike_alert(self.log.newest(BASELINE_WINDOWS)))

    def windows(self) -> DataFrame:
        """Return ``window_start, window_end, sessions, customers`` for all closed windows."""
        return self.log.read()
