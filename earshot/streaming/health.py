"""Per-run heartbeats for on-call monitoring of the traffic stream."""

import time
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.times import add_minutes
from earshot.operators.frames import select_constants
from earshot.operators.traffic import WINDOW_MINUTES, is_streamable, window_start
from earshot.settings import WATERMARK_MINUTES
from earshot.sources import files
from earshot.sources.catalog import read_curated
from earshot.streaming.runner import (
    SKETCH_STATE_CONF,
    StreamPaths,
    stream_append,
    stream_sessions,
)
from earshot.streaming.traffic import window_counts

HEARTBEAT_COLUMNS = {
    "run_number": "int",
    "started_at": "timestamp",
    "duration_seconds": "double",
    "status": "string",
    "error": "string",
    "watermark": "timestamp",
    "rows_read": "bigint",
    "rows_without_time": "bigint",
    "rows_late": "bigint",
    "windows_closed": "bigint",
}


class HealthLog:
    """Log of each run's metrics and status: ``succeeded``, ``idle`` (no new data) or ``failed``.

    Spark's late-row metric is measured after partial aggregation, so it counts groups. This class
    counts late input rows instead, using the previous heartbeat's watermark. Every run of the
    stream must therefore use the same log, which is a single table partitioned by day.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.root = root
        self.file_format = file_format

    def run_traffic_stream(
        self, paths: StreamPaths, delay_minutes: int = WATERMARK_MINUTES
    ) -> DataFrame:
        """Process all new data and return the stored windows. Failures are logged and re-raised."""
        last_run_number, watermark = self._last_run()
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()
        query, error = None, None
        try:
            sessions = stream_sessions(self.spark, paths).observe(
                "intake", *_input_quality_metrics(watermark)
            )
            windows = window_counts(sessions, delay_minutes=delay_minutes)
            query = stream_append(windows, paths, SKETCH_STATE_CONF)
            query.awaitTermination()
        except BaseException as exc:
            error = f"{type(exc).__name__}: {exc}".splitlines()[0]
            raise
        finally:
            if query:
                query.stop()
            heartbeat = {"watermark": watermark} | _summarize_progress(query)
            status = (
                "failed" if error else "succeeded" if heartbeat["rows_read"] else "idle"
            )
            self._record(
                started_at.date(),
                run_number=last_run_number + 1,
                started_at=started_at,
                duration_seconds=time.monotonic() - timer_start,
                status=status,
                error=error,
                **heartbeat,
            )
        return read_curated(self.spark, paths.output, paths.file_format, windows.schema)

    def read(self) -> DataFrame:
        """Return all heartbeats, oldest first."""
        return self._heartbeats(self.root).orderBy("run_number")

    def _heartbeats(self, path: str) -> DataFrame:
        schema = ", ".join(map(" ".join, HEARTBEAT_COLUMNS.items()))
        return self.spark.read.load(path, self.file_format, schema).select(
            *HEARTBEAT_COLUMNS
        )

    def _last_run(self) -> tuple[int, datetime | None]:
        """Return the latest heartbeat's run number and watermark, reading only its day partition."""
        for partition_path in reversed(
            files.glob(self.spark, files.join(self.root, "day=*"))
        ):
            newest_first = self._heartbeats(partition_path).orderBy(
                F.desc("run_number")
            )
            for run_number, micros in newest_first.select(
                "run_number", F.unix_micros("watermark")
            ).head(1):
                return run_number, (
                    None
                    if micros is None
                    else datetime.fromtimestamp(micros / 1e6, UTC)
                )
        return 0, None

    def _record(self, day: date, **heartbeat: object) -> None:
        row = [
            F.lit(heartbeat[name]).cast(data_type).alias(name)
            for name, data_type in HEARTBEAT_COLUMNS.items()
        ]
        select_constants(self.spark, *row).write.save(
            files.join(self.root, f"day={day}"), self.file_format, "append"
        )


def _input_quality_metrics(watermark: datetime | None) -> list[Column]:
    has_valid_time = F.coalesce(is_streamable(), F.lit(False))
    is_window_closed = add_minutes(window_start(), WINDOW_MINUTES) <= F.lit(watermark)
    return [
        F.count_if(~has_valid_time).alias("rows_without_time"),
        F.count_if(has_valid_time & is_window_closed).alias("rows_late"),
    ]


def _summarize_progress(query: StreamingQuery | None) -> dict[str, object]:
    """Aggregate the progress metrics of a run's committed batches."""
    batches = [
        p for p in (query.recentProgress if query else []) if "addBatch" in p.durationMs
    ]
    input_metrics = [
        p.observedMetrics["intake"] for p in batches if "intake" in p.observedMetrics
    ]
    summary: dict[str, object] = {
        "rows_read": sum(p.numInputRows for p in batches),
        "rows_without_time": sum(
            counts["rows_without_time"] for counts in input_metrics
        ),
        "rows_late": sum(counts["rows_late"] for counts in input_metrics),
        "windows_closed": sum(
            state.numRowsRemoved for p in batches for state in p.stateOperators
        ),
    }
    if batches:
        summary["watermark"] = datetime.fromisoformat(
            batches[-1].eventTime["watermark"]
        )
    return summary
