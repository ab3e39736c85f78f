"""Sources, sinks and triggers shared by all streaming queries."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from earshot.operators.skew import collect_hot_key_shares
from earshot.operators.timestamps import START, normalize_sessions
from earshot.operators.traffic import is_streamable
from earshot.session import is_local_mode
from earshot.settings import WATERMARK_MINUTES
from earshot.sources import files, raw, time_columns
from earshot.sources.catalog import read_curated
from earshot.sources.versions import SchemaStore

ConfOverrides = Mapping[str, str] | None

# By default, a file that is moved in with an old modification time is silently skipped.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# For state that grows with the number of sessions, which the default provider would keep on the heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For state with one sketch per window. With late data, a task sees far more than the default 128 windows
# at which Spark falls back to sort-based aggregation. At this threshold, the sketches use at most 64 MB.
SKETCH_STATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}


class StreamPaths(NamedTuple):
    """A stream's source, output and checkpoint paths, and its output file format."""

    source: str
    output: str
    checkpoint: str
    file_format: str = "parquet"


class BacklogPreview(NamedTuple):
    """Backlog statistics: a session start time the stream will reach, in epoch seconds, and its hot customer keys."""

    newest_start: int
    hot_customers: Mapping[object, float]


def require_checkpoint_consistency(spark: SparkSession, paths: StreamPaths) -> None:
    """Raise if an output exists without its checkpoint, or vice versa. Either would cause silent data loss."""
    output = paths.output
    checkpoint = paths.checkpoint
    if not files.exists(spark, checkpoint) and files.glob(
        spark, files.join(output, "[^_.]*")
    ):
        raise FileNotFoundError(
            f"{output} was not written with the checkpoint {checkpoint}"
        )
    if not files.exists(spark, output) and files.glob(
        spark, files.join(checkpoint, "commits", "[0-9]*")
    ):
        raise FileNotFoundError(
            f"The checkpoint {checkpoint} belongs to an output other than {output}"
        )


def get_schema_store(spark: SparkSession, paths: StreamPaths) -> SchemaStore:
    """Return the store that persists a stream's source schema."""
    return SchemaStore(spark, files.join(paths.checkpoint, "schemas"))


def evolve_schema(spark: SparkSession, paths: StreamPaths) -> StructType:
    """Extend a stream's stored schema with the columns of unprocessed files and return it.

    Columns remain in the schema after the files containing them are deleted. Corrupt files are left to the
    stream, which fails on them and retries them in the next run.
    """
    store = get_schema_store(spark, paths)
    options = raw.get_reader_options(spark, paths.source)
    schema = store.read()
    if new_files := _list_unprocessed_files(spark, paths) if schema else [paths.source]:
        schema = raw.extend_schema(
            schema,
            raw.infer_merged_schema(
                spark, new_files, options, skip_unreadable=bool(schema)
            ),
        )
        store.write(schema)
    return schema


def stream_files(
    spark: SparkSession, paths: StreamPaths, schema: StructType | None = None
) -> DataFrame:
    """Stream each existing and new Parquet file in the source once, using the stored schema by default.

    All available files go into one batch, so rows that arrive together cannot cause each other to be late.
    """
    options = raw.get_reader_options(spark, paths.source) | NO_FILE_AGE_LIMIT_OPTIONS
    return spark.readStream.load(
        paths.source, "parquet", schema or evolve_schema(spark, paths), **options
    )


def stream_sessions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Stream session files, deriving ``session_start_ts`` from each file's time column as the batch jobs do.

    A file without a known time column fails the stream, so its rows are not silently dropped.
    """
    schema = evolve_schema(spark, paths)
    if START in schema.names:
        return stream_files(spark, paths, schema)
    raw.require_time_column(paths.source, schema)
    raw_df = stream_files(spark, paths, time_columns.with_sentinel_defaults(schema))
    return normalize_sessions(time_columns.with_source_time_column(raw_df))


def with_watermark(
    sessions: DataFrame, delay_minutes: int = WATERMARK_MINUTES
) -> DataFrame:
    """Watermark streamable rows. A window closes and is evicted once event time is ``delay_minutes`` past its end."""
    return sessions.filter(is_streamable()).withWatermark(
        START, f"{delay_minutes} minutes"
    )


def stream_append(
    rows: DataFrame, paths: StreamPaths, tuning: ConfOverrides = None
) -> StreamingQuery:
    """Start a query that appends each finalised row exactly once and stops after processing all available data."""
    writer = (
        rows.writeStream.format(paths.file_format)
        .outputMode("append")
        .option("path", paths.output)
    )
    return _start(rows.sparkSession, writer, paths.checkpoint, tuning)


def stream_catch_up(
    rows: DataFrame, paths: StreamPaths, tuning: ConfOverrides = None
) -> DataFrame:
    """Append the new data in ``rows`` and return the full output, including that of earlier runs."""
    stream_append(rows, paths, tuning).awaitTermination()
    return read_curated(rows.sparkSession, paths.output, paths.file_format, rows.schema)


def apply_batches(
    rows: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    tuning: ConfOverrides = None,
) -> None:
    """Process all available data with ``process_batch(batch_df, load_id)``, where load IDs start at 1.

    After a failure, Spark replays the same rows with the same load ID.
    """
    start_batches(rows, checkpoint, process_batch, mode, tuning).awaitTermination()


def start_batches(
    rows: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    tuning: ConfOverrides = None,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start :func:`apply_batches` without blocking. If ``poll_seconds`` is set, poll for new files until stopped."""
    writer = rows.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    return _start(
        rows.sparkSession, writer.outputMode(mode), checkpoint, tuning, poll_seconds
    )


def preview_sessions(sessions: DataFrame, paths: StreamPaths) -> BacklogPreview | None:
    """Profile exactly the files that the next run of the ``sessions`` stream will read.

    A stream's state schema is fixed by its first run, so return ``None`` if it started without a preview.
    """
    spark = sessions.sparkSession
    preview_paths = paths._replace(checkpoint=files.join(paths.checkpoint, "preview"))
    if files.exists(
        spark, files.join(paths.checkpoint, "offsets")
    ) and not files.exists(spark, preview_paths.checkpoint):
        return None
    in_sync = _list_unprocessed_files(spark, preview_paths) == _list_unprocessed_files(
        spark, paths
    )
    hot_key_shares = []
    max_start = F.zeroifnull(F.max(F.unix_seconds(START)))
    customers = (
        sessions.select(START, "customer_id")
        .observe("newest", max_start)
        .select("customer_id")
    )
    query = start_batches(
        customers,
        preview_paths.checkpoint,
        lambda batch_df, _: hot_key_shares.append(
            collect_hot_key_shares(batch_df, "customer_id")
        ),
    )
    query.awaitTermination()
    if not in_sync or len(hot_key_shares) != 1:
        # Either there is no new data, or a failed run left files whose hot keys are unknown.
        return BacklogPreview(0, {})
    batch_max_starts = [
        p.observedMetrics["newest"][0]
        for p in query.recentProgress
        if "newest" in p.observedMetrics
    ]
    return BacklogPreview(max(batch_max_starts, default=0), hot_key_shares[0])


def _list_unprocessed_files(spark: SparkSession, paths: StreamPaths) -> list[str]:
    """List the source files that are not in any committed batch, without reading their contents."""
    commits = files.glob(spark, files.join(paths.checkpoint, "commits", "[0-9]*"))
    source_log = files.join(paths.checkpoint, "sources", "0")
    if not commits or not files.exists(spark, source_log):
        return [paths.source]
    is_committed = F.col("batchId") <= max(
        int(files.name(commit)) for commit in commits
    )
    processed_files = (
        spark.read.json(source_log, "path string, batchId long")
        .filter(is_committed)
        .select(F.col("path").alias("logged"))
    )
    source_files = spark.read.load(
        paths.source, "binaryFile", **raw.RECURSIVE_READ_OPTIONS
    ).select("path", "_metadata.file_path")
    source_uri, processed_uri = (
        F.regexp_replace(uri, ":/+", ":/") for uri in ("file_path", "logged")
    )
    return sorted(
        files.escape_glob(row.path)
        for row in source_files.join(
            processed_files, source_uri == processed_uri, "anti"
        ).collect()
    )


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    tuning: ConfOverrides,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query, applying the ``tuning`` settings that are not already set on the session.

    A query copies the session config at startup, so the session can be restored immediately afterwards.
    """
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    requested_conf = dict(tuning or {})
    if is_local_mode(spark):
        # Unlike batch shuffle partitions, the default 200 state stores are never coalesced to match the core count.
        requested_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    temporary_conf = {
        key: value
        for key, value in requested_conf.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in temporary_conf.items():
            spark.conf.set(key, value)
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in temporary_conf:
            spark.conf.unset(key)
