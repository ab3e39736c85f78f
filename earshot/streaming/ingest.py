"""Exactly-once ingestion of raw sessions into a normalised table partitioned by start date, with schema evolution."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.timestamps import (
    START,
    START_DATE,
    normalize_sessions,
    with_start_date,
)
from earshot.sources import files, raw, time_columns
from earshot.sources.partitions import PartitionedTable
from earshot.streaming.runner import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    StreamPaths,
    apply_batches,
    get_schema_store,
)

FILES_PER_LOAD = 10_000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def ingest_sessions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Append all rows from files not yet ingested and return the full table.

    The stream supplies only the paths of new files, ``FILES_PER_LOAD`` at a time. Each load infers its
    schema from exactly those files, so no column is missed and no footer is read twice.
    ``session_start_ts`` follows the first raw time column, and the store's own ``arrived_at`` stays last.
    Columns missing from a file are null in its rows.
    """
    table = PartitionedTable(spark, paths.output, START_DATE, paths.file_format)
    schema_store = get_schema_store(spark, paths)
    options = raw.get_reader_options(spark, paths.source)

    def ingest_batch(file_listing: DataFrame, load_id: int) -> None:
        new_files = sorted(
            files.escape_glob(row.path) for row in file_listing.collect()
        )
        schema = raw.extend_schema(
            schema_store.read(), raw.infer_merged_schema(spark, new_files, options)
        )
        raw.require_time_column(paths.source, schema)
        schema_store.write(schema)
        raw_df = spark.read.load(
            new_files, "parquet", time_columns.with_sentinel_defaults(schema), **options
        )
        sessions = normalize_sessions(time_columns.with_source_time_column(raw_df))
        table.append(
            with_start_date(sessions.select(_order_columns(schema.names))), load_id
        )

    file_stream = spark.readStream.load(
        paths.source,
        "binaryFile",
        _FILE_LISTING_SCHEMA,
        maxFilesPerTrigger=FILES_PER_LOAD,
        **raw.RECURSIVE_READ_OPTIONS,
        **NO_FILE_AGE_LIMIT_OPTIONS,
    )
    apply_batches(file_stream.select("path"), paths.checkpoint, ingest_batch)
    return table.read().drop(START_DATE)


def _order_columns(raw_columns: list[str]) -> list[str]:
    columns = [column for column in raw_columns if column != START]
    columns.insert(
        min(map(columns.index, time_columns.find_time_candidates(columns))) + 1, START
    )
    return sorted(columns, key=lambda name: name == "arrived_at")
