"""Readers for raw Parquet exports whose schemas may differ between files."""

from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from earshot.session import run_concurrently
from earshot.sources import files, time_columns

SPARK_ERRORS = (PySparkException, Py4JJavaError)
RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}

# Within each chain, the Parquet reader can widen any type to a later one.
_TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class TableError(RuntimeError):
    """Raised when a raw table is missing, is unreadable, or lacks a required column."""


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, merging the schemas of all files unless ``schema`` is given.

    If the directory contains only ``key=value`` subdirectories, partition discovery and pruning apply.
    """
    options = get_reader_options(spark, path)
    return spark.read.load(
        path,
        "parquet",
        schema or infer_merged_schema(spark, [path], options),
        **options,
    )


def read_tree(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame:
    """Recursively read all Parquet files under ``root``, without partition discovery."""
    return spark.read.load(
        root,
        "parquet",
        schema or infer_merged_schema(spark, [root], RECURSIVE_READ_OPTIONS),
        **RECURSIVE_READ_OPTIONS,
    )


def read_table_with_time_column(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table and add ``time_column``, naming the highest-priority time column in each row's source file.

    If a file has no candidate time column, raise a ``TableError`` that lists its columns.
    """
    schema = schema or read_table(spark, path).schema
    require_time_column(path, schema)
    sentinel_df = read_table(spark, path, time_columns.with_sentinel_defaults(schema))
    _require_time_in_every_file(sentinel_df)
    return time_columns.with_source_time_column(sentinel_df)


def get_reader_options(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the reader options needed to discover every file under ``root``."""
    if files.is_file(spark, root):
        return RECURSIVE_READ_OPTIONS
    entries = [
        files.name(entry) for entry in files.glob(spark, files.join(root, "[^_.]*"))
    ]
    is_partitioned = entries and all(
        "=" in entry and not entry.endswith(".parquet") for entry in entries
    )
    return {"basePath": root} if is_partitioned else RECURSIVE_READ_OPTIONS


def infer_merged_schema(
    spark: SparkSession,
    paths: Sequence[str],
    options: Mapping[str, str],
    skip_unreadable: bool = False,
) -> StructType:
    """Infer the merged schema of all files at ``paths``, reading footers in parallel on the executors.

    If Spark's schema merge fails, bisect the file list to isolate the cause: a type that can be
    widened, an incompatible type, or a corrupt file.
    """
    try:
        return spark.read.load(
            list(paths), "parquet", mergeSchema=True, **options
        ).schema
    except SPARK_ERRORS as error:
        if len(paths) == 1 and not files.is_file(spark, paths[0]):
            paths_df = spark.read.load(
                paths[0], "binaryFile", **RECURSIVE_READ_OPTIONS
            ).select("path")
            paths = (
                sorted(files.escape_glob(row.path) for row in paths_df.collect())
                or paths
            )
        if len(paths) > 1:
            halves = (paths[: len(paths) // 2], paths[len(paths) // 2 :])
            return extend_schema(
                *(
                    infer_merged_schema(spark, half, options, skip_unreadable)
                    for half in halves
                )
            )
        if skip_unreadable:
            return StructType()
        raise TableError(f"{paths[0]} holds no readable Parquet") from error


def extend_schema(base_schema: StructType, new_schema: StructType) -> StructType:
    """Append new columns to ``base_schema`` and widen numeric types. Other type changes raise ``TableError``."""
    fields = {field.name.lower(): field for field in base_schema}
    for field in new_schema:
        existing_field = fields.setdefault(field.name.lower(), field)
        old_type, new_type = (
            existing_field.dataType.simpleString(),
            field.dataType.simpleString(),
        )
        widening_chain = next(
            (chain for chain in _TYPE_WIDENING_CHAINS if old_type in chain), (old_type,)
        )
        if new_type not in widening_chain:
            raise TableError(
                f"Column '{field.name}' has changed its type from {old_type} to {new_type}"
            )
        if widening_chain.index(new_type) > widening_chain.index(old_type):
            fields[field.name.lower()] = StructField(
                existing_field.name, field.dataType
            )
    return StructType(list(fields.values()))


def require_time_column(location: str, schema: StructType) -> None:
    """Raise a ``TableError`` listing the available columns if ``schema`` has no candidate time column."""
    if not time_columns.find_time_candidates(schema.names):
        expected = list(time_columns.TIME_COLUMNS)
        raise TableError(
            f"Expected a time column among {expected} in {location}, but found {schema.names}"
        )


class RawTables:
    """A directory of raw exports, with each table stored as ``<name>.parquet`` or under ``<name>/``.

    ``table_paths`` maps table names to paths for tables stored outside the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_paths: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.elsewhere = table_paths or {}
        self._opened: dict[str, DataFrame] = {}
        self._timed: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Resolve a table's storage path."""
        default_path = files.join(self.root, name)
        candidates = (
            [self.elsewhere[name]]
            if name in self.elsewhere
            else [f"{default_path}.parquet", default_path]
        )
        for location in candidates:
            if files.exists(self.spark, location):
                return location
        raise TableError(
            f"Table '{name}' is missing; there is nothing at {' or '.join(candidates)}"
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Load a table, inferring the schema from its files."""
        if name not in self._opened:
            location = self.path(name)
            try:
                self._opened[name] = read_table(self.spark, location)
            except (TableError, *SPARK_ERRORS) as error:
                raise TableError(f"Table '{name}' cannot be read: {error}") from error
        return self._opened[name]

    def several(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Load multiple tables by name, running file listing and schema inference concurrently."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, *[partial(self.__getitem__, name) for name in names]
                ),
            )
        )

    def timed(self, name: str) -> DataFrame:
        """Load a session or event table, validating that every file has a time column.

        If files may use different time columns, ``time_column`` tells downstream operators which one to
        read for each row. Otherwise the table is returned unchanged to preserve predicate pushdown.
        """
        if name not in self._timed:
            df, location = self[name], self.path(name)
            if time_columns.START not in df.columns and not files.is_file(
                self.spark, location
            ):
                resolved_df = read_table_with_time_column(
                    self.spark, location, df.schema
                )
                df = (
                    resolved_df
                    if len(time_columns.find_time_candidates(df.columns)) > 1
                    else df
                )
            self._timed[name] = df
        return self._timed[name]


def _require_time_in_every_file(sentinel_df: DataFrame) -> None:
    """Raise ``TableError`` if any file lacks a time column.

    Column statistics rule out the sentinel values, so only the footers of valid files are read.
    """
    for (file_uri,) in (
        sentinel_df.filter(time_columns.lacks_time_column(sentinel_df))
        .select("_metadata.file_path")
        .head(1)
    ):
        location = files.from_uri(file_uri)
        require_time_column(
            location,
            sentinel_df.sparkSession.read.parquet(files.escape_glob(location)).schema,
        )
