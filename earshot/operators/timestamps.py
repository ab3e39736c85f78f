"""Detect a table's time column and normalise its mixed encodings to a single timestamp column."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from earshot.functions import times
from earshot.functions.text import parse_digits
from earshot.operators.frames import stack
from earshot.operators.ordering import top_n
from earshot.settings import DateRange
from earshot.sources.time_columns import (
    SOURCE_TIME_COLUMN,
    START,
    TIME_COLUMNS,
    find_time_candidates,
)

START_DATE = "start_date"


def find_time_column(df: DataFrame, candidates: Sequence[str] = TIME_COLUMNS) -> str:
    """Return the first case-insensitive match among ``candidates``, with the casing used in ``df``."""
    if matches := find_time_candidates(df.columns, candidates):
        return matches[0]
    raise ValueError(
        f"Expected a time column among {list(candidates)}, but found {df.columns}"
    )


def raw_time(df: DataFrame) -> Column:
    """Return the table's unparsed time column.

    If the source files use different time columns, each row's value is taken from its own source
    column, cast to string and aliased to the first matching candidate.
    """
    name = find_time_column(df)
    if SOURCE_TIME_COLUMN not in df.columns:
        return F.col(name)
    return F.coalesce(
        *[
            _value_if_source_column(column).cast("string")
            for column in find_time_candidates(df.columns)
        ]
    ).alias(name)


def parse_time_column(
    df: DataFrame, output_column: str, candidates: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Parse the first matching candidate, or the one named in each row's ``time_column``, into ``output_column``."""
    default_column = find_time_column(df, candidates)
    if SOURCE_TIME_COLUMN not in df.columns:
        return parse_timestamps(df, default_column, output_column)
    columns_by_type = defaultdict(list)
    for column in find_time_candidates(df.columns, candidates):
        columns_by_type[df.schema[column].dataType].append(
            _value_if_source_column(column)
        )
    temp_columns = [f"_time{index}" for index in range(len(columns_by_type))]
    for name, values in zip(temp_columns, columns_by_type.values()):
        df = parse_timestamps(df.withColumn(name, F.coalesce(*values)), name, name)
    return df.withColumn(output_column, F.coalesce(*temp_columns)).drop(*temp_columns)


def parse_timestamps(
    df: DataFrame, column: str, output_column: str, text_epochs: bool = True
) -> DataFrame:
    """Parse ``column`` into the timestamp ``output_column``; missing or invalid values become null.

    Integers are epochs whose unit is inferred from their magnitude. Strings are parsed as epochs if
    they are all digits and ``text_epochs`` is set, and as date strings otherwise. Fractional numbers
    are epoch seconds. Native timestamps pass through unchanged to preserve predicate pushdown.
    """
    raw = df[column]
    data_type = df.schema[column].dataType
    if not isinstance(data_type, StringType):
        return df.withColumn(output_column, _typed_to_timestamp(raw, data_type))
    steps = {"_raw": raw, **_text_parsing_steps(df.sparkSession, text_epochs)}
    for name, expr in steps.items():
        df = df.withColumn(name, expr)
    return df.withColumn(output_column, F.col("_instant")).drop(*steps)


def normalize_sessions(
    sessions: DataFrame, candidates: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Add ``session_start_ts`` to a batch or streaming table of sessions, keeping every row.

    A table that already has that timestamp is returned unchanged, so ingested rows are parsed only once.
    """
    if (START, "timestamp") in sessions.dtypes:
        return sessions
    return parse_time_column(sessions, START, candidates)


def with_start_date(sessions: DataFrame) -> DataFrame:
    """Add ``start_date``, the partition column for normalised sessions."""
    return sessions.withColumn(START_DATE, times.utc_date(F.col(START)))


def normalize_window(sessions: DataFrame, period: DateRange) -> DataFrame:
    """Normalise only the sessions that start in ``period``, filtering out most other rows before parsing.

    If the sessions are partitioned by start date, partitions outside the period are pruned.
    """
    dtypes = dict(sessions.dtypes)
    if dtypes.get(START) == "timestamp":
        if dtypes.get(START_DATE) == "date":
            sessions = sessions.filter(
                F.col(START_DATE).between(period.first, period.last)
            )
    elif (
        SOURCE_TIME_COLUMN not in dtypes
        and dtypes[find_time_column(sessions)] == "string"
    ):
        sessions = sessions.filter(times.may_be_in_period(raw_time(sessions), period))
    return normalize_sessions(sessions).filter(times.is_in_period(F.col(START), period))


def normalize_epochs(
    df: DataFrame, column: str = "ts", output_column: str = "event_ts"
) -> DataFrame:
    """Add the inferred ``unit`` and the parsed timestamp for an integer epoch column."""
    return parse_timestamps(
        df.withColumn("unit", times.infer_epoch_unit(df[column])), column, output_column
    )


def timestamp_preview(sessions: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` lowest raw time values, nulls first, with their parsed timestamps."""
    preview_df = top_n(
        sessions.withColumn("_lowest", raw_time(sessions)), ["_lowest"], n
    )
    return parse_time_column(preview_df, START).select("seq", raw_time(sessions), START)


def time_format_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and timestamp range per table and time encoding."""

    def profile_column(name: str, df: DataFrame, column: str) -> DataFrame:
        time_format = (
            F.when(F.col(column).isNull(), "missing")
            .when(F.col("instant").isNull(), "unreadable")
            .otherwise(_time_encoding(F.col(column), df.schema[column].dataType))
        )
        return (
            parse_timestamps(df.select(column), column, "instant")
            .groupBy(F.lit(name).alias("table_name"), time_format.alias("time_format"))
            .agg(
                F.lit(column).alias("time_column"),
                F.count("*").alias("n_rows"),
                F.min("instant").alias("first_time"),
                F.max("instant").alias("last_time"),
            )
        )

    return stack(
        profile_column(name, *split)
        for name, df in tables.items()
        for split in _split_by_time_column(df)
    )


def _split_by_time_column(df: DataFrame) -> list[tuple[DataFrame, str]]:
    if SOURCE_TIME_COLUMN not in df.columns:
        return [(df, find_time_column(df))]
    return [
        (df.filter(F.col(SOURCE_TIME_COLUMN) == column.lower()), column)
        for column in find_time_candidates(df.columns)
    ]


def _value_if_source_column(column: str) -> Column:
    return F.when(F.col(SOURCE_TIME_COLUMN) == column.lower(), F.col(column))


@lru_cache(maxsize=2)
def _text_parsing_steps(spark: SparkSession, text_epochs: bool) -> dict[str, Column]:
    """Build the expressions that parse the string ``_raw`` into ``_instant``, each evaluated once per row.

    Building them takes hundreds of JVM calls, so they are cached per Spark session.
    """
    raw, epoch = F.col("_raw"), F.col("_epoch")
    timestamp = F.coalesce(
        times.null_if_out_of_range(F.col("_dated")), times.epoch_to_timestamp(epoch)
    )
    return {
        "_epoch": parse_digits(raw) if text_epochs else F.lit(None).cast("bigint"),
        "_text": F.when(epoch.isNull(), F.trim(raw)),
        "_dated": times.parse_iso_timestamp(F.col("_text")),
        "_instant": _pushdown_barrier(timestamp),
    }


def _typed_to_timestamp(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampType, NullType)):
        return raw.cast("timestamp")
    if isinstance(data_type, TimestampNTZType):
        return times.ntz_to_timestamp(raw)
    if isinstance(data_type, DateType):
        return times.utc_midnight(raw)
    if _is_integral_type(data_type):
        return times.epoch_to_timestamp(raw.try_cast("bigint"))
    if isinstance(data_type, NumericType):
        return times.seconds_to_timestamp(raw)
    raise TypeError(f"A column of type {data_type.simpleString()} cannot hold a time")


def _time_encoding(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.coalesce(times.infer_epoch_unit(parse_digits(raw)), F.lit("text"))
    if _is_integral_type(data_type):
        return times.infer_epoch_unit(raw)
    return F.lit("s" if isinstance(data_type, NumericType) else "native")


def _is_integral_type(data_type: DataType) -> bool:
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )


def _pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-element generator to block predicate pushdown.

    Spark inlines a projected expression into every filter on it, which would parse each string
    three times for a date range. Filters stay above a generator, in the same codegen stage.
    """
    return F.explode(F.array(expr))
