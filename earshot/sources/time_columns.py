"""Detect which time column each row's source file contains, as part of a regular scan.

With a merged schema, a column missing from a file reads as null, which is indistinguishable from a stored null.
Spark's readers can fill missing columns with a default instead. A sentinel default that never occurs in the
exports makes missing columns detectable per row, in both batch and streaming, without a file listing.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

START = "session_start_ts"
SOURCE_TIME_COLUMN = "time_column"

# Candidate time column names in raw exports, in priority order.
TIME_COLUMNS = (
    "session_start",
    "start_time",
    "started_at",
    "session_ts",
    "ts",
    "timestamp",
    "start_timestamp",
)

# Sentinel for each data type: not a valid event time, and outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": "-9223372036854775803",
    "int": "-2147483643",
    "double": "-1.7e308",
    "float": "-3.4e38",
    "date": "'+99999-01-01'",
    "timestamp": "'+99999-01-01 00:00:00Z'",
    "timestamp_ntz": "'+99999-01-01 00:00:00'",
}


def find_time_candidates(
    columns: Sequence[str], candidates: Sequence[str] = TIME_COLUMNS
) -> list[str]:
    """Return the ``columns`` that match ``candidates`` case-insensitively, in priority order."""
    return [
        column
        for candidate in candidates
        for column in columns
        if column.lower() == candidate.lower()
    ]


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema in which candidate time columns default to a sentinel when missing from a file."""
    candidates = find_time_candidates(schema.names)
    return StructType(
        [
            (
                StructField(
                    field.name,
                    field.dataType,
                    metadata={"EXISTS_DEFAULT": _sentinel_sql(field)},
                )
                if field.name in candidates
                else field
            )
            for field in schema
        ]
    )


def lacks_time_column(sentinel_df: DataFrame) -> Column:
    """Return a predicate matching rows whose source file has no candidate time column."""
    return reduce(and_, _missing_column_flags(sentinel_df).values())


def with_source_time_column(sentinel_df: DataFrame) -> DataFrame:
    """Replace sentinels with nulls and add ``time_column``, which raises if evaluated for a file with no candidate."""
    missing_flags = _missing_column_flags(sentinel_df)
    error_message = F.concat(
        F.lit(f"None of the time columns {list(missing_flags)} is in "),
        F.col("_metadata.file_path"),
    )
    source_column = F.coalesce(
        *[
            F.when(~is_missing, name.lower())
            for name, is_missing in missing_flags.items()
        ],
        F.raise_error(error_message),
    )
    cleaned_columns = {
        name: F.when(~is_missing, F.col(name))
        for name, is_missing in missing_flags.items()
    }
    return sentinel_df.withColumns(
        {**cleaned_columns, SOURCE_TIME_COLUMN: source_column}
    )


def _missing_column_flags(sentinel_df: DataFrame) -> dict[str, Column]:
    return {
        name: F.col(name).eqNullSafe(F.expr(_sentinel_sql(sentinel_df.schema[name])))
        for name in find_time_candidates(sentinel_df.columns)
    }


def _sentinel_sql(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        return f"CAST(-0{'9' * (data_type.precision - data_type.scale)} AS {data_type.simpleString()})"
    # For types without a sentinel, such as that of an all-null column, null is treated as a missing column.
    return f"CAST({_MISSING_COLUMN_SENTINELS.get(data_type.simpleString(), 'NULL')} AS {data_type.simpleString()})"
