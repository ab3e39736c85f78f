"""Data quality checks on the raw tables: readability, required columns and referential integrity."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.operators.frames import alias_columns, explode_structs, named_struct, stack
from earshot.sources.raw import SPARK_ERRORS, TableError
from earshot.sources.scratch import materialize

ENTITY_TABLES = ("customers", "artists", "dates", "sessions", "subscriptions", "tracks")

# Columns required by the KPIs. The session time column is omitted because its name varies.
REQUIRED_COLUMNS = {
    "customers": ("customer_id",),
    "sessions": ("session_id", "customer_id"),
    "subscriptions": (
        "customer_id",
        "effective_start_date",
        "effective_end_date",
        "subscription_type",
        "amount_paid",
        "status",
    ),
}


class ForeignKey(NamedTuple):
    """A column that references the column of the same name in a parent table."""

    table_name: str
    column_name: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("sessions", "customer_id", "customers"),
    ForeignKey("subscriptions", "customer_id", "customers"),
    ForeignKey("session_events", "customer_id", "customers"),
    ForeignKey("session_events", "session_id", "sessions"),
    ForeignKey("session_events", "track_id", "tracks"),
    ForeignKey("tracks", "artist_id", "artists"),
)


def validate_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, n_rows, n_columns`` per table, or raise ``TableError`` naming an unreadable table.

    A row count reads only file footers, so every column's values are also counted to force a full scan.
    The result is materialized eagerly so that column pruning cannot remove those counts.
    """
    table_stats = {
        name: df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.array(
                *[F.count(f"`{column.replace('`', '``')}`") for column in df.columns]
            ).alias("n_values"),
        )
        for name, df in tables.items()
    }
    try:
        return materialize(stack(table_stats.values())).drop("n_values")
    except SPARK_ERRORS:
        for name, stats_df in table_stats.items():
            try:
                stats_df.collect()
            except SPARK_ERRORS as error:
                raise TableError(f"Table '{name}' cannot be read") from error
        raise


def require_columns(table_name: str, df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``TableError`` naming the table if any ``required`` column is missing (case-insensitive)."""
    available = {column.lower() for column in df.columns}
    missing = [column for column in required if column.lower() not in available]
    if missing:
        raise TableError(
            f"Table '{table_name}' lacks the columns {missing}; it has {df.columns}"
        )


def check_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Compute ``column_name, present, data_type, n_null`` for each required column in a single pass."""
    fields = {field.name.lower(): field for field in df.schema}

    def profile_column(name: str):
        field = fields.get(name.lower())
        return named_struct(
            column_name=name,
            present=field is not None,
            data_type=F.lit(field and field.dataType.simpleString()).cast("string"),
            n_null=(
                F.count_if(df[field.name].isNull())
                if field
                else F.lit(None).cast("bigint")
            ),
        ).alias(name)

    return df.agg(*map(profile_column, required)).select(
        explode_structs(*map(F.col, required))
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the rows whose key is null, orphaned or matches multiple parent rows.

    Child and parent rows are counted per key in one aggregation. There is no join, so a key with
    many rows on either side causes no fan-out or skew.
    """

    def audit_key(foreign_key: ForeignKey) -> DataFrame:
        key = F.col(foreign_key.column_name).alias("id")
        key_dfs = [
            tables[foreign_key.table_name].select(key, F.lit(False).alias("is_parent")),
            tables[foreign_key.parent_table].select(
                key, F.lit(True).alias("is_parent")
            ),
        ]
        row_count = F.col("rows")
        has_key = F.col("id").isNotNull()
        is_orphan = has_key & (F.col("parents") == 0)
        is_ambiguous = has_key & (F.col("parents") > 1)
        return (
            stack(key_dfs)
            .groupBy("id")
            .agg(
                F.count_if(~F.col("is_parent")).alias("rows"),
                F.count_if("is_parent").alias("parents"),
            )
            .agg(
                *alias_columns(foreign_key._asdict()),
                total(row_count).alias("n_rows"),
                total(F.when(~has_key, row_count)).alias("n_null"),
                total(F.when(is_orphan, row_count)).alias("n_orphan_rows"),
                F.count_if(is_orphan).alias("n_orphan_ids"),
                total(F.when(is_ambiguous, row_count)).alias("n_ambiguous_rows"),
            )
        )

    return stack(map(audit_key, foreign_keys))
