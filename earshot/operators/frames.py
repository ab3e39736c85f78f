"""Helpers for building and combining DataFrames without joins."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.settings import DateRange


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = stack(dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def select_constants(spark: SparkSession, *columns: Column) -> DataFrame:
    """Select expressions that do not require an input table."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def build_date_spine(spark: SparkSession, period: DateRange) -> DataFrame:
    """Generate one row per ``day`` in ``period``, so that days without data can be reported."""
    return select_constants(
        spark,
        F.explode(F.sequence(F.lit(period.first), F.lit(period.last))).alias("day"),
    )


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal to its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def named_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*alias_columns(fields))


def explode_structs(*structs: Column) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return F.inline(F.array(*structs))
