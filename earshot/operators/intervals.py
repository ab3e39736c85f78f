"""Inclusive intervals of integer units, such as days or months. A null ``last`` means open-ended."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.frames import explode_structs, named_struct

_OPEN_END_SENTINEL = 2**30


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge overlapping and adjacent ``first, last`` intervals for each key (gaps and islands).

    Returns ``key, number, first, last, gap``, where ``number`` is the merged interval's 1-based index
    within its key and ``gap`` is the number of units since the previous one. Intervals that end before
    they start are ignored. Rows are pre-aggregated to one interval per key and start, so the size of
    each key's sort is bounded by the number of calendar units.
    """
    first = F.col("first")
    last = F.coalesce("last", F.lit(_OPEN_END_SENTINEL))
    window = Window.partitionBy(key).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.filter(first <= last)
        .groupBy(key, "first")
        .agg(F.max(last).alias("last"))
        .withColumn(
            "gap", F.when(first > max_previous_end + 1, first - max_previous_end - 1)
        )
        .withColumn("number", (F.count("gap").over(window) + 1).cast("int"))
        .groupBy(key, "number")
        .agg(
            F.min("first").alias("first"),
            F.nullif(F.max("last"), F.lit(_OPEN_END_SENTINEL)).alias("last"),
            F.max("gap").alias("gap"),
        )
    )


def count_interval_changes(intervals: DataFrame) -> DataFrame:
    """Count intervals starting at each ``unit`` (``gained``) and ending at the previous unit (``lost``).

    A running total of the difference gives the number of intervals covering each unit, using only
    two rows per interval regardless of its length.
    """
    boundaries = explode_structs(
        named_struct(unit=F.col("first"), gained=1, lost=0),
        named_struct(unit=F.col("last") + 1, gained=0, lost=1),
    )
    return (
        intervals.select(boundaries)
        .filter(F.col("unit").isNotNull())
        .groupBy("unit")
        .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    )
