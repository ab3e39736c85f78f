"""Distributed row numbers, running totals and rolling aggregates over a global ordering.

An unpartitioned window function sends every row to a single task. These operators range-partition
the data instead, process the partitions in parallel, and combine them using one summary row per
partition. The partitions are materialized because Spark chooses their boundaries by sampling, so
recomputing them would produce different boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.numbers import integer_divide
from earshot.sources.scratch import materialize

Order = Sequence[Column | str]

TRAILING_BLOCK_ROWS = 2_048


def with_running_totals(
    df: DataFrame,
    order: Order,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<c>`` (up to and including the current row) and ``total_<c>`` for each of ``columns``.

    Both are computed per ``partition_by`` group. The group keys must not be null.
    """
    partitioned = _range_partition(df, [*partition_by, *order])
    keys = [*partition_by, "_range"]
    range_window = Window.partitionBy(*partition_by).orderBy("_range")
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = (
        partitioned.groupBy(*keys)
        .agg(*[F.sum(c).alias(c) for c in columns])
        .select(
            *keys,
            *[
                F.zeroifnull(F.sum(c).over(preceding_ranges)).alias(f"running_{c}")
                for c in columns
            ],
            *[F.sum(c).over(all_ranges).alias(f"total_{c}") for c in columns],
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Without groups there is one summary per shuffle partition, which is safe to broadcast.
    return partitioned.join(
        summaries if partition_by else F.broadcast(summaries), keys
    ).select(
        *df.columns,
        *[
            (F.col(f"running_{c}") + F.zeroifnull(F.sum(c).over(running_window))).alias(
                f"running_{c}"
            )
            for c in columns
        ],
        *[f"total_{c}" for c in columns],
    )


def with_row_number(df: DataFrame, order: Order, name: str = "seq") -> DataFrame:
    """Add a global 1-based row number in ``order``, using one shuffle.

    The number is the row's position in its partition plus the row count of all preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.min("_index").alias("first"))
        .select(
            "_range",
            (
                F.zeroifnull(F.sum("rows").over(preceding_ranges)) - F.col("first") + 1
            ).alias("_offset"),
        )
    )
    # There is one offset per shuffle partition, which is safe to broadcast.
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_index") + F.col("_offset")).alias(name)
    )


def with_rolling_aggregates(
    df: DataFrame, order: Order, n: int, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add ``aggregates`` over each row and the ``n - 1`` preceding rows in ``order``.

    Rows are partitioned into blocks by position. The last ``n - 1`` rows of each block are replicated
    to the next so that window frames are complete at block boundaries.
    """
    block_size = max(TRAILING_BLOCK_ROWS, n)
    current_block = integer_divide(F.col("_position"), block_size)
    last_block = integer_divide(F.col("_position") + (n - 1), block_size)
    rolling_window = (
        Window.partitionBy("_block").orderBy("_position").rowsBetween(1 - n, 0)
    )
    return (
        with_row_number(df, order, "_position")
        .withColumn("_block", F.explode(F.sequence(current_block, last_block)))
        .withColumns(
            {
                name: aggregate.over(rolling_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(F.col("_block") == current_block)
        .drop("_position", "_block")
    )


def with_preceding_max(
    df: DataFrame, timestamp_column: str, value_column: str, name: str
) -> DataFrame:
    """Add the maximum of ``value_column`` over all rows with a strictly earlier ``timestamp_column``."""
    partitioned = _range_partition(df, [timestamp_column])
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summaries = (
        partitioned.groupBy("_range")
        .agg(F.max(value_column).alias(value_column))
        .select("_range", F.max(value_column).over(preceding_ranges).alias(name))
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(F.unix_micros(timestamp_column))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # There is one summary per shuffle partition, which is safe to broadcast.
    return partitioned.join(F.broadcast(summaries), "_range").select(
        *df.columns,
        F.greatest(name, F.max(value_column).over(preceding_rows)).alias(name),
    )


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows in ``order``, numbered as ``seq``. Each task emits at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("seq"), "*")


def top_n_per_key(df: DataFrame, key: str, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows in ``order`` for each key. Safe for skewed keys.

    Spark limits every input partition to ``n`` rows per key before the shuffle, but only for ``n`` up
    to ``windowGroupLimitThreshold``. Above that, this function applies the same limit explicitly.
    """

    def limit_per_group(input_df: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return (
            input_df.withColumn("_rank", rank)
            .filter(F.col("_rank") <= n)
            .select(*df.columns)
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_source", F.spark_partition_id()), key, "_source"
        )
    return limit_per_group(df, key)


def calendar_running_total(column: Column | str, date_column: str) -> Column:
    """Return a running total expression for a table with one row per day or month.

    The table's size depends on the date range, not the data volume, so a single partition is safe.
    """
    running_window = Window.orderBy(date_column).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return F.zeroifnull(F.sum(column).over(running_window))


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
