"""Deterministic shuffling of rows into evenly sized shards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import integer_divide
from earshot.llm.feistel import FeistelPermutation
from earshot.operators.ordering import with_row_number


def assign_shards(
    df: DataFrame, order_by: Sequence[str], shards: int = 16, seed: int = 42
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (a contiguous zero-based index within each shard).

    Rows are range-partitioned and numbered by the ``order_by`` columns. The row numbers go through a Feistel
    permutation and are assigned to shards round-robin. Shard sizes therefore differ by at most one, and the
    result depends on the data and the seed but not on the physical layout.

    All rows are preserved and nulls sort first. Rows that tie on ``order_by`` get distinct positions in an
    unspecified order, which is harmless for exact duplicates. Existing ``shard`` and ``slot`` columns are replaced,
    and empty input gives empty output. All columns are shuffled once, so pass only those that are needed.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = df.select(F.struct("*").alias("row"), F.spark_partition_id().alias("source"))
    # Break ties by source partition id so that a skewed key can be split across range partitions.
    numbered = with_row_number(
        rows, [*[F.col("row")[name] for name in order_by], "source"], "number"
    )
    permuted_index = FeistelPermutation(numbered.count(), seed).apply(
        F.col("number") - 1
    )
    sharded_row = (
        F.col("row")
        .withField("shard", (F.col("place") % shards).cast("int"))
        .withField("slot", integer_divide(F.col("place"), shards))
    )
    return (
        numbered.withColumn("place", permuted_index)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(df: DataFrame, location: str, file_format: str = "parquet") -> None:
    """Write the output of ``assign_shards`` to new ``shard=N`` partitions, whose file names sort in slot order."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.format(file_format).partitionBy("shard").save(location)
