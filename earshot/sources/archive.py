"""Archive raw rows in plain ``YYYY/MM`` directories and report file and directory statistics."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import utc_date
from earshot.session import temporary_conf
from earshot.sources import files

OPEN_MONTHS = 64
# With more partitions than this, a shuffle buffers each input split instead of streaming it to disk.
STREAMED_PARTITIONS = 200


def write_dated_tree(df: DataFrame, root: str, time_column: str = "arrived_at") -> None:
    """Write ``df`` to ``root/YYYY/MM`` by UTC month. Rows without a timestamp go to ``0000/00``.

    Spark only writes partitions as ``key=value`` directories, so the rows are written once to a hidden
    staging directory and each month's partition is then renamed into place. Raises ``FileExistsError``
    if a month is already archived.

    Each task keeps one writer open per month, but falls back to sorting its remaining rows once it reaches
    ``OPEN_MONTHS`` writers. Distinct months are therefore counted first, and the data is rebalanced only if
    it hits that limit. Each task then gets a few months, part of a large one, or a bounded batch of small ones.
    """
    spark = df.sparkSession
    staging_dir = files.join(root, f"_staging-{uuid.uuid4().hex}")
    day = utc_date(F.col(time_column))
    month_key = F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))
    keyed_df = df.withColumn("month_key", month_key)
    if keyed_df.select("month_key").distinct().count() >= OPEN_MONTHS:
        keyed_df = keyed_df.hint("rebalance", STREAMED_PARTITIONS, "month_key")
    with temporary_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_MONTHS)
    ):
        keyed_df.write.partitionBy("month_key").parquet(staging_dir)
    for partition_dir in files.glob(spark, files.join(staging_dir, "month_key=*")):
        year, month = divmod(int(partition_dir.rpartition("=")[2]), 100)
        files.move(
            spark, partition_dir, files.join(root, f"{year:04d}", f"{month:02d}")
        )


def file_inventory(df: DataFrame) -> DataFrame:
    """Return ``file_path, file_name, file_size, n_rows`` for each source file with rows in ``df``."""
    return df.groupBy(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_name"),
        F.col("_metadata.file_size"),
    ).agg(F.count("*").alias("n_rows"))


def folder_inventory(inventory: DataFrame, depth: int = 2) -> DataFrame:
    """Aggregate a file inventory by the last ``depth`` directories of each path, such as ``2025/08``."""
    directory = F.array_join(F.slice(F.split("file_path", "/"), -depth - 1, depth), "/")
    return inventory.groupBy(directory.alias("folder")).agg(
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("total_bytes"),
        F.sum("n_rows").alias("n_rows"),
    )
