"""Hive-style partitioned tables at a fixed path, where each load rewrites only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from earshot.sources import files
from earshot.sources.scratch import staged
from earshot.sources.versions import SchemaStore, VersionedFolder

KEY_BUCKETS = 16


class PartitionedTable:
    """A directory that any Spark session can read as a standard partitioned table.

    Each load is fully written to a hidden staging directory by Spark's partitioned writer, then moved
    into place. Loads are idempotent: a retry moves only the files still in staging, so each load is applied
    exactly once. Replaced partitions are backed up under ``_replaced``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = root
        self.partition_by = partition_by
        self.file_format = file_format
        self.schemas = SchemaStore(spark, files.join(root, "_schemas"))

    def append(self, df: DataFrame, load_id: int) -> list[str]:
        """Append ``df`` and return the names of the affected partitions."""
        partition_dirs = self._stage(df, load_id)
        for partition_dir in partition_dirs:
            for file in files.glob(self.spark, files.join(partition_dir, "[^_.]*")):
                files.move(
                    self.spark,
                    file,
                    files.join(self.root, files.name(partition_dir), files.name(file)),
                )
        return list(map(files.name, partition_dirs))

    def replace(self, df: DataFrame, load_id: int) -> None:
        """Overwrite only the partitions present in ``df``."""
        for partition_dir in self._stage(df, load_id):
            backup_path = files.join(
                self.root, "_replaced", f"{load_id:08d}", files.name(partition_dir)
            )
            files.swap_in(
                self.spark,
                partition_dir,
                files.join(self.root, files.name(partition_dir)),
                backup_path,
            )

    def partitions(self) -> list[str]:
        """Return the sorted directory names of all partitions."""
        return list(
            map(
                files.name,
                files.glob(self.spark, files.join(self.root, f"{self.partition_by}=*")),
            )
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        paths = (
            self.root
            if partitions is None
            else [files.join(self.root, name) for name in partitions]
        )
        return self.spark.read.load(
            paths, self.file_format, self.schemas.read(), basePath=self.root
        )

    def _stage(self, df: DataFrame, load_id: int) -> list[str]:
        staging = VersionedFolder(
            self.spark,
            files.join(self.root, "_loads", f"{load_id:08d}"),
            self.file_format,
        )
        if load_id not in staging:
            self.schemas.write(df.schema)
        # Adaptive query execution splits any rebalanced partition that is too large for one task.
        staging.write(
            df.hint("rebalance", self.partition_by), load_id, [self.partition_by]
        )
        return files.glob(
            self.spark,
            files.join(staging.locations()[load_id], f"{self.partition_by}=*"),
        )


class KeyedTable(PartitionedTable):
    """A table hash-partitioned by ``key``, with one row per key (including the null key)."""

    def __init__(
        self, spark: SparkSession, root: str, key: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark, root, "key_bucket", file_format)
        self.key = key

    def upsert(
        self,
        updates_df: DataFrame,
        load_id: int,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Insert or update the row for each key in ``updates_df``.

        ``merge`` receives the union of the updates and the existing rows with matching keys, and returns one
        row per key. If it is omitted, the updates replace those rows. Unmatched rows in affected buckets are
        copied unchanged, and other buckets are not read.
        """
        # Hash integral keys as longs so that bucket assignment is stable if a later export widens the type.
        key = F.col(self.key)
        is_integral = isinstance(updates_df.schema[self.key].dataType, IntegralType)
        bucket = F.pmod(
            F.xxhash64(key.cast("long") if is_integral else key), F.lit(KEY_BUCKETS)
        ).cast("int")
        updates_df = staged(updates_df)
        existing_partitions = self.partitions()
        if existing_partitions:
            affected_partitions = {
                f"{self.partition_by}={row[0]}"
                for row in updates_df.select(bucket).distinct().collect()
            }
            existing_df = self.read(
                sorted(affected_partitions.intersection(existing_partitions))
            ).drop(self.partition_by)
        else:
            existing_df = (merge(updates_df) if merge else updates_df).limit(0)

        keys_df = updates_df.select(key.alias("_changed"))
        matched_df, unmatched_df = (
            existing_df.join(keys_df, key.eqNullSafe(F.col("_changed")), how)
            for how in ("semi", "anti")
        )
        merged_df = (
            merge(matched_df.unionByName(updates_df, allowMissingColumns=True))
            if merge
            else updates_df
        )
        self.replace(
            merged_df.unionByName(unmatched_df, allowMissingColumns=True).withColumn(
                self.partition_by, bucket
            ),
            load_id,
        )

    def rows(self) -> DataFrame:
        """Read the table without its bucket column."""
        return self.read().drop(self.partition_by)
