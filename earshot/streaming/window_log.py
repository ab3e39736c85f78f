"""Table sink for the closed windows of ``foreachBatch`` streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import month_start, utc_date
from earshot.operators.traffic import latest_windows
from earshot.sources.partitions import PartitionedTable


class WindowedTableSink:
    """Appends each load exactly once to a table partitioned by the month of ``window_start``."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        self.table = PartitionedTable(spark, root, "month", file_format)

    def append(self, windows: DataFrame, load_id: int) -> None:
        """Append the windows of one load."""
        self.table.append(
            windows.withColumn("month", month_start(utc_date(F.col("window_start")))),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return all stored windows."""
        return self.table.read().drop("month")

    def newest(self, n: int) -> DataFrame:
        """Return the latest ``n`` windows. Partitions are never empty, so at most ``n`` partitions are read."""
        return latest_windows(
            self.table.read(self.table.partitions()[-n:]).drop("month"), n
        )
