"""Split a table's history into incremental batches to replay its arrival."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import utc_midnight
from earshot.sources import files


def split_by_time(
    df: DataFrame, time_column: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split ``df`` into batches at UTC midnight of each cutoff date. Null timestamps go in the last batch."""
    timestamp = F.col(time_column)
    batches, lower_bound_filter = [], F.lit(True)
    for cutoff in sorted(cutoffs):
        batches.append(
            df.filter(lower_bound_filter & (timestamp < utc_midnight(cutoff)))
        )
        lower_bound_filter = timestamp >= utc_midnight(cutoff)
    return [*batches, df.filter(lower_bound_filter | timestamp.isNull())]


def land_deliveries(batches: Iterable[DataFrame], landing_dir: str) -> Iterator[int]:
    """Write each batch atomically to its own subdirectory of ``landing_dir``, then yield its batch number."""
    for batch_number, batch_df in enumerate(batches, start=1):
        staging_dir, target_dir = (
            files.join(landing_dir, f"{prefix}delivery-{batch_number:04d}")
            for prefix in ("_", "")
        )
        batch_df.write.parquet(staging_dir)
        files.move(batch_df.sparkSession, staging_dir, target_dir)
        yield batch_number
