"""Persist the rows of open windows between loads so that each window can be aggregated in full as a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.operators.timestamps import START
from earshot.operators.traffic import window_start
from earshot.sources.scratch import materialize
from earshot.sources.versions import VersionedFolder


class OpenWindowStore:
    """Stores the distinct rows of windows still open after each load, with the ``watermark`` in epoch seconds.

    Spark only advances its watermark between batches, so a stateful query stores and evicts every key, even for
    windows closed by the same batch. This store applies the same late-data rules but persists only open windows.
    """

    def __init__(
        self,
        state_folder: VersionedFolder,
        columns: StructType,
        minutes: int,
        delay_minutes: int,
    ) -> None:
        self.held = state_folder
        self.schema = StructType(list(columns)).add("watermark", "long")
        self.window_end = F.unix_seconds(window_start(minutes)) + minutes * 60
        self.delay_seconds = delay_minutes * 60

    def resume(self, sessions: DataFrame, load_id: int) -> DataFrame:
        """Drop a load's late rows and union the rest with the open-window rows from the previous load."""
        on_time = sessions.filter(self.window_end > self.watermark(load_id - 1))
        return (
            on_time.unionByName(
                self.held.read(load_id - 1, self.schema).drop("watermark")
            )
            if load_id > 1
            else on_time
        )

    def hold(self, rows: DataFrame, windows: DataFrame, load_id: int) -> None:
        """Advance the watermark and persist the resumed ``rows`` of open windows. ``windows`` is their aggregate."""
        # The latest window bounds the watermark to within one window length, so one scan finds all relevant rows.
        min_watermark = self._advance(
            self.watermark(load_id - 1), windows, "window_start"
        )
        recent_rows = materialize(
            rows.filter(self.window_end > min_watermark).distinct()
        )
        watermark = self._advance(min_watermark, recent_rows, START)
        open_rows = recent_rows.filter(self.window_end > watermark)
        self.held.write(
            open_rows.withColumn("watermark", F.lit(watermark).cast("long")), load_id
        )

    def watermark(self, load_id: int) -> int:
        """Return the watermark after a load. The latest window is always open, so a stored row records the value."""
        row = (
            self.held.read(load_id, self.schema).select("watermark").first()
            if load_id
            else None
        )
        return row.watermark if row else 0

    def _advance(self, watermark: int, df: DataFrame, time_column: str) -> int:
        candidate_watermark = F.unix_seconds(F.max(time_column)) - self.delay_seconds
        return df.agg(F.greatest(candidate_watermark, F.lit(watermark))).first()[0]
