"""Spike detection log, updated as the traffic stream closes windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.frames import stack
from earshot.operators.spikes import BASELINE_WINDOWS, SPIKE_PERCENTILE, spike_history
from earshot.settings import WATERMARK_MINUTES
from earshot.sources.scratch import materialize
from earshot.streaming.runner import apply_batches
from earshot.streaming.traffic import window_counts
from earshot.streaming.window_log import WindowedTableSink


class SpikeLog:
    """Append-only log of the spike detection result for every closed window.

    Each micro-batch reads its baseline from the latest logged windows, so a single write commits
    both the alerts and the next baseline.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        n: int = BASELINE_WINDOWS,
        p: float = SPIKE_PERCENTILE,
    ) -> None:
        self.verdicts = WindowedTableSink(spark, root, file_format)
        self.n = n
        self.p = p

    def catch_up(
        self,
        sessions: DataFrame,
        checkpoint: str,
        delay_minutes: int = WATERMARK_MINUTES,
    ) -> None:
        """Aggregate a stream of normalised sessions and check the closed windows for spikes."""
        windows = window_counts(sessions, delay_minutes=delay_minutes)
        apply_batches(windows.drop("customers"), checkpoint, self.apply)

    def apply(self, windows: DataFrame, load_id: int) -> None:
        """Check newly closed windows for spikes. They must be later than all previously logged windows."""
        # The stream only commits its state once the rows are consumed, even for a replayed batch.
        closed_windows = materialize(windows)
        if load_id > 1 and closed_windows.isEmpty():
            return
        window_dfs = [closed_windows.withColumn("is_new", F.lit(True))]
        if load_id > 1:
            window_dfs.append(
                self.verdicts.newest(self.n - 1).select(closed_windows.columns)
            )
        scored_windows = spike_history(stack(window_dfs), self.n, self.p)
        self.verdicts.append(scored_windows.filter("is_new").drop("is_new"), load_id)

    def alerts(self) -> DataFrame:
        """Return the windows flagged as spikes, with their baselines."""
        return self.verdicts.read().filter("spike_flag").drop("spike_flag")
