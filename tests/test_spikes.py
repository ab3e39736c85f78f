"""Tests for spike detection on short synthetic time series."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot import DateRange, Settings
from earshot.operators import spikes
from earshot.operators.traffic import window_end
from earshot.plans import traffic
from tests.compare import rows
from tests.made_up import session, write_tables


def create_window_counts_df(spark, counts):
    """Create one five-minute window per count, omitting windows with a count of 0 to leave a gap."""
    counts_df = spark.createDataFrame(
        pa.table({"n": range(len(counts)), "sessions": counts})
    )
    windows_df = counts_df.filter("sessions > 0").withColumn(
        "window_start", F.timestamp_seconds(F.col("n") * 300)
    )
    return windows_df.select("window_start", window_end(), "sessions")


@pytest.mark.parametrize(
    ("counts", "mean", "p95", "flag"),
    [
        ([*range(1, 12), 20], 86 / 12, 15.05, True),
        ([999, *range(1, 12), 0, 0, 20], 86 / 12, 15.05, True),
        ([1] * 10 + [20, 20], 50 / 12, 20.0, False),
        ([7], 7.0, 7.0, False),
    ],
)
def test_spike_alert_matches_last_history_row(spark, counts, mean, p95, flag):
    (alert,) = rows(spikes.spike_alert(create_window_counts_df(spark, counts)))
    assert alert[3:] == (pytest.approx(mean), pytest.approx(p95), flag)
    assert (
        rows(spikes.spike_history(create_window_counts_df(spark, counts)))[-1] == alert
    )


def test_baseline_length_and_percentile_are_configurable(spark):
    (alert,) = rows(
        spikes.spike_alert(
            create_window_counts_df(spark, [100, 1, 9, 2, 5]), n=4, p=0.5
        )
    )
    assert alert[3:] == (4.25, 3.5, True)


def test_episode_ends_at_gap_or_non_spike_window(spark):
    episodes = spikes.spike_episodes(
        spikes.spike_history(create_window_counts_df(spark, [1, 2, 3, 0, 4, 1, 5]))
    )
    assert [row[2:] for row in rows(episodes)] == [
        (2, 5, 3, 1.5),
        (1, 4, 4, 2.5),
        (1, 5, 5, 16 / 6),
    ]


def test_only_long_traffic_gaps_are_reported_as_outages(spark, tmp_path):
    gap_hours = {(12, 10), (12, 11), (12, 12), (12, 20)}
    start_times = [
        f"2025-07-{day:02d} {hour:02d}:{minute:02d}:00"
        for day in range(1, 13)
        for hour in range(24)
        for minute in range(0, 60, 5)
        if (day, hour) not in gap_hours
    ]
    data = write_tables(
        tmp_path, sessions=[session(1, 1, start) for start in start_times]
    )
    outages = traffic.traffic_outages(
        spark, data, Settings(DateRange.of("2025-07-12", "2025-07-12"))
    )
    assert rows(outages) == [
        (datetime(2025, 7, 12, 10), datetime(2025, 7, 12, 13), 36, 33.0)
    ]
