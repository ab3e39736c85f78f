"""Integration tests for file streams: new files between runs, restarts, failures and replayed batches."""

import os
import re
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from earshot import Settings
from earshot.plans import audience, kpis, live, replays
from earshot.plans.run import Run
from earshot.sources import files
from earshot.sources.partitions import KeyedTable
from earshot.sources.raw import TableError, extend_schema
from earshot.sources.versions import VersionedFolder
from earshot.streaming import runner
from earshot.streaming.distinct import DistinctTraffic, distinct_sessions
from earshot.streaming.health import HealthLog
from earshot.streaming.runner import LARGE_STATE_CONF
from tests.compare import (
    assert_results_equal,
    run_duckdb_query,
    ordered_rows,
    physical_plan,
    rows,
)
from tests.made_up import session, make_subscription, parse_utc, write_file


class StreamHarness:
    """Runs jobs on synthetic files in a raw directory, with a curated layer that persists across runs."""

    def __init__(self, spark, root):
        self.spark = spark
        self.raw = root / "raw"
        self.settings = Settings(min_sessions=3, output=str(root / "curated"))
        self.health = HealthLog(spark, str(root / "curated" / "traffic_health"))
        self.files = 0

    def land(self, *new_rows, table="sessions", without=(), time_column=None):
        self.files += 1
        path = self.raw / table / f"drop{self.files}" / "part.parquet"
        write_file(path, table, list(new_rows), without)
        if time_column:
            pq.write_table(
                pq.read_table(path).rename_columns({"start_timestamp": time_column}),
                path,
            )
        return path

    def run(self, job):
        return job(self.spark, str(self.raw), self.settings)

    def stored_formats(self):
        return {file.suffix for file in Path(self.settings.output).rglob("part-*")}


@pytest.fixture
def service(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def state_writes(monkeypatch):
    """Return a callable that counts the state store rows updated by all queries started in the test."""
    queries, original_start = [], runner._start
    monkeypatch.setattr(
        runner,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    return lambda: sum(
        op.numRowsUpdated
        for q in queries
        for batch in q.recentProgress
        for op in batch.stateOperators
    )


def make_session_at(clock, customer=1, session_id=None):
    return session(
        session_id, customer, f"2025-08-01 {clock}", arrived="2025-08-01 11:30"
    )


def collect_window_rows(windows, *columns):
    return [
        (f"{start:%H:%M}", *rest)
        for start, *rest in rows(windows.select("window_start", *columns))
    ]


def test_windows_are_emitted_once_and_only_closed_windows_drop_late_rows(service):
    def run_and_collect():
        return collect_window_rows(
            service.run(live.stream_traffic_windows), "sessions", "customers"
        )

    service.land(
        make_session_at("10:00:00", 1),
        make_session_at("10:04:59", 2),
        make_session_at("10:05:00", 1),
        make_session_at("11:07:00", 3),
        make_session_at("never"),
    )
    assert run_and_collect() == [("10:00", 2, 2)]
    service.land(
        make_session_at("10:01:00", 4),
        make_session_at("10:02:00", 4),
        make_session_at("10:06:00", 2),
        make_session_at("12:30:00", 1),
    )
    assert (
        run_and_collect()
        == run_and_collect()
        == [("10:00", 2, 2), ("10:05", 2, 2), ("11:05", 1, 1)]
    )

    heartbeats = service.health.read().drop("started_at", "duration_seconds", "error")
    assert ordered_rows(heartbeats) == [
        (1, "succeeded", datetime(2025, 8, 1, 10, 7), 5, 1, 0, 1),
        (2, "succeeded", datetime(2025, 8, 1, 11, 30), 4, 0, 2, 2),
        (3, "idle", datetime(2025, 8, 1, 11, 30), 0, 0, 0, 0),
    ]


def test_window_closes_exactly_one_hour_after_its_end(service):
    service.land(make_session_at("10:00:00"), make_session_at("11:04:59.999999"))
    assert service.run(live.spike_alert).isEmpty()
    service.land(make_session_at("11:05:00"))
    assert collect_window_rows(service.run(live.spike_alert), "spike_flag") == [
        ("10:00", False)
    ]


@pytest.mark.parametrize(
    "job",
    [
        live.stream_distinct_traffic,
        live.stream_sliding_traffic,
        live.stream_traffic_by_tier,
        live.stream_traffic_windows,
    ],
)
def test_watermark_delay_and_file_format_are_configurable(service, job):
    service.settings = replace(service.settings, watermark_minutes=7, file_format="orc")
    service.land(table="subscriptions")
    service.land(
        make_session_at("10:00:00"),
        make_session_at("10:05:00"),
        make_session_at("10:12:00"),
    )
    assert rows(service.run(job).select("window_end", "sessions")) == [
        (datetime(2025, 8, 1, 10, 5), 1)
    ]
    assert service.stored_formats() == {".orc"}


@pytest.mark.parametrize(
    "job",
    [
        live.update_engaged_users,
        live.update_exact_traffic,
        live.update_kpi_history,
        live.update_spike_log,
        live.update_subscriptions,
    ],
)
def test_incremental_tables_use_configured_file_format(service, job):
    service.settings = replace(service.settings, file_format="orc")
    service.land({"customer_id": 1}, table="customers")
    service.land({"subscription_id": 1}, {}, table="subscriptions")
    service.land(
        make_session_at("08:00:00", 1, 1),
        make_session_at("09:00:00", 1, 2),
        make_session_at("09:00:00", 1, 3),
        make_session_at("12:00:00"),
    )
    assert rows(service.run(job))
    assert service.stored_formats() == {".orc"}


@pytest.mark.parametrize(
    "names", [("start_timestamp", "started_at"), ("Started_At", "start_timestamp")]
)
@pytest.mark.parametrize("run_between", [False, True])
def test_reads_all_rows_from_files_with_different_time_columns(
    service, names, run_between
):
    service.land(*[{"customer_id": n} for n in range(4)], table="customers")
    service.land(
        *[make_session_at("10:00:00", n) for n in range(3)], time_column=names[0]
    )
    for job in (
        (live.stream_traffic_windows, live.update_sessions) if run_between else ()
    ):
        service.run(job)
    service.land(
        make_session_at("10:01:00", 3),
        make_session_at("12:00:00", 3),
        time_column=names[1],
    )
    assert rows(service.run(kpis.adoption_rate)) == [(4, 4, 100.0)]
    assert collect_window_rows(
        service.run(live.stream_traffic_windows), "sessions"
    ) == [("10:00", 4)]
    ingested = rows(service.run(live.update_sessions).select("session_start_ts"))
    assert [start.hour for (start,) in ingested] == [10, 10, 10, 10, 12]


@pytest.mark.parametrize("job", [live.stream_traffic_windows, live.update_sessions])
def test_stream_fails_on_file_without_time_column(service, job):
    service.land(make_session_at("10:00:00"))
    service.land(make_session_at("10:01:00"), time_column="when")
    with pytest.raises(
        StreamingQueryException, match="None of the time columns .* is in .*drop2"
    ):
        service.run(job)


@pytest.mark.parametrize("job", [live.stream_traffic_windows, live.update_sessions])
def test_processed_files_are_not_reopened(spark, tmp_path, job):
    service = StreamHarness(spark, tmp_path / "a folder")
    first_file = service.land(make_session_at("10:00:00"))
    service.run(job)
    first_file.write_text("made up for the test: no longer Parquet")
    service.land(make_session_at("12:00:00"), time_column="ts")
    assert service.run(job).count() == (1 if job is live.stream_traffic_windows else 2)


def test_monitor_resumes_after_stop_and_propagates_failure(service):
    def build_monitor():
        return live.build_traffic_monitor(
            Run(service.spark, str(service.raw), service.settings)
        )

    for start_times, latest_window in [
        (["08:00:00", "10:00:00"], "08:00"),
        (["12:00:00"], "10:00"),
    ]:
        service.land(*map(make_session_at, start_times))
        with build_monitor().running(poll_seconds=0.1) as query:
            query.processAllAvailable()
            assert collect_window_rows(
                service.spark.read.parquet(f"{service.settings.output}/sessions_alerts")
            ) == [(latest_window,)]
        assert not query.isActive
    assert collect_window_rows(build_monitor().windows()) == [("08:00",), ("10:00",)]
    with pytest.raises(StreamingQueryException), build_monitor().running(
        poll_seconds=0.1
    ) as query:
        (service.raw / "sessions" / "broken.parquet").write_text(
            "made up for the test: not Parquet"
        )
        query.awaitTermination(120)


def test_failure_is_logged_and_next_run_recovers_without_data_loss(service):
    service.land(make_session_at("10:00:00"))
    service.run(live.stream_traffic_windows)
    file = service.land(make_session_at("10:01:00"), make_session_at("12:00:00"))
    original_bytes = file.read_bytes()
    # Zero the contents to simulate a file that is still being copied.
    file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        service.run(live.stream_traffic_windows)
    file.write_bytes(original_bytes)

    assert collect_window_rows(
        service.run(live.stream_traffic_windows), "sessions"
    ) == [("10:00", 2)]
    outcomes = ordered_rows(service.health.read().select("status", "error"))
    assert [status for status, _ in outcomes] == ["succeeded", "failed", "succeeded"]
    assert "part.parquet" in outcomes[1][1]


def test_file_with_old_modification_time_is_ingested(service):
    for start_time in ("10:00:00", "10:01:00"):
        service.land(make_session_at(start_time))
        service.run(live.update_sessions)
    os.utime(service.land(make_session_at("10:02:00")), (1_000, 1_000))
    assert service.run(live.update_sessions).count() == 3


def test_ingestion_adds_new_column_and_persists_evolved_schema(service):
    def run_and_collect():
        return rows(
            service.run(live.update_sessions).select("session_id", "client_info")
        )

    service.land(make_session_at("10:00:00", session_id=1), without=("client_info",))
    assert "client_info" not in service.run(live.update_sessions).columns
    new_schema_file = service.land(
        make_session_at("bad time", session_id=2) | {"client_info": "v2"}
    )
    assert run_and_collect() == run_and_collect() == [(1, None), (2, "v2")]
    pq.write_table(pa.table({"session_id": [0]}), new_schema_file)
    assert run_and_collect() == [(1, None), (2, "v2")]


def test_jobs_read_ingested_table_without_reparsing(spark, awkward, tmp_path):
    live.update_sessions(spark, awkward, Settings(output=str(tmp_path)))
    ingested_settings = Settings(
        table_paths={"sessions": str(tmp_path / "sessions_ingested")}
    )
    plan = physical_plan(audience.sessions_per_user(spark, awkward, ingested_settings))
    assert "RLIKE" not in plan
    assert re.search(
        r"PartitionFilters: .*start_date#\d+ >= 2025-07-01.*start_date#\d+ <= 2025-08-31",
        plan,
    )
    for job in (audience.sessions_per_user, live.stream_traffic_windows):
        assert_results_equal(
            job(spark, awkward, ingested_settings), job(spark, awkward)
        )


def test_mismatched_output_and_checkpoint_are_rejected(service, tmp_path):
    service.land(make_session_at("10:00:00"))
    service.run(live.update_sessions)
    existing_dir = service.settings.output
    new_dir = str(tmp_path / "fresh")
    for output, checkpoint in [
        (existing_dir, new_dir),
        (new_dir, f"{existing_dir}/checkpoints"),
    ]:
        service.settings = Settings(output=output, checkpoint=checkpoint)
        with pytest.raises(FileNotFoundError, match="checkpoint"):
            service.run(live.update_sessions)


def test_extend_schema_rejects_column_type_change(spark):
    with pytest.raises(TableError, match="from int to string"):
        extend_schema(
            StructType.fromDDL("a int"), StructType.fromDDL("b int, A string")
        )


def test_redelivered_sessions_are_deduplicated_across_runs(service):
    service.land(
        make_session_at("10:00:00", 1, 5),
        make_session_at("10:00:00", None),
        make_session_at("10:06:00", 1, 5),
    )
    service.run(live.stream_distinct_traffic)
    service.land(
        make_session_at("10:03:00", 1, 5),
        make_session_at("10:04:00", None),
        make_session_at("10:04:00", 1, 6),
        make_session_at("12:00:00"),
    )
    windows = service.run(live.stream_distinct_traffic)
    assert collect_window_rows(windows, "sessions", "customers") == [
        ("10:00", 3, 1),
        ("10:05", 1, 1),
    ]
    assert all(service.spark.conf.get(key, None) is None for key in LARGE_STATE_CONF)


def test_distinct_traffic_retains_sessions_only_for_open_windows(service, state_writes):
    def read_open_window_sessions():
        folder = f"{service.settings.output}/checkpoints/traffic_distinct/open_windows"
        return rows(
            VersionedFolder(service.spark, folder)
            .read()
            .select("customer_id", "session_id")
        )

    edge_cases = [
        make_session_at("10:01:00", None),
        make_session_at("10:01:00", None, 1),
        make_session_at("10:01:00", 1),
        make_session_at("never"),
        session(1, 1, None),
    ]
    service.land(
        *[make_session_at("10:00:00", n % 10, n) for n in range(500)],
        *edge_cases * 2,
        *[make_session_at("11:05:00", 1, 1)] * 50,
    )
    assert collect_window_rows(
        service.run(live.stream_distinct_traffic), "sessions", "customers"
    ) == [("10:00", 503, 10)]
    assert state_writes() == 0
    assert read_open_window_sessions() == [(1, 1)]
    service.land(make_session_at("13:00:00", None, None))
    assert collect_window_rows(
        service.run(live.stream_distinct_traffic), "sessions"
    ) == [("10:00", 503), ("11:05", 1)]
    assert state_writes() == 0
    assert read_open_window_sessions() == [(None, None)]


def test_distinct_traffic_watermarking_matches_state_store_implementation(
    spark, tmp_path
):
    file_state_service = StreamHarness(spark, tmp_path / "carried")
    state_store_service = StreamHarness(spark, tmp_path / "stored")
    for service in (file_state_service, state_store_service):
        service.settings = replace(service.settings, file_format="json")
        service.land(make_session_at("never"), session(1, 1, "1969-12-31 23:59:59.5"))
    assert file_state_service.run(live.stream_distinct_traffic).isEmpty()
    paths = Run(
        spark, str(state_store_service.raw), state_store_service.settings
    ).stream_paths("traffic_distinct")
    deduplicated = distinct_sessions(runner.stream_sessions(spark, paths))
    runner.apply_batches(
        deduplicated,
        paths.checkpoint,
        DistinctTraffic(spark, paths.output).apply,
        tuning=LARGE_STATE_CONF,
    )

    for delay, new_rows in [
        (
            7,
            [
                session(1, 1, "0"),
                make_session_at("10:00:00", 1, 1),
                make_session_at("10:05:00", None),
                make_session_at("10:16:59.999999", 2, 2),
            ],
        ),
        (
            60,
            [
                make_session_at("10:04:59", 3, 3),
                make_session_at("10:06:00", None),
                make_session_at("10:07:00", 1, 1),
            ],
        ),
        (7, [make_session_at("10:04:59", 4, 4), make_session_at("10:17:00", 2, 2)]),
        (0, [make_session_at("10:09:59", 5, 5), make_session_at("10:20:00", 2, 2)]),
    ]:
        for service in (file_state_service, state_store_service):
            service.settings = replace(service.settings, watermark_minutes=delay)
            service.land(*new_rows)
        windows = file_state_service.run(live.stream_distinct_traffic)
        assert_results_equal(
            windows, state_store_service.run(live.stream_distinct_traffic)
        )
    assert collect_window_rows(windows, "sessions") == [
        ("00:00", 1),
        ("10:00", 1),
        ("10:05", 2),
        ("10:15", 1),
    ]


def test_sliding_windows_aggregate_across_runs(service):
    service.land(make_session_at("10:00:00", 1), make_session_at("11:10:00", 2))
    service.run(live.stream_sliding_traffic)
    service.land(
        make_session_at("10:30:00", 1),
        make_session_at("10:31:00", 3),
        make_session_at("12:00:00"),
    )
    windows = collect_window_rows(
        service.run(live.stream_sliding_traffic), "sessions", "customers"
    )
    assert [counts for _, *counts in windows] == [[1, 1]] * 6 + [[3, 2]] * 6


def test_tier_join_reloads_subscriptions_on_each_run(service):
    service.land(
        make_subscription(1, "Premium", 9, "active", "2025-08-01 23:00:00", None),
        table="subscriptions",
    )
    service.land(
        make_session_at("10:00:00", 1),
        make_session_at("10:00:00", 2),
        make_session_at("10:00:00", None),
    )
    service.run(live.stream_traffic_by_tier)
    service.land(
        make_subscription(3, "Family", 9, None, "2025-07-01", "2025-08-01"),
        table="subscriptions",
    )
    service.land(make_session_at("10:01:00", 3), make_session_at("12:00:00"))
    tiers = collect_window_rows(
        service.run(live.stream_traffic_by_tier), "tier", "sessions"
    )
    assert tiers == [
        ("10:00", "anonymous", 1),
        ("10:00", "free", 1),
        ("10:00", "paid", 2),
    ]


def test_skewed_backfill_is_aggregated_before_tier_join(service, monkeypatch):
    service.land(
        make_subscription(1, "Premium", 9, "active", "2025-01-01", None),
        table="subscriptions",
    )
    service.land(make_session_at("10:00:00", 2))
    service.run(live.stream_traffic_by_tier)
    os.utime(
        service.land(
            *[make_session_at("10:01:00", 1)] * 3_000, make_session_at("12:00:00")
        ),
        (1_000, 1_000),
    )
    plans = []
    original_catch_up = live.stream_catch_up
    monkeypatch.setattr(
        live,
        "stream_catch_up",
        lambda *args: plans.append(physical_plan(args[0])) or original_catch_up(*args),
    )
    tiers = collect_window_rows(
        service.run(live.stream_traffic_by_tier), "tier", "sessions"
    )
    assert tiers == [("10:00", "free", 1), ("10:00", "paid", 3_000)]
    assert re.search(
        r"Join LeftOuter.*StateStoreSave.*EventTimeWatermark",
        plans[0].partition("\n\n")[0],
        re.DOTALL,
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_windows_closed_in_same_run_write_no_per_customer_state(
    service, state_writes, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    periods = [
        (1, "2025-01-01", "2025-02-01"),
        (1, "2025-08-01", None),
        (2, "2025-08-02", None),
    ]
    service.land(
        make_subscription(None, "Premium", 9, None, "2025-01-01", None),
        table="subscriptions",
    )
    service.land(
        *[
            make_subscription(customer, "Premium", 9, None, *dates)
            for customer, *dates in periods * 2
        ],
        table="subscriptions",
    )
    edge_cases = [
        make_session_at("10:00:00", None),
        make_session_at("never"),
        session(1, 1, None),
        session(1, 1, "1969-12-31"),
    ]
    service.land(
        *[make_session_at("10:04:59.999999", n) for n in range(500)],
        *[make_session_at("10:00:00", 1)] * 300,
        *edge_cases * 2,
    )
    service.land(make_session_at("10:05:00"), make_session_at("11:05:00"))
    tiers = collect_window_rows(
        service.run(live.stream_traffic_by_tier), "tier", "sessions"
    )
    assert tiers == [
        ("10:00", "anonymous", 2),
        ("10:00", "free", 499),
        ("10:00", "paid", 301),
    ]
    assert state_writes() < 20


@pytest.mark.parametrize("began_with_preview", [True, False])
def test_late_subscription_applies_to_open_windows(
    service, monkeypatch, began_with_preview
):
    service.land(table="subscriptions")
    service.land(
        make_session_at("09:59:59", 1),
        make_session_at("10:00:00", 1),
        make_session_at("10:00:00", None),
        make_session_at("11:04:59.999999", 2),
    )
    with monkeypatch.context() as first_run_patch:
        if not began_with_preview:
            first_run_patch.setattr(live, "preview_sessions", lambda *_: None)
        service.run(live.stream_traffic_by_tier)
    service.land(
        make_subscription(1, "Premium", 9, "active", "2025-01-01", None),
        table="subscriptions",
    )
    assert collect_window_rows(service.run(live.stream_traffic_by_tier), "tier") == [
        ("09:55", "free")
    ]
    service.land(
        make_session_at("09:59:59", 1),
        make_session_at("10:01:00", 1),
        make_session_at("10:01:00", None),
        make_session_at("11:05:00", 2),
    )
    tiers = collect_window_rows(
        service.run(live.stream_traffic_by_tier), "tier", "sessions"
    )
    assert tiers == [
        ("09:55", "free", 1),
        ("10:00", "anonymous", 2),
        ("10:00", "paid", 2),
    ]


def test_preview_is_discarded_unless_it_covers_all_unprocessed_files(service):
    def run_preview():
        paths = Run(service.spark, str(service.raw), service.settings).stream_paths(
            "traffic_by_tier"
        )
        return runner.preview_sessions(
            runner.stream_sessions(service.spark, paths), paths
        )

    service.land(table="subscriptions")
    os.utime(
        service.land(
            *[make_session_at("10:00:00", 7)] * 3, make_session_at("12:00:00", None)
        ),
        (1_000, 1_000),
    )
    assert run_preview() == (parse_utc("2025-08-01 12:00").timestamp(), {7: 1.0})
    recent_file = service.land(make_session_at("12:30:00", 8))
    assert run_preview() == (0, {})
    assert collect_window_rows(
        service.run(live.stream_traffic_by_tier), "sessions"
    ) == [("10:00", 3)]
    recent_file.write_text("made up for the test: no longer Parquet")
    service.land(make_session_at("12:10:00", 9))
    assert run_preview() == (parse_utc("2025-08-01 12:10").timestamp(), {9: 1.0})


@pytest.mark.parametrize(
    "job",
    [live.update_engaged_users, live.update_kpi_history, live.update_subscriptions],
)
def test_single_row_upsert_merges_one_key_and_rewrites_one_bucket(
    service, monkeypatch, job
):
    service.land(table="customers")
    service.land(*[{"subscription_id": n} for n in range(100)], table="subscriptions")
    service.land(*[make_session_at("10:00:00", n, 1) for n in range(100)])
    service.run(job)
    service.land({"subscription_id": 7, "status": "paused"}, table="subscriptions")
    service.land(make_session_at("11:00:00", 7, 2))
    merged_keys = {}
    original_upsert = KeyedTable.upsert

    def spy_upsert(table, changes, load, merge=None):
        def spy_merge(df):
            merged_keys[table.root] = rows(df.select(table.key))
            return merge(df)

        original_upsert(table, changes, load, merge and spy_merge)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    service.run(job)
    ((root, keys),) = merged_keys.items()
    assert set(keys) == {(7,)}
    assert len(list(Path(root).glob("_replaced/*/key_bucket=*"))) == 1
    assert service.spark.read.parquet(root).count() == 100


def test_backfill_of_over_1000_days_reads_only_affected_partitions(service):
    def make_session_on_day(offset, customer):
        return session(1, customer, str(date(2020, 1, 1) + timedelta(offset)))

    service.land(make_session_on_day(-1, 1), make_session_on_day(0, 1))
    service.run(live.update_exact_traffic)
    for file in Path(service.settings.output).glob(
        "traffic_exact/_state/visits/day=2019-12-31/*.parquet"
    ):
        file.write_text("made up for the test: no longer Parquet")
    service.land(*[make_session_on_day(offset, 2) for offset in range(1_001)])
    assert rows(
        service.run(live.update_exact_traffic).groupBy("customers").count()
    ) == [(1, 1_001), (2, 1)]


def test_replay_table_is_written_to_curated_layer_and_registered(
    spark, awkward, tmp_path
):
    result = replays.subscriptions_upsert(
        spark, awkward, Settings(output=str(tmp_path), database="rehearsal")
    )
    assert all(
        f"{tmp_path}/replays/subscriptions_current/" in file
        for file in result.inputFiles()
    )
    assert (
        spark.table("rehearsal.subscriptions_current_replay").count()
        == result.count()
        > 0
    )


def test_spike_baseline_persists_across_runs_that_close_few_or_no_windows(service):
    for hour, count in [(1, 3), (3, 1), (3, 1), (5, 3), (7, 4), (9, 1)]:
        service.land(*[make_session_at(f"{hour:02d}:00:00")] * count)
        alerts = service.run(live.update_spike_log)
    assert collect_window_rows(alerts, "sessions", "recent_avg") == [("07:00", 4, 3.0)]


def test_late_row_updates_engagement_timestamp(service):
    def run_and_get_engagement():
        ((_, n_sessions, _, engaged_at),) = rows(service.run(live.update_engaged_users))
        return n_sessions, engaged_at and engaged_at.hour

    service.land(
        make_session_at("10:00:00", 1, 1),
        make_session_at("11:00:00", 1, 2),
        make_session_at("01:00:00", 1, None),
    )
    assert run_and_get_engagement() == (2, None)
    service.land(
        make_session_at("12:00:00", 1, 3),
        make_session_at("13:00:00", 1, 4),
        make_session_at("09:00:00", 1, 1),
    )
    assert run_and_get_engagement() == (4, 12)
    service.land(make_session_at("08:00:00", 1, 4), make_session_at("12:00:00", 1, 3))
    assert run_and_get_engagement() == (4, 11)


def test_kpi_history_appends_row_only_when_new_files_arrive(service):
    service.land({"customer_id": 1}, {"customer_id": 2}, table="customers")
    service.land(table="subscriptions")
    for session_ids in ([1, 2], [2, None], [3], [1]):
        service.land(
            *[make_session_at("10:00:00", 1, session_id) for session_id in session_ids]
        )
        service.run(live.update_kpi_history)
    history = service.run(live.update_kpi_history).select(
        "run_number", "active_users", "engaged_users"
    )
    assert rows(history) == [(1, 1, 0), (2, 1, 0), (3, 1, 1), (4, 1, 1)]


def test_subscription_upsert_ignores_stale_versions(service):
    def make_version(subscription_id, status, updated_at):
        return {
            "subscription_id": subscription_id,
            "status": status,
            "updated_at": parse_utc(updated_at),
        }

    service.land(
        make_version(1, "cancelled", "2025-08-01"),
        make_version(2, "active", "2025-06-01"),
        table="subscriptions",
    )
    service.run(live.update_subscriptions)
    updates = [make_version(n, "paused", "2025-07-01") for n in (1, 2, None)]
    service.land(*updates, table="subscriptions")
    current = service.run(live.update_subscriptions)
    assert rows(current.select("subscription_id", "status")) == [
        (1, "cancelled"),
        (2, "paused"),
    ]
    quarantine = service.spark.read.parquet(
        f"{service.settings.output}/subscriptions_current_quarantine"
    )
    assert rows(quarantine.select("status", "reason")) == [
        ("paused", "no subscription id")
    ]


@pytest.mark.parametrize(
    "job",
    [
        live.stream_distinct_traffic,
        live.update_engaged_users,
        live.update_exact_traffic,
        live.update_kpi_history,
        live.update_spike_log,
    ],
)
def test_results_are_unchanged_by_crash_after_each_write(
    spark, tmp_path, monkeypatch, job
):
    baseline_service = StreamHarness(spark, tmp_path / "steady")
    crashing_service = StreamHarness(spark, tmp_path / "shaky")
    for service in (baseline_service, crashing_service):
        service.land({"customer_id": 1}, table="customers")
        service.land(table="subscriptions")
        service.land(
            make_session_at("08:00:00", 1, 1), make_session_at("10:00:00", 1, 2)
        )
        service.run(job)
        service.land(
            make_session_at("08:01:00", 2, 3),
            make_session_at("10:01:00", 1, 2),
            make_session_at("10:02:00", 1, 4),
            make_session_at("12:00:00", 2, 5),
        )
    expected = rows(baseline_service.run(job))

    original_write = VersionedFolder.write
    original_move = files.move

    def write_then_crash(folder, df, version, *partitioning):
        is_new = version not in folder
        original_write(folder, df, version, *partitioning)
        if is_new:
            raise ConnectionError("a crash made up for the test")

    def move_then_crash(spark_session, source, target):
        original_move(spark_session, source, target)
        if "/_replaced/" in target:
            raise ConnectionError(
                "a crash made up for the test, while a partition is out of its place"
            )

    monkeypatch.setattr(VersionedFolder, "write", write_then_crash)
    monkeypatch.setattr(files, "move", move_then_crash)
    n_crashes, result = 0, None
    while result is None and n_crashes < 6:
        try:
            result = rows(crashing_service.run(job))
        except StreamingQueryException:
            n_crashes += 1
    assert n_crashes and expected
    assert result == expected


def test_health_log_counts_dropped_rows_per_run(spark, awkward):
    heartbeats = replays.stream_health_log(spark, awkward)
    row_counts = heartbeats.selectExpr(
        "run_number", "rows_read - rows_without_time AS usable", "rows_late"
    )
    assert_results_equal(
        row_counts, run_duckdb_query(awkward, "FROM {{rows_per_delivery}}")
    )


def test_traffic_timeline_is_sorted_chronologically(spark, sample):
    timeline = ordered_rows(live.traffic_timeline(spark, sample))
    assert timeline == sorted(timeline)
