"""End-to-end tests that run the pipeline on synthetic data, invoked as a scheduler would."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earshot import Settings, cli
from earshot.plans import pipeline
from earshot.plans.index import JOBS
from earshot.sources.raw import TableError
from tests.compare import rows
from tests.made_up import session, make_subscription, write_file, write_tables


@pytest.fixture
def exports(tmp_path):
    write_tables(
        tmp_path / "raw",
        customers=[{"customer_id": n} for n in range(4)],
        subscriptions=[
            make_subscription(1, "Premium", 9, "active", "2024-01-01", None)
        ],
        sessions=[
            session(1, 1, "2024-03-01 08:00:00"),
            session(2, 1, "2024-03-01 10:00:00"),
        ],
    )
    return tmp_path / "raw"


def test_cli_publishes_and_refreshes_six_tables(
    spark, exports, tmp_path, capsys, caplog
):
    def run_pipeline():
        report_args = "--start 2024-03-01 --end 2024-03-31 --min-sessions 2 --database dashboard".split()
        path_args = [
            f"--input={exports}",
            f"--output={tmp_path}/out",
            f"--checkpoint={tmp_path}/progress",
        ]
        cli.main(["full_run", *report_args, *path_args])
        table_names = [table.name for table in spark.catalog.listTables("dashboard")]
        return {name: rows(spark.table(f"dashboard.{name}")) for name in table_names}

    initial = run_pipeline()
    assert set(initial) == set(pipeline.METRIC_COLUMNS)
    assert (initial["kpi1"], initial["kpi2"], len(initial["sessions_5m"])) == (
        [(1, 4, 25.0)],
        [(1, 1, 100.0)],
        1,
    )
    assert "sessions_alerts" in capsys.readouterr().out
    assert "Test quality at the threshold" in caplog.text
    assert run_pipeline() == initial

    new_sessions = [session(3, 2, "2024-03-01 10:01:00"), session(4, 3, "2024-04-01")]
    write_file(
        exports / "sessions" / "2024" / "04" / "new.parquet", "sessions", new_sessions
    )
    refreshed = run_pipeline()
    assert refreshed["kpi3"] == [(1, 2, 50.0)]
    assert [window[2:] for window in refreshed["sessions_5m"]] == [(1, 1), (2, 2)]
    assert refreshed["sessions_alerts"][0][2:] == (2, 2, 1.5, 1.95, True)
    assert {
        name: rows(pq.read_table(tmp_path / "out" / name)) for name in refreshed
    } == refreshed


def test_star_schema_rejects_duplicate_date_dimension_keys(spark, tmp_path):
    date_row = {"calendar_date": date(2025, 8, 1)}
    data_dir = write_tables(
        tmp_path / "raw",
        sessions=[session(1, 1, "2025-08-01")],
        dates=[date_row, date_row],
    )
    with pytest.raises(TableError, match="exactly one row of dim_date"):
        pipeline.dashboard_star_schema(
            spark, data_dir, Settings(output=str(tmp_path / "out"))
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("time_type", [pa.timestamp("us"), pa.timestamp("ns")])
def test_full_run_accepts_string_ids_and_native_timestamps(spark, exports, time_type):
    starts = pa.array(
        [datetime(2025, 7, 1), datetime(2025, 8, 31, 23), datetime(2025, 9, 1)],
        time_type,
    )
    tables = {
        "sessions": {
            "Session_ID": ["s1", "s2", "s3"],
            "customer_id": ["ann", "ann", "bo"],
            "Start_Time": starts,
        },
        "customers": {"customer_id": ["ann", "bo"]},
        "subscriptions": {
            "customer_id": ["bo"],
            "subscription_type": ["Premium"],
            "status": ["active"],
            "amount_paid": ["n/a"],
            "effective_start_date": [date(2025, 8, 31)],
            "effective_end_date": [None],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), exports / f"{name}.parquet")
    assert rows(pipeline.full_run(spark, str(exports), Settings(min_sessions=2))) == [
        ("kpi1", 1, 50.0),
        ("kpi2", 1, 100.0),
        ("kpi3", 1, 100.0),
        ("kpi_summary", 3, 250.0),
        ("sessions_5m", 1, 1.0),
        ("sessions_alerts", 1, 1.0),
    ]


def test_nothing_is_published_when_required_column_is_missing(spark, exports, tmp_path):
    write_file(
        exports / "subscriptions.parquet", "subscriptions", [], without=("status",)
    )
    with pytest.raises(
        TableError, match=r"'subscriptions' lacks the columns \['status'\]"
    ):
        pipeline.full_run(spark, str(exports), Settings(output=str(tmp_path / "out")))
    assert not (tmp_path / "out").exists()


def test_save_as_writes_job_result_to_table(spark, exports, tmp_path):
    cli.main(
        [
            "customer_base",
            f"--input={exports}",
            f"--output={tmp_path}",
            "--save-as=everyone",
        ]
    )
    assert spark.table("everyone").count() == 4


def test_cli_help_and_readme_list_all_jobs():
    help_tokens = cli.build_parser().format_help().split()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in JOBS
        if name not in help_tokens or f"| `{name}` |" not in readme
    ] == []


def test_end_date_before_start_date_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["kpi_summary", "--input=raw", "--start=2025-02-01", "--end=2025-01-01"]
        )
    assert "before it starts" in capsys.readouterr().err
