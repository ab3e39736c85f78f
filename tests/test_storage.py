"""Tests for reading raw tables and replacing curated tables without data loss."""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from earshot import Settings
from earshot.operators.timestamps import START, normalize_sessions
from earshot.operators.validation import ENTITY_TABLES
from earshot.plans import ingestion, kpis, pipeline, quality
from earshot.sources import archive, scratch
from earshot.sources.catalog import publish_table, publish_tables, replace_tables
from earshot.sources.raw import (
    SPARK_ERRORS,
    RawTables,
    TableError,
    read_table,
    read_table_with_time_column,
    read_tree,
)
from earshot.sources.versions import VersionedFolder
from tests.compare import assert_results_equal, run_duckdb_query, physical_plan, rows
from tests.made_up import (
    session,
    make_subscription,
    parse_utc,
    write_file,
    write_tables,
)


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error when its last row is evaluated."""
    return spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("no")).alias("id")
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    write_file(tmp_path / "customers.parquet", "customers", [])
    with pytest.raises(TableError, match="'artists' is missing"):
        quality.validate_tables(spark, str(tmp_path))


@pytest.mark.parametrize("damage", ["first file", "second file", "data pages"])
def test_corrupt_table_is_reported_and_blocks_publishing(spark, tmp_path, damage):
    data = write_tables(tmp_path / "raw")
    tracks_file = tmp_path / "neutral" / "m.parquet"
    write_file(
        tracks_file, "tracks", [{"track_id": n, "title": str(n)} for n in range(50)]
    )
    content = tracks_file.read_bytes()
    # Simulate corruption: either zero the data pages but keep a valid footer, or add a non-Parquet file.
    if damage == "data pages":
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        tracks_file.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
    else:
        tracks_file.with_name(
            "a.parquet" if damage == "first file" else "z.parquet"
        ).write_text("not Parquet")
    settings = Settings(
        output=str(tmp_path / "out"), table_paths={"tracks": str(tracks_file.parent)}
    )
    for job in (quality.validate_tables, pipeline.full_run):
        with pytest.raises(TableError, match="Table 'tracks' cannot be read"):
            job(spark, data, settings)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "later",
    [
        pa.array(["2025-08-01", None]),
        pa.array([1_754_006_400, None], pa.int32()),
        pa.array([1_754_006_400_000, None]),
        pa.array([1_754_006_400.0, None]),
        pa.array([Decimal(1_754_006_400), None]),
        pa.array([datetime(2025, 8, 1), None], pa.timestamp("us")),
        pa.array([datetime(2025, 8, 1), None], pa.timestamp("ms", "UTC")),
        pa.array([datetime(2025, 8, 1).date(), None]),
    ],
    ids=lambda values: str(values.type),
)
def test_each_file_uses_first_candidate_time_column_without_null_fallback(
    spark, tmp_path, later
):
    pq.write_table(
        pa.table({"id": [1, 2], "Start_Time": [None, "2025-07-01"], "ts": later}),
        tmp_path / "a.parquet",
    )
    pq.write_table(
        pa.table({"id": pa.array([3, 4], pa.int32()), "TS": later}),
        tmp_path / "b.parquet",
    )
    assert rows(
        normalize_sessions(read_table_with_time_column(spark, str(tmp_path))).select(
            "id", "time_column", START
        )
    ) == [
        (1, "start_time", None),
        (2, "start_time", datetime(2025, 7, 1)),
        (3, "ts", datetime(2025, 8, 1)),
        (4, "ts", None),
    ]


def test_null_type_candidate_column_does_not_affect_parsing(spark, tmp_path):
    pq.write_table(
        pa.table({"start_time": ["2025-07-01"], "ts": pa.nulls(1)}),
        tmp_path / "a.parquet",
    )
    pq.write_table(pa.table({"timestamp": ["2025-08-01"]}), tmp_path / "b.parquet")
    start_times = normalize_sessions(
        read_table_with_time_column(spark, str(tmp_path))
    ).select(START)
    assert rows(start_times) == [(datetime(2025, 7, 1),), (datetime(2025, 8, 1),)]


def test_missing_time_column_or_type_conflict_raises(spark, tmp_path):
    data = write_tables(tmp_path, sessions=[session(1, 1, "2025-08-01")])
    pq.write_table(
        pa.table({"customer_id": [2], "when": ["2025-08-01"]}),
        tmp_path / "sessions" / "odd [1].parquet",
    )
    with pytest.raises(
        TableError, match=r"odd \[1\].parquet, but found \['customer_id', 'when'\]"
    ):
        kpis.adoption_rate(spark, data)
    pq.write_table(
        pa.table({"customer_id": ["two"]}), tmp_path / "sessions" / "odd [1].parquet"
    )
    with pytest.raises(
        TableError, match="'sessions' cannot be read: Column 'customer_id'"
    ):
        kpis.adoption_rate(spark, data)


def test_timestamp_reports_resolve_time_column_per_file(spark, tmp_path):
    data = write_tables(tmp_path, sessions=[session(1, 1, "2025-08-01")])
    pq.write_table(pa.table({"ts": [86_400]}), tmp_path / "sessions" / "other.parquet")
    preview = rows(quality.timestamp_preview(spark, data))
    assert preview == [
        (1, "2025-08-01", datetime(2025, 8, 1)),
        (2, "86400", datetime(1970, 1, 2)),
    ]
    profile = quality.time_format_profile(spark, data).select(
        "time_column", "time_format", "n_rows"
    )
    assert rows(profile) == [("start_timestamp", "text", 1), ("ts", "s", 1)]


def test_jobs_preserve_partition_columns_and_prune_partitions(spark, tmp_path):
    write_file(tmp_path / "sessions.parquet", "sessions", [session(1, 1, "2025-08-01")])
    for customer, status in enumerate(["active", "cancelled"]):
        subscription = make_subscription(
            customer, "Premium", 9, None, "2025-01-01", None
        )
        write_file(
            tmp_path / f"subscriptions/status={status}/a.parquet",
            "subscriptions",
            [subscription],
            ("status",),
        )
    assert rows(kpis.paid_share(spark, str(tmp_path))) == [(1, 1, 100.0)]
    active_subscriptions = RawTables(spark, str(tmp_path))["subscriptions"].filter(
        "status = 'active'"
    )
    assert re.search(
        r"PartitionFilters: .*status#\d+ = active", physical_plan(active_subscriptions)
    )


def test_read_table_discovers_partition_columns_but_read_tree_does_not(spark, tmp_path):
    root = str(tmp_path / "table")
    spark.range(4).withColumn("part", F.col("id") % 2).write.partitionBy(
        "part"
    ).parquet(root)
    assert rows(read_table(spark, root)) == [(0, 0), (1, 1), (2, 0), (3, 1)]
    assert rows(read_tree(spark, root)) == [(0,), (1,), (2,), (3,)]


def test_inventory_matches_archived_files(spark, awkward, tmp_path):
    sessions = RawTables(spark, awkward)["sessions"]
    archive.write_dated_tree(sessions, str(tmp_path))
    inventory = archive.folder_inventory(
        archive.file_inventory(read_tree(spark, str(tmp_path)))
    )
    for folder, n_files, total_bytes, _ in rows(inventory):
        sizes = [file.stat().st_size for file in (tmp_path / folder).glob("*.parquet")]
        assert (n_files, total_bytes) == (len(sizes), sum(sizes))
    with pytest.raises(FileExistsError):
        archive.write_dated_tree(sessions, str(tmp_path))


@pytest.fixture
def open_writers(spark, monkeypatch):
    """Record the per-task concurrent writer limit of each Parquet write. At 0, tasks sort by partition columns."""
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def spy_write(*args, **options):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(*args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return writer_limits


def test_file_inventory_writes_archive_without_sorting(spark, sample, open_writers):
    n_months = ingestion.file_inventory(spark, sample).count()
    assert min(open_writers) > n_months
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_archive_preserves_rows_when_months_exceed_writer_limit(
    spark, tmp_path, open_writers
):
    months = [
        parse_utc(f"{2010 + n // 12}-{n % 12 + 1:02d}-01")
        for n in range(archive.OPEN_MONTHS + 6)
    ]
    sessions = [
        {"session_id": n % 100, "arrived_at": month}
        for n, month in enumerate(months * 3)
    ]
    write_file(tmp_path / "sessions.parquet", "sessions", sessions * 2)
    assert_results_equal(
        ingestion.read_tree(spark, str(tmp_path)),
        RawTables(spark, str(tmp_path))["sessions"],
    )
    assert open_writers == [archive.OPEN_MONTHS]


@pytest.mark.parametrize("months", [archive.OPEN_MONTHS, 2 * archive.OPEN_MONTHS])
def test_archive_write_avoids_sort_fallback_and_splits_skewed_month(
    spark, tmp_path, configure, months
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    month_offset = f"cast(if(id % 2 = 0, 0, id div 2 % {months}) as int)"
    history = spark.range(0, 40_000, 1, 4).selectExpr(
        "id",
        f"timestampadd(MONTH, {month_offset}, timestamp'2010-01-15') AS arrived_at",
    )
    archive.write_dated_tree(history, str(tmp_path))
    months_per_task = Counter(
        file.name.split("-")[1] for file in tmp_path.glob("*/*/*.parquet")
    )
    assert max(months_per_task.values()) < archive.OPEN_MONTHS
    assert len(list(tmp_path.glob("2010/01/*.parquet"))) > 1
    folder = F.regexp_extract("_metadata.file_path", r"(\d{4}/\d\d)/[^/]+$", 1)
    assert rows(read_tree(spark, str(tmp_path)).select("*", folder)) == rows(
        history.select("*", F.date_format("arrived_at", "yyyy/MM"))
    )


def test_inventory_counts_rows_per_month(spark, data):
    row_counts = ingestion.file_inventory(spark, data).select("folder", "n_rows")
    assert_results_equal(row_counts, run_duckdb_query(data, "FROM {{rows_per_folder}}"))


def test_source_files_lists_every_file_with_size_and_row_count(spark, awkward):
    expected = [
        (name, file.name, file.stat().st_size, pq.read_metadata(file).num_rows)
        for name in ENTITY_TABLES
        for file in Path(awkward, name).rglob("*.parquet")
    ]
    assert rows(quality.source_files(spark, awkward).drop("file_path")) == sorted(
        expected
    )


def test_failed_write_is_not_committed_and_can_be_retried(spark, failing, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.write(spark.range(1))
    with pytest.raises(SPARK_ERRORS):
        folder.write(failing, 2)
    assert rows(folder.read()) == [(0,)]
    folder.write(spark.range(5, 6), 2)
    assert (rows(folder.read()), rows(folder.read_many())) == ([(5,)], [(0,), (5,)])


def test_versioned_writes_are_idempotent_and_ordered(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read()
    folder.write(spark.range(1), 3)
    folder.write(spark.range(9), 3)
    assert rows(folder.read()) == [(0,)]
    with pytest.raises(ValueError, match="2 after 3"):
        folder.write(spark.range(1), 2)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_publish_replaces_table_without_affecting_existing_readers(
    spark, tmp_path, file_format
):
    def publish(df):
        return publish_table(
            df, "swapped", str(tmp_path / "it's here"), "reports", file_format
        )

    first_version = publish(spark.range(3))
    publish(spark.range(7, 8))
    assert rows(spark.table("reports.swapped")) == [(7,)]
    publish(spark.range(1).select(F.lit("new").alias("other")))
    assert rows(spark.table("reports.swapped")) == [("new",)]
    assert rows(first_version) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("publish", [publish_tables, replace_tables])
@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_path_contains_only_last_successful_write(
    spark, configure, failing, tmp_path, publish, file_format
):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    for ids in (spark.range(3), spark.range(7, 8)):
        published = publish({"fixed": ids}, str(tmp_path), file_format=file_format)
        assert rows(published["fixed"]) == rows(ids)
    for df, attempted_format in [
        (failing, file_format),
        (spark.range(9), "no_such_format"),
    ]:
        with pytest.raises(SPARK_ERRORS):
            publish({"fixed": df}, str(tmp_path), file_format=attempted_format)
    assert rows(
        spark.newSession().read.load(
            str(tmp_path / "fixed"), file_format, recursiveFileLookup=True
        )
    ) == [(7,)]


def test_no_table_is_replaced_if_any_write_fails(spark, failing, tmp_path):
    publish_tables(
        {"first_of_two": spark.range(1), "second_of_two": spark.range(1)}, str(tmp_path)
    )
    with pytest.raises(SPARK_ERRORS):
        publish_tables(
            {"first_of_two": spark.range(9), "second_of_two": failing}, str(tmp_path)
        )
    assert (
        rows(spark.table("first_of_two"))
        == rows(spark.table("second_of_two"))
        == [(0,)]
    )


def test_publish_backs_up_managed_table_with_same_name(spark, tmp_path):
    spark.range(2).write.saveAsTable("taken")
    assert rows(publish_table(spark.range(5, 6), "taken", str(tmp_path))) == [(5,)]
    (backup_table,) = spark.catalog.listTables(pattern="taken_replaced_*")
    assert rows(spark.table(backup_table.name)) == [(0,), (1,)]


def test_clean_sessions_row_counts_reconcile_after_rerun(spark, awkward, tmp_path):
    for _ in range(2):
        cleaned = ingestion.clean_sessions(
            spark, awkward, Settings(output=str(tmp_path))
        )
    counts_by_reason = dict(
        rows(spark.table("sessions_quarantine").groupBy("reason").count())
    )
    assert set(counts_by_reason) == {"no session id", "no start time"}
    n_valid = cleaned.agg(F.sum("n_copies")).first()[0]
    assert (
        n_valid + sum(counts_by_reason.values())
        == RawTables(spark, awkward)["sessions"].count()
    )
    assert any(
        "/start_year=2025/start_month=7/" in file for file in cleaned.inputFiles()
    )


def test_playback_action_counts_reconcile_after_rerun(spark, awkward, tmp_path):
    for _ in range(2):
        playback = ingestion.session_playback(
            spark, awkward, Settings(output=str(tmp_path))
        )
    n_quarantined = spark.read.parquet(str(tmp_path / "playback_quarantine")).count()
    n_actions = run_duckdb_query(
        awkward, "SELECT DISTINCT * FROM {{merge_event_exports}}"
    ).num_rows
    assert (
        playback.agg(F.sum("n_actions")).first()[0] + n_quarantined
        == n_actions
        > n_quarantined
    )


def test_merge_event_exports_logs_schema_differences(spark, empty, caplog):
    ingestion.merge_event_exports(spark, empty)
    assert (
        "played_ms is int in the current export and string in the archive"
        in caplog.text
    )
    assert "started_at is absent in the current export" in caplog.text
    assert "event_id" not in caplog.text


def test_scratch_path_uses_configured_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert scratch.new_scratch_path(mock_spark).startswith("hdfs:///shared/earshot-")


def test_checkpoint_dir_falls_back_to_local_path_only_in_local_mode():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "local[2]"
    assert Path(scratch.get_checkpoint_dir(mock_spark)).is_dir()
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
