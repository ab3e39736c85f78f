"""Tests for the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators import activity, ordering, timestamps
from earshot.operators import traffic as windows
from earshot.plans import audience, ingestion, pipeline, quality, traffic
from earshot.plans.index import JOBS
from earshot.settings import DEFAULTS
from tests.compare import physical_plan


def scanned_columns(df: DataFrame) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def shuffle_keys(df: DataFrame) -> list[list[str]]:
    partitionings = re.findall(r"hashpartitioning\((.*?), \d+\)", physical_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in partitionings]


def test_normalization_does_not_shuffle(spark, sample):
    assert "Exchange" not in physical_plan(ingestion.normalize_sessions(spark, sample))


def test_timestamp_strings_are_parsed_once_across_filters(spark, sample):
    plan = physical_plan(audience.sessions_per_user(spark, sample))
    assert (plan.count("RLIKE"), plan.count("try_cast")) == (1, 2)


def test_date_filter_is_pushed_down_for_string_timestamps(spark, sample):
    plan = physical_plan(audience.sessions_per_user(spark, sample))
    assert re.search(
        r"PushedFilters: .*start_timestamp,2025-06-30.*start_timestamp,1751328000", plan
    )


def test_date_filter_is_pushed_down_for_native_timestamps(spark, tmp_path):
    spark.range(1).select(F.timestamp_seconds("id").alias("started_at")).write.parquet(
        f"{tmp_path}/native"
    )
    sessions = timestamps.normalize_sessions(spark.read.parquet(f"{tmp_path}/native"))
    plan = physical_plan(activity.sessions_in_window(sessions, DEFAULTS.period))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(started_at,2025-07-01.*LessThan\(started_at,",
        plan,
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("active_customers", {"customer_id"}),
        ("bucket_transitions", {"customer_id", "session_id"}),
        ("customer_profile", {"customer_id", "session_id"}),
        ("kpi_trend", {"customer_id", "session_id"}),
        ("kpis_by_month", {"customer_id", "session_id"}),
        ("kpis_by_segment", {"customer_id", "session_id"}),
        ("retention_cohorts", {"customer_id"}),
        ("rolling_engagement_rate", {"customer_id", "session_id"}),
        ("seasonal_traffic_anomalies", set()),
        ("sessions_by_plan", {"customer_id"}),
        ("traffic_forecast", set()),
    ],
)
def test_sessions_are_scanned_once_with_column_pruning(spark, sample, job, columns):
    scans = [
        scan
        for scan in scanned_columns(JOBS[job](spark, sample))
        if "start_timestamp" in scan
    ]
    assert scans == [columns | {"start_timestamp"}]


@pytest.mark.parametrize(
    "job",
    ["sessions_per_user", "customer_profile", "kpi_trend", "rolling_engagement_rate"],
)
def test_first_shuffle_is_keyed_by_customer_and_session(spark, sample, job):
    assert set(shuffle_keys(JOBS[job](spark, sample))[0]) == {
        "customer_id",
        "session_id",
    }


def test_approx_heavy_users_does_not_shuffle_by_customer(spark, sample):
    assert not any(
        "customer_id" in keys
        for keys in shuffle_keys(quality.approx_heavy_users(spark, sample))
    )


@pytest.mark.parametrize("job", ["top_users", "timestamp_preview", "latest_windows"])
def test_top_n_jobs_apply_limit_per_partition(spark, sample, job):
    assert "TakeOrderedAndProject" in physical_plan(JOBS[job](spark, sample))


def capture_write_plans(monkeypatch, *targets) -> list[str]:
    """Patch each ``(module, function name)`` target to record the physical plan of every DataFrame it writes."""
    plans = []
    for module, name in targets:
        write = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, write=write: plans.append(physical_plan(df)) or write(df),
        )
    return plans


def test_row_numbering_shuffles_rows_only_by_range(spark):
    plan_tree = physical_plan(
        ordering.with_row_number(spark.range(100), ["id"])
    ).partition("\n\n")[0]
    assert "Exchange" not in plan_tree.partition("BroadcastExchange")[0]


def test_concurrent_sessions_filters_by_date_range_before_shuffle(
    spark, sample, monkeypatch
):
    plans = capture_write_plans(monkeypatch, (ordering, "materialize"))
    traffic.concurrent_sessions(spark, sample)
    before_first_shuffle = re.split(r"\(\d+\) Exchange", plans[0])[0]
    assert re.search(r"Condition : .*< 1756684800.*> 1751328000", before_first_shuffle)


def test_publish_tables_parses_sessions_once(spark, sample, monkeypatch):
    plans = capture_write_plans(
        monkeypatch,
        (pipeline, "staged"),
        (pipeline, "materialize"),
        (windows, "materialize"),
    )
    pipeline.publish_tables(spark, sample)
    assert sum("start_timestamp:string" in plan for plan in plans) == 1


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    top_rows = ordering.top_n_per_key(
        spark.range(100).withColumn("key", F.col("id") % 2), "key", ["id"], 80
    )
    assert re.search(r"row_number\(\), 80, Partial", physical_plan(top_rows))
