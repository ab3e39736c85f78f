"""Full-history jobs aggregate sessions in tasks of bounded size. All test data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from earshot import Settings
from earshot.functions.times import utc_date
from earshot.operators import ordering, tallies, trends
from earshot.operators.timestamps import START
from earshot.plans import audience, kpis, pipeline, traffic
from earshot.plans.crosscheck import load_job_sql
from earshot.plans.run import Run
from tests.compare import assert_results_equal, run_duckdb_query, physical_plan, rows
from tests.made_up import write_tables
from tests.test_query_plans import capture_write_plans

NUM_TASKS = 150


@pytest.fixture
def history(tmp_path, monkeypatch):
    """Write tables with just enough sessions to fill ``NUM_TASKS`` tasks: eight per customer, all on one day."""
    monkeypatch.setattr(tallies, "ROWS_PER_TASK", 8)
    sessions = [
        {"session_id": n, "customer_id": n // 8, "start_timestamp": "2025-08-04"}
        for n in range(8 * NUM_TASKS)
    ]
    return write_tables(tmp_path, sessions=sessions)


def assert_grouped_in_bounded_tasks(plan: str) -> None:
    """Assert that the scan stage has no aggregate or sort and that AQE cannot coalesce the first two shuffles."""
    scan_stage, first_shuffle, second_shuffle, *_ = re.split(r"\(\d+\) Exchange", plan)
    assert not re.search(r"\(\d+\) (\w*Aggregate|Sort)", scan_stage)
    assert all(
        f", {NUM_TASKS}), REPARTITION_BY_NUM" in shuffle
        for shuffle in (first_shuffle, second_shuffle)
    )


@pytest.mark.parametrize(
    ("session_id", "with_id", "distinct"),
    [
        ("id", 4_000, 4_000),
        ("'s' || least(id, 999)", 4_000, 1_000),
        ("if(id < 10, id, null)", 10, 10),
    ],
)
def test_salting_spreads_skewed_keys_across_partitions(
    spark, monkeypatch, session_id, with_id, distinct
):
    monkeypatch.setattr(tallies, "ROWS_PER_TASK", 250)
    sessions = spark.range(4_000).select(
        F.expr(session_id).alias("session_id"),
        F.lit(7).alias("customer_id"),
        F.timestamp_seconds("id").alias(START),
    )
    day = utc_date(F.col(START)).alias("day")
    salted_df = tallies.salt_sessions(sessions, day, tallies.profile_skew(sessions))
    assert (
        max(
            count
            for _, count in rows(salted_df.groupBy(F.spark_partition_id()).count())
        )
        < 1_000
    )
    assert rows(tallies.count_sessions(sessions, day).drop("day")) == [
        (7, 4_000, with_id, distinct)
    ]


def test_spike_drivers_uses_bounded_tasks(spark, history, monkeypatch):
    plans = capture_write_plans(monkeypatch, (ordering, "materialize"))
    traffic.spike_drivers(spark, history)
    assert_grouped_in_bounded_tasks(plans[0])


def test_daily_fact_aggregation_uses_bounded_tasks(spark, history, monkeypatch):
    plans = capture_write_plans(monkeypatch, (pipeline, "staged"))
    fact = pipeline.dashboard_star_schema(
        spark, history, Settings(database="bounded_star")
    )
    assert_grouped_in_bounded_tasks(plans[-1])
    assert rows(fact.select("customer_id", "sessions")) == [
        (customer, 8) for customer in range(NUM_TASKS)
    ]


@pytest.mark.parametrize("job", [audience.bucket_transitions, kpis.kpis_by_month])
def test_weekly_and_monthly_aggregations_use_bounded_tasks(spark, history, job):
    assert_grouped_in_bounded_tasks(physical_plan(job(spark, history)))


def test_rolling_engagement_rate_uses_bounded_tasks(spark, history):
    rates = kpis.rolling_engagement_rate(spark, history, Settings(min_sessions=8))
    assert_grouped_in_bounded_tasks(physical_plan(rates))
    assert rows(rates.drop("day")) == [(NUM_TASKS, NUM_TASKS, 100.0)]


def test_rolling_engagement_rate_matches_duckdb_with_hot_keys(spark, awkward):
    sessions = Run(spark, awkward, Settings()).sessions
    hot_keys = (
        sessions.groupBy(F.xxhash64("customer_id", "session_id"))
        .count()
        .orderBy(F.desc("count"))
        .head(50)
    )
    rates = trends.rolling_engagement_rate(
        sessions, sizing=tallies.SkewProfile(3, [key for key, _ in hot_keys])
    )
    assert_results_equal(
        rates, run_duckdb_query(awkward, load_job_sql("rolling_engagement_rate"))
    )
