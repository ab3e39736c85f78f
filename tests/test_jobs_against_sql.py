"""Test that every job with a SQL equivalent returns the same rows as that query on DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot import Settings
from earshot.plans import crosscheck
from earshot.plans.index import JOBS
from tests.compare import (
    to_arrow_table,
    assert_results_equal,
    run_duckdb_query,
    physical_plan,
)

# Jobs with one approximate column, mapped to (exact reference query, approximate column).
APPROXIMATE_CHECKS = {
    "approx_active_rollup": ("active_rollup", "active_customers"),
    "spike_alert": ("newest_alert", "customers"),
    "stream_sliding_traffic": ("sliding_windows", "customers"),
    "stream_traffic_restart": ("restarted_windows", "customers"),
    "stream_traffic_windows": ("closed_windows", "customers"),
    "traffic_timeline": ("numbered_windows", "customers"),
    "window_customers": ("traffic_windows", "customers"),
}
CHECKS = {
    name: (name, "") for name in crosscheck.list_jobs_with_sql()
} | APPROXIMATE_CHECKS

# Mimic large inputs: small ones would otherwise be broadcast and coalesced into one partition.
NON_UTC_CLUSTER_CONF = {
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit all selected jobs and yield their futures. Jobs are mostly idle on small tables, so they run concurrently."""

    def run_job(job, tables, data_dir):
        session = spark.newSession()
        for key, value in NON_UTC_CLUSTER_CONF.items() if tables == "awkward" else ():
            session.conf.set(key, value)
        result = JOBS[job](session, data_dir, Settings(database=f"{job}_{tables}"))
        return result, to_arrow_table(result)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, **case, data_dir=request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", CHECKS)
def test_job_matches_reference_sql(request, results, job, tables):
    query_name, approx_column = CHECKS[job]
    expected = run_duckdb_query(
        request.getfixturevalue(tables), "FROM {{" + query_name + "}}"
    )
    result, actual = results[job, tables].result()
    assert_results_equal(actual, expected, approx_column)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", physical_plan(result)
    )
