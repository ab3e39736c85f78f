"""Test the KPIs on a small dataset with hand-calculated expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from earshot import DateRange, Settings
from earshot.functions.numbers import percentage
from earshot.plans import audience, billing, kpis
from tests.compare import assert_results_equal, run_duckdb_query, rows
from tests.made_up import session, make_subscription, write_tables

MIN_THREE_SESSIONS_SETTINGS = Settings(min_sessions=3)


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        customers=[{"customer_id": n} for n in (1, 2, 3, 4, 5, 6, 6)],
        sessions=[
            session(1, 1, "2025-07-01 00:00:00"),
            session(2, 1, "2025-07-15 12:00:00"),
            session(3, 1, "2025-08-31 23:59:59"),
            session(4, 2, "2025-08-01 10:00:00"),
            session(4, 2, "2025-08-01 10:00:00"),
            session(5, 2, "2025-08-02 10:00:00"),
            session(6, 3, "2025-07-20 08:00:00"),
            session(7, 4, "2025-06-30 23:59:59"),
            session(8, 5, "2025-09-01 00:00:00"),
            session(9, 6, None),
        ],
        subscriptions=[
            make_subscription(1, "Premium", 9.99, "Active", "2025-06-01", None),
            make_subscription(1, "Family", 14.99, "active", "2025-08-01", None),
            make_subscription(2, "FREE trial", 5, "active", "2025-07-01", None),
            make_subscription(2, None, None, "active", "2025-07-01", None),
            make_subscription(2, "Premium", 9.99, "active", "2025-07-01", "some day"),
            make_subscription(3, None, 4.99, None, "2025-05-01", "2025-07-01"),
            make_subscription(4, "Premium", 0, "TRIALING", "2025-08-31", None),
            make_subscription(
                5, "Premium", 9.99, "active", "2025-08-31 09:00:00", None
            ),
            make_subscription(
                5, "Premium", 9.99, "cancelled", "2025-07-01", "2025-07-31"
            ),
            make_subscription(5, "Premium", 9.99, "active", "2025-05-01", "2025-06-30"),
            make_subscription(6, "", 0, "active", "2025-07-10", None),
        ],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (kpis.adoption_rate, [(3, 6, 50.0)]),
        (kpis.engagement_rate, [(1, 3, 33.33)]),
        (kpis.paid_share, [(4, 3, 133.33)]),
        (kpis.paid_share_among_active, [(2, 3, 66.67)]),
        (billing.paid_customers, [(1,), (3,), (4,), (6,)]),
        (
            audience.session_buckets,
            [("1 session", 1), ("2 sessions", 1), ("3+ sessions", 1)],
        ),
        (audience.top_users, [(1, 1, 3), (2, 2, 2), (3, 3, 1)]),
        (audience.time_to_engagement, [(61, 1, 1, 33.33)]),
    ],
)
def test_job_matches_hand_calculated_values(spark, worked, job, expected):
    assert rows(job(spark, worked, MIN_THREE_SESSIONS_SETTINGS)) == expected


def test_kpi_summary_is_published_with_session_threshold_in_label(spark, worked):
    kpis.kpi_summary(spark, worked, MIN_THREE_SESSIONS_SETTINGS)
    assert dict(rows(spark.table("kpi_summary"))) == {
        "Session Adoption Rate (%)": 50.0,
        "Engaged Users ≥3 Sessions (%)": 33.33,
        "Paid Share (%)": 133.33,
    }


def test_trends_match_summary_kpis_on_last_day(spark, worked):
    last_day = date(2025, 8, 31)
    assert rows(kpis.kpi_trend(spark, worked, MIN_THREE_SESSIONS_SETTINGS))[-1] == (
        last_day,
        3,
        1,
        4,
        50.0,
        33.33,
        133.33,
    )
    assert (last_day, 1, 3, 33.33) in rows(
        kpis.rolling_engagement_rate(spark, worked, MIN_THREE_SESSIONS_SETTINGS)
    )


def test_single_month_window_matches_monthly_backfill(spark, awkward):
    july_settings = Settings(DateRange.of("2025-07-01", "2025-07-31"), min_sessions=10)
    monthly_kpis = {
        month: values
        for month, *values in rows(kpis.kpis_by_month(spark, awkward, july_settings))
    }
    assert (
        list(rows(kpis.kpi_trend(spark, awkward, july_settings))[-1][1:])
        == monthly_kpis[july_settings.period.first]
    )


def test_active_days_are_correct_when_window_spans_multiple_bitmasks(spark, awkward):
    profiles = audience.customer_profile(
        spark, awkward, Settings(DateRange.of("2025-04-01", "2025-12-31"))
    )
    reference_sql = """
        SELECT customer_id, count(DISTINCT day) AS active_days FROM {{timed_sessions}}
        WHERE customer_id IS NOT NULL AND year(day) = 2025 GROUP BY customer_id
    """
    assert_results_equal(
        profiles.filter("active").select("customer_id", "active_days"),
        run_duckdb_query(awkward, reference_sql),
    )


def test_percentage_rounds_half_up(spark):
    result = spark.range(20_000).select("id", percentage("id", F.lit(20_000)))
    assert rows(result) == [(n, (n + 1) // 2 / 100) for n in range(20_000)]


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="before it starts"):
        DateRange.of("2025-07-02", "2025-07-01")
    with pytest.raises(ValueError, match="at least 1"):
        Settings(min_sessions=0)
    with pytest.raises(ValueError, match="needs that output"):
        Settings(checkpoint="checkpoints")
