"""Tests for jobs on small synthetic datasets with hand-computed expected results."""

from datetime import date

from earshot import Settings
from earshot.plans import audience, billing, traffic
from tests.compare import rows
from tests.made_up import session, make_subscription, write_tables


def test_concurrency_counts_resumed_and_null_id_sessions_while_active(spark, tmp_path):
    sessions = [
        session(1, 1, "2025-08-01 10:00:00", seconds=60),
        session(1, 1, "1754042400", seconds=60),
        session(1, 1, "2025-08-01 15:00:00", seconds=7_200),
        session(None, 2, "2025-08-01 16:30:00", seconds=60),
        session(None, 2, "2025-08-01 20:00:00", seconds=60),
        session(3, 3, "2025-06-30 23:30:00", seconds=3_600),
    ]
    hourly_peaks = rows(
        traffic.concurrent_sessions(spark, write_tables(tmp_path, sessions=sessions))
    )
    assert [(f"{start:%m-%d %H}", peak) for start, peak, _ in hourly_peaks if peak] == [
        ("07-01 00", 1),
        ("08-01 10", 1),
        ("08-01 15", 1),
        ("08-01 16", 2),
        ("08-01 20", 1),
    ]


def test_plan_changes_reports_churn_and_reactivation_as_transitions_to_and_from_none(
    spark, tmp_path
):
    periods = [
        (1, "Premium", "2025-01-01", "2025-01-31"),
        (1, "Premium", "2025-07-01", None),
        (2, "Premium", "2025-01-01", "2025-01-31"),
        (2, "Free", "2025-08-01", "9999-12-31"),
        (3, "Free", "2025-03-01", "2025-03-31"),
        (3, "Family", "2025-04-01", "2025-04-30"),
        (3, "Family", "2025-05-01", None),
    ]
    subscriptions = [
        make_subscription(customer, plan, 9, "active", start, end)
        for customer, plan, start, end in periods
    ]
    assert rows(
        billing.plan_changes(spark, write_tables(tmp_path, subscriptions=subscriptions))
    ) == [
        (date(2025, 1, 1), "none", "premium", 2),
        (date(2025, 2, 1), "premium", "none", 2),
        (date(2025, 3, 1), "none", "free", 1),
        (date(2025, 4, 1), "free", "family", 1),
        (date(2025, 7, 1), "none", "premium", 1),
        (date(2025, 8, 1), "none", "free", 1),
    ]


def test_device_usage_counts_null_customer_ids_as_one_user(spark, tmp_path):
    records = [(1, None, "car"), (2, None, " Car"), (3, 1, "tv")]
    sessions = [
        session(session_id, customer, "2025-08-01") | {"device_type": device}
        for session_id, customer, device in records
    ]
    usage = audience.device_usage(
        spark, write_tables(tmp_path, sessions=sessions), Settings(min_sessions=2)
    )
    assert rows(usage) == [("car", 2, 1, 1, 100.0), ("tv", 1, 1, 0, 0.0)]
