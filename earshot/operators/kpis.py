"""The three headline KPIs: adoption, engagement and paid share.

Each is one population (the numerator) as a percentage of another (the denominator):

========== ================== =================
adoption   ``active_users``   ``all_customers``
engagement ``engaged_users``  ``active_users``
paid share ``paid_customers`` ``active_users``
========== ================== =================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import percentage, total
from earshot.operators import activity
from earshot.operators.activity import SESSION_COUNT_COLUMN
from earshot.operators.frames import explode_structs, named_struct, combine_single_rows
from earshot.operators.ordering import with_running_totals
from earshot.operators.subscriptions import get_paid_customers, with_paid_flag
from earshot.settings import MIN_ENGAGED_SESSIONS, DateRange

ShareColumns = tuple[str, str, str]

# Columns of the three KPI tables: numerator, denominator and percentage. Dashboards depend on these names.
ADOPTION_COLUMNS = (
    "customers_with_sessions",
    "all_customers",
    "session_adoption_rate_pct",
)
ENGAGEMENT_COLUMNS = ("engaged_users", "active_users", "engaged_users_pct")
PAID_SHARE_COLUMNS = ("paid_active_customers", "active_customers", "paid_share_pct")


def compute_population_share(
    numerator_df: DataFrame, denominator_df: DataFrame, names: ShareColumns
) -> DataFrame:
    """Return one row with the sizes of two populations and the first as a percentage of the second."""
    return _select_share(
        combine_single_rows(
            _count_rows(numerator_df, "part"), _count_rows(denominator_df, "whole")
        ),
        "part",
        "whole",
        names,
    )


def adoption_rate(
    sessions: DataFrame, customers: DataFrame, period: DateRange
) -> DataFrame:
    """Compute active customers as a percentage of registered ones. Unregistered listeners count as active."""
    active = activity.active_customers(sessions, period)
    return compute_population_share(
        active, activity.customer_base(customers), ADOPTION_COLUMNS
    )


def engagement_rate(
    sessions: DataFrame, period: DateRange, min_sessions: int = MIN_ENGAGED_SESSIONS
) -> DataFrame:
    """Compute engaged users as a percentage of active users."""
    counts = activity.sessions_per_user(sessions, period).agg(
        *user_count_aggregates(min_sessions)
    )
    return _select_share(counts, "engaged_users", "active_users", ENGAGEMENT_COLUMNS)


def paid_share(
    sessions: DataFrame, subscriptions: DataFrame, period: DateRange
) -> DataFrame:
    """Compute paid customers as a percentage of active customers.

    Paid customers without sessions are included, so the result can exceed 100.
    """
    active = activity.active_customers(sessions, period)
    return compute_population_share(
        get_paid_customers(subscriptions, period), active, PAID_SHARE_COLUMNS
    )


def paid_share_among_active(
    sessions: DataFrame, subscriptions: DataFrame, period: DateRange
) -> DataFrame:
    """Compute the percentage of active customers who are also paid customers."""
    active = with_paid_flag(
        activity.active_customers(sessions, period), subscriptions, period
    )
    counts = active.agg(F.count_if("paid").alias("part"), F.count("*").alias("whole"))
    return _select_share(counts, "part", "whole", PAID_SHARE_COLUMNS)


def user_count_aggregates(min_sessions: int) -> list[Column]:
    """Return the ``active_users`` and ``engaged_users`` aggregates over per-user session counts."""
    return [
        F.count("*").alias("active_users"),
        F.count_if(activity.is_engaged(min_sessions)).alias("engaged_users"),
    ]


def count_registered_customers(customers: DataFrame) -> DataFrame:
    """Return one row with the registered customer count as ``all_customers``."""
    return _count_rows(activity.customer_base(customers), "all_customers")


def count_accounts(
    customers: DataFrame, subscriptions: DataFrame, period: DateRange
) -> DataFrame:
    """Return one row with ``all_customers`` and ``paid_customers``, the counts that need no session data."""
    paid_count = _count_rows(
        get_paid_customers(subscriptions, period), "paid_customers"
    )
    return combine_single_rows(count_registered_customers(customers), paid_count)


def count_populations(
    user_session_counts: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    period: DateRange,
    min_sessions: int = MIN_ENGAGED_SESSIONS,
) -> DataFrame:
    """Return one row with the four population counts that the KPIs are derived from."""
    user_counts = user_session_counts.agg(*user_count_aggregates(min_sessions))
    return combine_single_rows(
        user_counts, count_accounts(customers, subscriptions, period)
    )


def compute_window_kpis(
    sessions: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    period: DateRange,
    min_sessions: int = MIN_ENGAGED_SESSIONS,
) -> DataFrame:
    """Summarize ``period`` in one row: date bounds, session rows, active, engaged and paid counts, and KPIs."""
    user_counts = (
        activity.sessions_in_window(sessions, period)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("session_id").alias(SESSION_COUNT_COLUMN),
        )
        .agg(total("rows").alias("session_rows"), *user_count_aggregates(min_sessions))
    )
    return combine_single_rows(
        user_counts, count_accounts(customers, subscriptions, period)
    ).select(
        F.lit(period.first).alias("first_day"),
        F.lit(period.last).alias("last_day"),
        *user_counts.columns,
        "paid_customers",
        *kpi_percentages(),
    )


def kpi_percentages(paid: str = "paid_customers") -> list[Column]:
    """Return the three KPI percentage expressions for a table with the four population count columns."""
    return [
        percentage("active_users", "all_customers").alias(ADOPTION_COLUMNS[2]),
        percentage("engaged_users", "active_users").alias(ENGAGEMENT_COLUMNS[2]),
        percentage(paid, "active_users").alias(PAID_SHARE_COLUMNS[2]),
    ]


def kpi_summary(
    counts: DataFrame, min_sessions: int = MIN_ENGAGED_SESSIONS
) -> DataFrame:
    """Return the KPIs for a :func:`count_populations` result as ``metric, value`` rows with dashboard labels."""
    return counts.select(*kpi_percentages()).select(
        explode_structs(
            named_struct(
                metric="Session Adoption Rate (%)", value=F.col(ADOPTION_COLUMNS[2])
            ),
            named_struct(
                metric=f"Engaged Users ≥{min_sessions} Sessions (%)",
                value=F.col(ENGAGEMENT_COLUMNS[2]),
            ),
            named_struct(metric="Paid Share (%)", value=F.col(PAID_SHARE_COLUMNS[2])),
        )
    )


def build_kpi_tables(
    counts: DataFrame, min_sessions: int = MIN_ENGAGED_SESSIONS
) -> dict[str, DataFrame]:
    """Build the dashboard's four KPI tables, keyed by name, from a :func:`count_populations` result."""
    return {
        "kpi1": _select_share(
            counts, "active_users", "all_customers", ADOPTION_COLUMNS
        ),
        "kpi2": _select_share(
            counts, "engaged_users", "active_users", ENGAGEMENT_COLUMNS
        ),
        "kpi3": _select_share(
            counts, "paid_customers", "active_users", PAID_SHARE_COLUMNS
        ),
        "kpi_summary": kpi_summary(counts, min_sessions),
    }


def engagement_cutoff_curve(
    sessions: DataFrame, subscriptions: DataFrame, period: DateRange
) -> DataFrame:
    """Compute engagement and the paid share of engaged users, using each observed session count as the cutoff."""
    histogram = (
        with_paid_flag(
            activity.sessions_per_user(sessions, period), subscriptions, period
        )
        .groupBy(F.col(SESSION_COUNT_COLUMN).alias("min_sessions"))
        .agg(F.count("*").alias("users"), F.count_if("paid").alias("payers"))
    )
    return with_running_totals(
        histogram, [F.desc("min_sessions")], ["users", "payers"]
    ).select(
        "min_sessions",
        F.col("users").alias("users_at_cutoff"),
        F.col("running_users").alias("engaged_users"),
        F.col("running_payers").alias("paid_engaged_users"),
        percentage("running_users", "total_users").alias("engaged_users_pct"),
        percentage("running_payers", "running_users").alias("paid_share_pct"),
    )


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias(name))


def _select_share(
    counts: DataFrame, numerator: str, denominator: str, names: ShareColumns
) -> DataFrame:
    return counts.select(
        numerator, denominator, percentage(numerator, denominator)
    ).toDF(*names)
