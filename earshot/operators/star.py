"""The dashboard's star schema: a daily activity fact table with customer and date dimensions.

Each dimension has an unknown member, so every fact row matches exactly one row of each in an inner join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.text import normalize_label
from earshot.functions.times import utc_date
from earshot.operators.activity import filter_identified
from earshot.operators.frames import (
    select_constants,
    alias_columns,
    named_struct,
    stack,
)
from earshot.operators.subscriptions import get_paid_intervals
from earshot.operators.tallies import SkewProfile, count_sessions
from earshot.operators.timestamps import START
from earshot.operators.traffic import day_kind
from earshot.operators.validation import ForeignKey, audit_foreign_keys
from earshot.sources.raw import TableError

UNKNOWN = "unknown"
UNKNOWN_DATE_KEY = 0

FACT = "fact_daily_activity"
CUSTOMERS = "dim_customer"
CALENDAR = "dim_date"
_FOREIGN_KEYS = (
    ForeignKey(FACT, "customer_key", CUSTOMERS),
    ForeignKey(FACT, "date_key", CALENDAR),
)


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension.

    Each version is valid from ``valid_from`` to ``valid_to`` inclusive; a null bound is open-ended.
    Each day uses the latest version as of the end of that day. Ties are broken by country and then signup
    channel, both ascending. A version with a null ``updated_at`` is treated as the oldest.
    """
    precedence = named_struct(
        age=-F.unix_micros("updated_at"),
        country=normalize_label("country", UNKNOWN),
        signup_channel=normalize_label("signup_channel", UNKNOWN),
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    versions = (
        filter_identified(customers)
        .groupBy("customer_id", utc_date(F.col("updated_at")).alias("valid_from"))
        .agg(F.min(precedence).alias("last"))
        .select(
            F.format_string(
                "%s@%s", "customer_id", F.col("valid_from").cast("string")
            ).alias("customer_key"),
            "customer_id",
            "last.country",
            "last.signup_channel",
            "valid_from",
            (next_valid_from - 1).alias("valid_to"),
        )
    )
    unknown_member = alias_columns(
        {"customer_key": UNKNOWN, "country": UNKNOWN, "signup_channel": UNKNOWN}
    )
    return stack([versions, select_constants(customers.sparkSession, *unknown_member)])


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build the date dimension, adding ``date_key`` (a yyyyMMdd integer) and ``day_kind``."""
    day = F.col("calendar_date")
    key = F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)
    unknown_member = alias_columns({"date_key": UNKNOWN_DATE_KEY, "day_kind": UNKNOWN})
    return stack(
        [
            dates.select(key.alias("date_key"), "*", day_kind()),
            select_constants(dates.sparkSession, *unknown_member),
        ]
    )


def build_daily_activity_fact(
    sessions: DataFrame,
    subscriptions: DataFrame,
    dim_customer: DataFrame,
    dim_date: DataFrame,
    sizing: SkewProfile | None = None,
) -> DataFrame:
    """Build the fact table: distinct ``sessions``, ``paid`` and both dimension keys per customer and day.

    Sessions are first aggregated by customer and day. Neither customer versions nor paid intervals overlap,
    so each side of both range joins has at most one row per customer and day, and the joins cannot fan out.
    """
    day = F.col("day")
    versions = dim_customer.select(
        F.col("customer_id").alias("described"),
        "customer_key",
        "valid_from",
        "valid_to",
    )
    in_validity_range = day.between(
        F.coalesce("valid_from", day), F.coalesce("valid_to", day)
    )
    paid_intervals = get_paid_intervals(subscriptions).select(
        F.col("customer_id").alias("payer"), "first_day", "last_day"
    )
    in_paid_interval = day.between(F.col("first_day"), F.coalesce("last_day", day))
    return (
        count_sessions(
            sessions, utc_date(F.col(START)).alias("day"), sizing, by_customer=True
        )
        .join(
            versions,
            (F.col("customer_id") == F.col("described")) & in_validity_range,
            "left",
        )
        .join(
            paid_intervals,
            (F.col("customer_id") == F.col("payer")) & in_paid_interval,
            "left",
        )
        .join(
            dim_date.select(F.col("calendar_date").alias("day"), "date_key"),
            "day",
            "left",
        )
        .select(
            F.coalesce("date_key", F.lit(UNKNOWN_DATE_KEY)).alias("date_key"),
            F.coalesce("customer_key", F.lit(UNKNOWN)).alias("customer_key"),
            "day",
            "customer_id",
            "sessions",
            F.col("payer").isNotNull().alias("paid"),
        )
    )


def require_referential_integrity(tables: dict[str, DataFrame]) -> None:
    """Raise ``TableError`` unless every fact row matches exactly one row of each dimension."""
    for audit in audit_foreign_keys(tables, _FOREIGN_KEYS).collect():
        if violations := audit.n_null + audit.n_orphan_rows + audit.n_ambiguous_rows:
            raise TableError(
                f"{violations} rows of {audit.table_name} do not meet exactly one row of {audit.parent_table}"
            )


def denormalize(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the fact table to both dimensions to produce the dashboard's flat view."""
    return (
        tables[FACT]
        .join(tables[CUSTOMERS].drop("customer_id"), "customer_key")
        .join(tables[CALENDAR], "date_key")
        .select(
            "day",
            "customer_id",
            "sessions",
            "paid",
            "country",
            "signup_channel",
            "day_kind",
        )
    )
