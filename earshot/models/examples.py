"""Labelled examples, split into training and test sets. Examples have ``label`` and ``split`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import indicator
from earshot.functions.times import SECONDS_PER_DAY, utc_midnight
from earshot.operators import activity
from earshot.operators.frames import alias_columns
from earshot.operators.subscriptions import filter_paid_subscriptions
from earshot.settings import MIN_ENGAGED_SESSIONS, DateRange

SPLIT_SEED = 42
NUM_BUCKETS = 100
LOOKBACK_DAYS = 30
CHURN_DAYS = 14

# Per-customer feature columns used by the models; see listening_features.
FEATURES = (
    "sessions",
    "active_days",
    "last_week_sessions",
    "last_fortnight_sessions",
    "idle_days",
    "tenure_days",
    "missed_sessions",
    "mean_seconds",
)


def label_users(
    per_user: DataFrame, min_sessions: int = MIN_ENGAGED_SESSIONS
) -> DataFrame:
    """Add ``label``: 1 for engaged users and 0 otherwise."""
    return per_user.withColumn("label", indicator(activity.is_engaged(min_sessions)))


def split_users(
    users: DataFrame, train_fraction: float = 0.8, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``split`` (``train`` or ``test``) from a hash of the customer id.

    Unlike random sampling, hashing keeps the split deterministic across runs, partitioning
    changes and executor failures. A null customer id is assigned to the last bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id").cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS
    return users.withColumn(
        "bucket", F.coalesce(bucket, F.lit(NUM_BUCKETS - 1)).cast("int")
    ).withColumn(
        "split",
        F.when(
            F.col("bucket") < round(train_fraction * NUM_BUCKETS), "train"
        ).otherwise("test"),
    )


def is_training() -> Column:
    """Return whether an example belongs to the training set."""
    return F.col("split") == "train"


def engagement_examples(
    per_user: DataFrame, min_sessions: int = MIN_ENGAGED_SESSIONS
) -> DataFrame:
    """Label users by their observed session count. The label is descriptive, not predictive."""
    return split_users(label_users(per_user, min_sessions))


def listening_features(
    sessions: DataFrame, feature_period: DateRange, **label_periods: DateRange
) -> DataFrame:
    """Compute ``FEATURES`` for each identified customer who is active in ``feature_period``.

    Features exclude rows that start after ``feature_period``. ``missed_sessions`` is the expected number
    of sessions since the customer's last one, at their usual rate. Each of ``label_periods`` adds
    activity summary columns prefixed with its name, so labels can be computed in the same pass.
    """
    periods = {
        "seen": feature_period,
        "week": feature_period.trailing(7),
        "fortnight": feature_period.trailing(14),
    }
    summary = activity.summarize_activity(
        activity.filter_identified(sessions), periods | label_periods
    )

    def days_since(ts_column: str) -> Column:
        return (
            F.unix_seconds(utc_midnight(feature_period.day_after))
            - F.unix_seconds(ts_column)
        ) / SECONDS_PER_DAY

    idle_days = days_since("seen_last")
    tenure_days = days_since("seen_first")
    features = {
        "sessions": F.col("seen_sessions"),
        "active_days": F.col("seen_days"),
        "last_week_sessions": F.col("week_sessions"),
        "last_fortnight_sessions": F.col("fortnight_sessions"),
        "idle_days": idle_days,
        "tenure_days": tenure_days,
        "missed_sessions": idle_days
        * F.col("seen_sessions")
        / (tenure_days - idle_days + 1),
        "mean_seconds": F.zeroifnull("seen_seconds"),
    }
    outcome_columns = [
        f"{name}_{metric}" for name in label_periods for metric in ("sessions", "days")
    ]
    return summary.filter(F.col("seen_first").isNotNull()).select(
        "customer_id", *alias_columns(features), *outcome_columns
    )


def future_engagement_examples(
    sessions: DataFrame, period: DateRange, min_sessions: int = MIN_ENGAGED_SESSIONS
) -> DataFrame:
    """Label customers active in the 30 days before ``period`` by whether they are engaged during it."""
    features = listening_features(
        sessions, period.preceding(LOOKBACK_DAYS), later=period
    )
    return split_users(
        features.withColumn("label", indicator(F.col("later_sessions") >= min_sessions))
    )


def churn_examples(sessions: DataFrame, period: DateRange) -> DataFrame:
    """Label customers active in ``period`` as churned if they are inactive for the following two weeks."""
    features = listening_features(sessions, period, later=period.following(CHURN_DAYS))
    return split_users(
        features.withColumn("label", indicator(F.col("later_days") == 0))
    )


def conversion_examples(
    sessions: DataFrame, subscriptions: DataFrame, period: DateRange
) -> DataFrame:
    """Label customers active in the lookback window who had never paid by whether they convert in ``period``."""
    first_payments = (
        filter_paid_subscriptions(subscriptions)
        .filter("has_period")
        .groupBy("customer_id")
        .agg(F.min("sub_start_ts").alias("first_paid"))
    )
    first_paid = F.col("first_paid")
    return split_users(
        listening_features(sessions, period.preceding(LOOKBACK_DAYS))
        .join(first_payments, "customer_id", "left")
        .filter(first_paid.isNull() | (first_paid >= utc_midnight(period.first)))
        .withColumn("label", indicator(first_paid < utc_midnight(period.day_after)))
        .drop("first_paid")
    )
