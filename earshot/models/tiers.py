"""Usage tiers from k-means clustering on ``ln(1 + sessions)``.

Centroids are initialized from quantiles so that the tiers are deterministic; Spark ML's k-means
only supports randomized initialization. Users with equal session counts always share a tier, so
each iteration aggregates the session count histogram rather than individual users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.activity import SESSION_COUNT_COLUMN
from earshot.operators.ordering import with_running_totals
from earshot.sources.scratch import materialize

TIE_TOLERANCE = 1e-9


def engagement_tiers(
    session_counts: DataFrame, num_tiers: int = 4, max_iterations: int = 100
) -> DataFrame:
    """Cluster users and return ``tier, centre, customers, min_sessions, max_sessions`` per non-empty tier."""
    histogram = materialize(
        session_counts.groupBy(SESSION_COUNT_COLUMN).agg(F.count("*").alias("users"))
    )
    centroids = _initial_centroids(histogram, num_tiers)
    previous_bounds = None
    for _ in range(max_iterations):
        tier_summary = _assign_tiers(histogram, centroids)
        tier_rows = tier_summary.collect()
        # In one dimension, each cluster is a contiguous range, so its bounds determine its membership.
        bounds = {row.tier: (row.min_sessions, row.max_sessions) for row in tier_rows}
        if bounds == previous_bounds:
            break
        previous_bounds = bounds
        for row in tier_rows:
            centroids[row.tier - 1] = row.centre
    return tier_summary


def _initial_centroids(histogram: DataFrame, num_tiers: int) -> list[float]:
    """Return the log-scaled median session count for each of ``num_tiers`` equal-sized user groups."""

    def tier_median(tier: int):
        reaches_median = F.col("running_users") * (2 * num_tiers) >= F.col(
            "total_users"
        ) * (2 * tier - 1)
        return F.log1p(
            F.zeroifnull(F.min(F.when(reaches_median, F.col(SESSION_COUNT_COLUMN))))
        )

    cumulative_counts = with_running_totals(
        histogram, [SESSION_COUNT_COLUMN], ["users"]
    )
    return list(
        cumulative_counts.agg(*map(tier_median, range(1, num_tiers + 1))).first()
    )


def _assign_tiers(histogram: DataFrame, centroids: Sequence[float]) -> DataFrame:
    x = F.log1p(SESSION_COUNT_COLUMN)
    is_nearest = F.transform(
        "distances", lambda d: d <= F.array_min("distances") + TIE_TOLERANCE
    )
    return (
        histogram.withColumn(
            "distances", F.transform(F.lit(list(centroids)), lambda c: F.abs(x - c))
        )
        .groupBy(F.array_position(is_nearest, True).cast("int").alias("tier"))
        .agg(
            (F.sum(x * F.col("users")) / F.sum("users")).alias("centre"),
            F.sum("users").alias("customers"),
            F.min(SESSION_COUNT_COLUMN).alias("min_sessions"),
            F.max(SESSION_COUNT_COLUMN).alias("max_sessions"),
        )
    )
