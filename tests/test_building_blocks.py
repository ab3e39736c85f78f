"""Test the distributed ordering, interval and skew operators against pure Python references."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot.operators import fanout, ordering, skew
from earshot.operators.fanout import count_distinct_by_linked_group
from earshot.operators.intervals import merge_intervals
from earshot.operators.lanes import salted_lookup, with_group_aggregates
from earshot.plans import quality
from tests.compare import run_duckdb_query, rows


@pytest.fixture(autouse=True)
def many_tasks(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def rng():
    return random.Random(3)


def create_df(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def test_running_totals_reset_per_group(spark, rng):
    values = [rng.choice([None, -2, 1, 5]) for _ in range(300)]
    df = create_df(spark, group=[n % 3 for n in range(300)], n=range(300), value=values)
    expected = []
    for group in range(3):
        indices = range(297 + group, -1, -3)
        totals = list(accumulate(values[n] or 0 for n in indices))
        expected += [
            (group, n, values[n], running_total, totals[-1])
            for n, running_total in zip(indices, totals)
        ]
    assert rows(
        ordering.with_running_totals(df, [F.desc("n")], ["value"], ["group"])
    ) == sorted(expected)


def test_row_numbers_are_consecutive_with_ties_on_first_sort_key(spark):
    df = spark.range(2_000).withColumn(
        "score", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1)
    )
    sorted_rows = sorted(rows(df), key=lambda row: (-row[1], row[0]))
    numbered = ordering.with_row_number(df, [F.desc("score"), "id"])
    assert rows(numbered) == sorted(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    )


@pytest.mark.parametrize("n", [1, 12, ordering.TRAILING_BLOCK_ROWS + 5])
def test_rolling_aggregates_span_block_boundaries(spark, n):
    result = ordering.with_rolling_aggregates(
        spark.range(5_000), ["id"], n, {"total": F.sum("id")}
    )
    assert rows(result) == [
        (i, sum(range(max(0, i - n + 1), i + 1))) for i in range(5_000)
    ]


def test_preceding_max_excludes_rows_with_same_timestamp(spark, rng):
    pairs = [(rng.randrange(40), rng.randrange(1_000)) for _ in range(200)]
    df = create_df(spark, second=[s for s, _ in pairs], value=[v for _, v in pairs])
    result = ordering.with_preceding_max(
        df.withColumn("time", F.timestamp_seconds("second")), "time", "value", "seen"
    )
    expected = [
        (s, v, max((other for t, other in pairs if t < s), default=None))
        for s, v in sorted(pairs)
    ]
    assert rows(result.drop("time")) == expected


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_key_with_and_without_window_group_limit(spark, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    df = spark.range(100).select(F.nullifzero(F.col("id") % 2).alias("key"), "id")
    result = ordering.top_n_per_key(df, "key", [F.desc("id")], 3)
    assert rows(result) == [
        (None, 94),
        (None, 96),
        (None, 98),
        (1, 95),
        (1, 97),
        (1, 99),
    ]


def test_merge_intervals_returns_contiguous_ranges(spark, rng):
    intervals = [
        (rng.randrange(5), start, start + rng.randint(-2, 6))
        for start in rng.choices(range(99), k=90)
    ]
    expected = []
    for key in range(5):
        points = sorted(
            {
                p
                for k, first, last in intervals
                if k == key
                for p in range(first, last + 1)
            }
        )
        runs = [
            [p for _, p in run]
            for _, run in groupby(enumerate(points), lambda pair: pair[1] - pair[0])
        ]
        expected += [
            (key, i + 1, run[0], run[-1], run[0] - runs[i - 1][-1] - 1 if i else None)
            for i, run in enumerate(runs)
        ]
    df = create_df(spark, **dict(zip(("key", "first", "last"), zip(*intervals))))
    assert rows(merge_intervals(df, "key")) == expected


def test_hot_key_estimates_stay_within_error_bounds_when_sketch_overflows(spark, rng):
    keys = [
        *range(100, 200_000),
        *[k for k in range(100) for _ in range(8 * k)],
        *[7] * 100_000,
        None,
    ]
    rng.shuffle(keys)
    exact_counts = Counter(keys)
    total = len(keys) - 1
    min_share = 0.002
    hot_keys = rows(
        skew.estimate_hot_keys(
            create_df(spark, key=keys).repartition(9), "key", min_share
        )
    )
    assert {key for key, _, _ in hot_keys} >= {
        key for key, n in exact_counts.items() if n >= min_share * total
    }
    for key, estimate, reported_total in hot_keys:
        assert exact_counts[key] >= min_share / 2 * total
        assert abs(estimate - exact_counts[key]) < min_share / 4 * total
        assert reported_total == total


def test_approx_heavy_users_stays_within_error_bounds(spark, data):
    exact_counts = dict(rows(run_duckdb_query(data, "FROM {{rows_per_customer}}")))
    total = sum(exact_counts.values())
    heavy_users = rows(quality.approx_heavy_users(spark, data))
    assert {user for user, _, _ in heavy_users} >= {
        user for user, n in exact_counts.items() if n >= 0.002 * total
    }
    for user, estimate, reported_total in heavy_users:
        assert exact_counts[user] >= 0.001 * total >= abs(estimate - exact_counts[user])
        assert reported_total == total


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 4_200, numPartitions=14).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("hot", [{}, {7: 0.5, 10: 0.1, 13: 0.001, -1: 0.1}])
def test_salted_join_matches_unsalted_join(spark, lopsided, how, hot):
    lookup = create_df(spark, key=[7, 7, 10, 13, None], name="abcde")
    assert rows(skew.salted_join(lopsided, lookup, "key", hot, how)) == rows(
        lopsided.join(lookup, "key", how)
    )


def test_salted_right_join_preserves_all_lookup_keys_and_matches(spark, lopsided):
    facts = lopsided.withColumn("n", F.lit(1))
    lookup = create_df(spark, key=[7, 10, -1, None])
    joined = skew.salted_join(facts, lookup, "key", {7: 0.5, 10: 0.5, -1: 0.5}, "right")
    assert rows(joined.groupBy("key").sum("n")) == [
        (None, None),
        (-1, None),
        (7, 1_401),
        (10, 1),
    ]


def test_salting_spreads_hot_and_null_keys_across_partitions(spark, lopsided):
    hot_key_shares = skew.collect_hot_key_shares(lopsided, "key")
    joined = skew.salted_join(
        lopsided, create_df(spark, key=[7], name="a"), "key", hot_key_shares, "left"
    )
    partitions_per_key = dict(
        rows(
            joined.withColumn("task", F.spark_partition_id())
            .groupBy("key")
            .agg(F.count_distinct("task"))
        )
    )
    assert hot_key_shares == {7: 1_401 / 2_800}
    assert min(partitions_per_key[7], partitions_per_key[None]) >= 3


@pytest.mark.parametrize(
    ("n_links", "groups_per_tile"), [(500, 1), (500, 256), (30_000, 6)]
)
def test_distinct_counts_are_exact_regardless_of_fanout(
    spark, rng, monkeypatch, n_links, groups_per_tile
):
    monkeypatch.setattr(fanout, "GROUPS_PER_TILE", groups_per_tile)

    def random_key():
        return rng.choice([None, 1, 2, 3, rng.randrange(100), rng.randrange(100)])

    facts = [(random_key(), rng.choice([None, *range(200)])) for _ in range(600)]
    links = [(random_key(), rng.choice([None, *range(120)])) for _ in range(n_links)]
    group_value_pairs = {
        (g, v)
        for k, g in links
        for fact_key, v in facts
        if k == fact_key and None not in (k, g, v)
    }
    counts = count_distinct_by_linked_group(
        {"values": create_df(spark, k=[k for k, _ in facts], v=[v for _, v in facts])},
        create_df(spark, k=[k for k, _ in links], g=[g for _, g in links]),
    )
    assert rows(counts) == sorted(Counter(g for g, _ in group_value_pairs).items())


@pytest.mark.parametrize(("keys", "width"), [(1, 100_000), (70, 3_000)])
def test_high_fanout_keys_do_not_cause_join_explosion(spark, keys, width):
    df = spark.range(keys * width).select((F.col("id") % keys).alias("key"), "id")
    counts = count_distinct_by_linked_group({"values": df}, df)
    assert rows(counts.groupBy("values").count()) == [(width, keys * width)]


def test_lookup_and_aggregation_spread_hot_key_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(900).withColumn("key", key)
    lookup = create_df(spark, key=[-1, 4, None], name=["hot", "four", "never"])
    joined = salted_lookup(df, lookup, "key", "id")
    aggregated = with_group_aggregates(df, "key", "id", n=F.count("*"))
    assert rows(joined) == rows(df.join(lookup, "key", "left"))
    assert rows(aggregated.select("id", "n")) == [
        (n, 1 if n % 3 == 1 else 300) for n in range(900)
    ]
    for result in (joined, aggregated):
        assert (
            len(
                {
                    partition_id
                    for key, partition_id in rows(
                        result.select("key", F.spark_partition_id())
                    )
                    if key == -1
                }
            )
            >= 5
        )
