"""Tests for the threshold classifier and its approximate quantiles."""

from bisect import bisect_left, bisect_right

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot.models import examples, metrics, threshold
from earshot.models.threshold import ThresholdModel
from earshot.plans import classifier
from earshot.sources.versions import VersionedFolder
from tests.compare import run_duckdb_query, rows


def create_labelled_df(spark, session_counts, split="train"):
    table = pa.table(
        {
            "customer_id": range(len(session_counts)),
            "sessions_in_window": pa.array(session_counts, pa.int64()),
        }
    )
    return examples.label_users(spark.createDataFrame(table)).withColumn(
        "split", F.lit(split)
    )


@pytest.fixture
def eight_users(spark):
    return create_labelled_df(spark, [10, 20, 30, 40, 80, 90, 100, 110])


def test_sweep_scores_given_candidates_and_breaks_ties_by_lowest_threshold(
    spark, eight_users
):
    candidates = spark.createDataFrame(
        pa.table({"threshold": [30.0, 50.0, 50.0, 80.0, 100.0, 200.0]})
    )
    sweep = threshold.threshold_sweep(eight_users, thresholds=candidates)
    assert rows(sweep) == [
        (30, 4, 2, 2, 0, 4 / 6, 1.0, 0.8, 0.75),
        (50, 4, 0, 4, 0, 1.0, 1.0, 1.0, 1.0),
        (80, 4, 0, 4, 0, 1.0, 1.0, 1.0, 1.0),
        (100, 2, 0, 4, 2, 1.0, 0.5, 4 / 6, 0.75),
        (200, 0, 0, 4, 4, 0.0, 0.0, 0.0, 0.5),
    ]
    assert rows(threshold.best_threshold(sweep)) == [(50, 1.0)]


def test_sweep_matches_prediction_metrics_at_fractional_thresholds(spark):
    users = spark.range(200).select(
        F.when(F.col("id") % 17 > 0, F.sin("id")).alias("score"),
        (F.cos("id") > -0.3).cast("int").alias("label"),
    )
    sweep = rows(threshold.threshold_sweep(users, "score"))
    assert len(sweep) == 19
    for cutoff, *sweep_metrics in sweep[::6]:
        confusion = metrics.confusion_matrix(threshold.predict(users, cutoff, "score"))
        assert rows(metrics.classification_metrics(confusion)) == [tuple(sweep_metrics)]


def test_holdout_uses_default_threshold_without_training_data(spark):
    result = threshold.evaluate_holdout(
        create_labelled_df(spark, [5, 70, 90], "test"), default=60
    )
    assert rows(result) == [(60, 0, 1, 1, 1, 0, 0.5, 1.0, 2 / 3, 2 / 3)]


def test_scores_are_normalized_by_max_test_count_without_dividing_by_zero(
    spark, eight_users
):
    def compute_scores(session_counts):
        scored_df = threshold.score_users(
            eight_users.union(create_labelled_df(spark, session_counts, "test"))
        )
        return [score for (score,) in rows(scored_df.select("probability_like"))]

    assert compute_scores([1, 4]) == [None] * 8 + [0.25, 1.0]
    assert compute_scores([0, 0]) == [None] * 8 + [0.0, 0.0]


def test_load_returns_latest_model_version(spark, eight_users, tmp_path):
    store = VersionedFolder(spark, str(tmp_path))
    ThresholdModel(3.0, 0.5).save(store)
    ThresholdModel.fit(eight_users).save(store)
    assert ThresholdModel.load(store) == ThresholdModel(80.0, 1.0)


def test_train_test_split_depends_only_on_id_and_seed(spark):
    users = spark.range(5_000).toDF("customer_id")
    assignments = rows(examples.split_users(users))
    assert sum(split == "train" for _, _, split in assignments) == pytest.approx(
        4_000, abs=100
    )
    assert (
        rows(examples.split_users(users.filter("customer_id < 900").repartition(3)))
        == assignments[:900]
    )
    assert rows(examples.split_users(users, seed=1)) != assignments


def assert_quantiles_within_rank_error(candidates, sorted_values):
    assert [step for step, _, _ in candidates] == list(range(1, 20))
    tolerance = 0.01 * len(sorted_values) + 1
    for _, quantile, value in candidates:
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_candidate_thresholds_are_within_rank_error(spark, sample, awkward, empty):
    for data in (sample, awkward):
        train = run_duckdb_query(
            data, "SELECT sessions_in_window FROM {{split_users}} WHERE split = 'train'"
        )
        assert_quantiles_within_rank_error(
            rows(classifier.candidate_thresholds(spark, data)),
            [n for (n,) in rows(train)],
        )
    assert classifier.candidate_thresholds(spark, empty).isEmpty()


def test_candidate_thresholds_are_within_rank_error_after_merging_sketches(spark):
    values = spark.range(0, 300_000, numPartitions=40)
    assert_quantiles_within_rank_error(
        rows(threshold.candidate_thresholds(values, "id")), range(300_000)
    )
