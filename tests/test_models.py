"""Test the models against NumPy reference implementations and on held-out customers and weeks."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot.functions.times import utc_midnight
from earshot.models import examples, forecast, logistic, metrics, tiers
from earshot.operators.timestamps import START
from earshot.plans import predictions, traffic
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings
from tests.compare import assert_results_equal, run_duckdb_query, rows

PERIOD = DEFAULTS.period

POPULATIONS = {
    "future_engagement_model": "FROM {{engagement_outcomes}}",
    "lapse_model": "FROM {{lapse_outcomes}}",
    "paid_conversion_model": "FROM {{conversion_outcomes}}",
}


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    pairwise_signs = np.sign(
        np.subtract.outer(
            scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
        )
    )
    return (pairwise_signs.mean() + 1) / 2


def reference_tiers(counts):
    counts = np.sort(counts)
    if not len(counts):
        return []
    x, assignments = np.log1p(counts), None
    centroids = x[[math.ceil((2 * t - 1) * len(x) / 8) - 1 for t in range(1, 5)]]
    for _ in range(100):
        distances = np.abs(x[:, None] - centroids)
        nearest = np.argmax(
            distances <= distances.min(axis=1, keepdims=True) + 1e-9, axis=1
        )
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
        centroids = np.array(
            [
                x[assignments == t].mean() if t in assignments else centroids[t]
                for t in range(4)
            ]
        )
    members = {t: counts[assignments == t] for t in sorted(set(assignments))}
    return [
        (t + 1, pytest.approx(centroids[t]), len(m), m.min(), m.max())
        for t, m in members.items()
    ]


def reference_logistic_regression(counts, labels):
    """Fit L2-regularised logistic regression using a fixed Hessian bound, which is slow but cannot overshoot."""
    design = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    weights = np.zeros(2)
    for _ in range(20_000):
        weights -= inv_hessian_bound @ (
            design.T @ (1 / (1 + np.exp(-design @ weights)) - np.asarray(labels))
            + weights
        )
    return weights


def test_tiers_match_reference_k_means(spark, data):
    counts = [n for _, n in rows(run_duckdb_query(data, "FROM {{sessions_per_user}}"))]
    assert rows(predictions.engagement_tiers(spark, data)) == reference_tiers(counts)


@pytest.mark.parametrize(
    "counts", [[5], [0, 0, 0, 0, 0, 0, 0, 9], [0, 0, 1, 3, 3, 3, 7, 15, 15, 15]]
)
def test_tiers_handle_duplicate_centroids_and_distance_ties(spark, counts):
    sessions_per_user = spark.createDataFrame(pa.table({"sessions_in_window": counts}))
    assert rows(tiers.engagement_tiers(sessions_per_user)) == reference_tiers(counts)


def test_fitted_probabilities_match_reference_logistic_regression(spark, data):
    customers = run_duckdb_query(
        data,
        "SELECT customer_id, sessions AS june_sessions, label, split FROM {{june_customers}}",
    )
    train = customers.to_pandas().query("split == 'train'")
    intercept, slope = reference_logistic_regression(train.june_sessions, train.label)
    expected = 1 / (
        1 + np.exp(-intercept - slope * np.log1p(customers["june_sessions"].to_numpy()))
    )
    fitted = predictions.engagement_probability_fit(spark, data)
    assert_results_equal(
        fitted, customers.append_column("probability", pa.array(expected))
    )


@pytest.mark.parametrize("labels", [[0, 0, 0, 0], [0, 0, 1, 1]])
def test_coefficients_are_finite_for_single_class_and_separable_data(spark, labels):
    counts = [0, 1, 500, 10**9]
    train = spark.createDataFrame(pa.table({"n": counts * 20, "label": labels * 20}))
    model = logistic.fit_count_probability(train, "n")
    assert [model.intercept, model.weights["n"]] == pytest.approx(
        reference_logistic_regression(counts * 20, labels * 20)
    )


@pytest.mark.parametrize("job", POPULATIONS)
def test_propensity_models_score_expected_customers(spark, data, job):
    scored = getattr(predictions, job)(spark, data)
    assert_results_equal(
        scored.drop("probability"),
        run_duckdb_query(data, POPULATIONS[job]).drop_columns("rival"),
    )
    assert all(0 <= probability <= 1 for *_, probability in rows(scored))


@pytest.mark.parametrize(
    ("job", "slack"),
    [
        ("future_engagement_model", 0.01),
        ("lapse_model", 0.01),
        ("paid_conversion_model", 0.05),
    ],
)
def test_propensity_models_meet_baselines_on_held_out_customers(
    spark, data_root, job, slack
):
    data_dir = str(data_root / "sf0.1")
    scored = getattr(predictions, job)(spark, data_dir).toArrow().to_pandas()
    test = scored.merge(run_duckdb_query(data_dir, POPULATIONS[job]).to_pandas()).query(
        "split == 'test'"
    )
    base_rate = scored.query("split == 'train'").label.mean()
    assert (
        roc_auc(test.label, test.probability) >= roc_auc(test.label, test.rival) - slack
    )
    assert ((test.probability - test.label) ** 2).mean() < (
        (base_rate - test.label) ** 2
    ).mean()


def test_lapse_watchlist_predicts_two_weeks_after_training_period(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    backtest_settings = Settings(PERIOD.shifted(-14))
    watchlist = (
        predictions.lapse_watchlist(spark, data_dir, backtest_settings)
        .toArrow()
        .to_pandas()
    )
    outcomes = run_duckdb_query(data_dir, POPULATIONS["lapse_model"]).to_pandas()
    assert sorted(watchlist.customer_id) == sorted(outcomes.customer_id)
    joined = watchlist.merge(outcomes)
    assert (
        roc_auc(joined.label, joined.probability)
        >= roc_auc(joined.label, joined.rival) - 0.01
    )


def test_lapse_watchlist_scores_edge_case_rows(spark, awkward):
    watchlist = predictions.lapse_watchlist(
        spark, awkward, Settings(PERIOD.shifted(-14))
    )
    expected = run_duckdb_query(awkward, POPULATIONS["lapse_model"]).select(
        ["customer_id"]
    )
    assert_results_equal(
        watchlist.where("probability BETWEEN 0 AND 1").select("customer_id"), expected
    )


def test_saved_model_reproduces_published_probabilities(spark, sample, tmp_path):
    run = Run(spark, sample, Settings(PERIOD.trailing(3), output=str(tmp_path)))
    published = predictions.lapse_model(spark, sample, run.settings)
    probability = (
        logistic.LogisticModel.load(run.model_store("lapse"))
        .probability()
        .alias("probability")
    )
    features = examples.listening_features(run.sessions, run.settings.period)
    assert_results_equal(
        features.select("customer_id", probability),
        published.select("customer_id", "probability"),
    )


def test_future_sessions_of_test_customers_do_not_leak_into_model(spark, sample):
    def fit_and_predict(sessions):
        customers = examples.future_engagement_examples(sessions, PERIOD)
        model = logistic.fit_propensity(
            customers.where(examples.is_training()), examples.FEATURES
        )
        return rows(customers.select("customer_id", model.probability()))

    sessions = Run(spark, sample, DEFAULTS).sessions
    is_training_or_history = examples.is_training() | (
        F.col(START) < utc_midnight(PERIOD.first)
    )
    assert fit_and_predict(
        examples.split_users(sessions).where(is_training_or_history).repartition(3)
    ) == fit_and_predict(sessions)


def test_calibration_compares_predicted_and_observed_rates_per_bin(spark):
    scored = spark.createDataFrame(
        pa.table({"probability": [0.0, 0.25, 0.5, 1.0], "label": [0, 1, 0, 1]})
    )
    assert rows(metrics.calibration(scored, bands=2)) == [
        (0.0, 2, 0.125, 0.5),
        (0.5, 2, 0.75, 0.5),
    ]


def test_calibration_includes_all_test_customers(spark, awkward):
    bins = rows(predictions.engagement_calibration(spark, awkward))
    labels = [
        label
        for (label,) in rows(
            run_duckdb_query(
                awkward, "SELECT label FROM {{june_customers}} WHERE split = 'test'"
            )
        )
    ]
    assert sum(n for _, n, _, _ in bins) == len(labels)
    assert sum(n * observed for _, n, _, observed in bins) == pytest.approx(sum(labels))


def test_forecast_output_includes_actual_and_naive_counts(spark, data):
    result = traffic.traffic_forecast(spark, data)
    assert_results_equal(
        result.drop("forecast_sessions"),
        run_duckdb_query(data, "FROM {{forecast_hours}}"),
    )
    assert all(0 <= predicted < math.inf for *_, predicted in rows(result))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    hourly_rows = rows(traffic.traffic_forecast(spark, str(data_root / scale)))
    _, actual, naive, predicted = map(np.array, zip(*hourly_rows))
    assert np.abs(predicted - actual).mean() < np.abs(naive - actual).mean()


def test_horizon_data_does_not_leak_into_forecast(spark, sample):
    sessions = Run(spark, sample, DEFAULTS).sessions
    horizon = PERIOD.following(14)
    history_only_forecast = forecast.traffic_forecast(
        sessions.where(F.col(START) < utc_midnight(horizon.first)), horizon
    )
    full_data_forecast = forecast.traffic_forecast(sessions, horizon)
    assert rows(history_only_forecast.drop("actual_sessions")) == rows(
        full_data_forecast.drop("actual_sessions")
    )


def test_forecast_uses_history_regardless_of_age(spark):
    old_sessions = spark.range(240).select(
        F.timestamp_seconds(11_000 * 86_400 + 360 * F.col("id")).alias(START)
    )
    hourly_rows = rows(forecast.traffic_forecast(old_sessions, PERIOD.following(14)))
    assert [predicted for *_, predicted in hourly_rows] == pytest.approx([10] * 336)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_holiday_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    hourly_rows = rows(traffic.holiday_traffic_forecast(spark, str(data_root / scale)))
    starts, is_holiday, actual, naive, predicted = map(np.array, zip(*hourly_rows))
    assert (str(starts[0]), len(starts)) == ("2025-08-12 00:00:00", 336)
    error = np.abs(predicted - actual)
    naive_error = np.abs(naive - actual)
    assert error.mean() < naive_error.mean()
    assert (
        actual[is_holiday].sum() < 5_000
        or error[is_holiday].mean() <= 0.6 * naive_error[is_holiday].mean()
    )
