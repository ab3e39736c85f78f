"""Threshold classifier jobs, from labelling users to publishing predictions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.models import examples, metrics, threshold
from earshot.models.examples import is_training
from earshot.models.threshold import ThresholdModel
from earshot.operators.activity import SESSION_COUNT_COLUMN, summarize_activity
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings
from earshot.sources.scratch import materialize

LATER_WINDOW_SHIFT_DAYS = 14

log = logging.getLogger(__name__)


def label_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each active user as engaged or not."""
    return examples.label_users(
        Run(spark, data_dir, settings).per_user, settings.min_sessions
    )


def split_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the labelled users deterministically into training and test sets."""
    return examples.split_users(label_users(spark, data_dir, settings))


def candidate_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 19 approximate quantiles of the session counts in the training set."""
    return threshold.candidate_thresholds(
        split_users(spark, data_dir, settings).filter(is_training())
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate every candidate threshold on the training set."""
    return threshold.threshold_sweep(
        split_users(spark, data_dir, settings).filter(is_training())
    )


def best_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the candidate threshold with the best training F1."""
    return threshold.best_threshold(
        threshold_sweep(spark, data_dir, settings), settings.min_sessions
    )


def evaluate_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the best training threshold on the holdout set."""
    users = split_users(spark, data_dir, settings)
    return threshold.evaluate_holdout(users, default=settings.min_sessions)


def threshold_cross_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run five-fold cross-validation to assess the stability of the threshold and F1 score."""
    users = split_users(spark, data_dir, settings)
    return threshold.cross_validate(users, default=settings.min_sessions)


def engagement_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label and split the users, tune and apply the classifier, and report its test metrics."""
    run = Run(spark, data_dir, settings)
    return threshold.score_users(train_and_report(run, materialize(run.per_user))).drop(
        "bucket"
    )


def publish_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score and rank the holdout users, and publish them as ``engagement_predictions``."""
    run = Run(spark, data_dir, settings)
    users = materialize(
        examples.engagement_examples(run.per_user, settings.min_sessions)
    )
    scored_users = threshold.score_users(
        threshold.predict(users, _fit(run, users).threshold)
    )
    return run.publish("engagement_predictions", threshold.rank_scores(scored_users))


def score_later_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the fitted model and apply it to a window two weeks later to detect changes in engagement."""
    run = Run(spark, data_dir, settings)
    periods = {
        "previous": settings.period,
        "later": settings.period.shifted(LATER_WINDOW_SHIFT_DAYS),
    }
    session_counts = materialize(
        summarize_activity(
            run.sessions_around(after=LATER_WINDOW_SHIFT_DAYS), periods
        ).select(
            "customer_id",
            "previous_sessions",
            F.col("later_sessions").alias(SESSION_COUNT_COLUMN),
            F.col("previous_first").isNotNull().alias("was_active"),
        )
    )
    previous_counts = session_counts.filter("was_active").withColumn(
        SESSION_COUNT_COLUMN, F.col("previous_sessions")
    )
    _fit(
        run, examples.engagement_examples(previous_counts, settings.min_sessions)
    ).save(run.model_store("threshold"))

    fitted_threshold = ThresholdModel.load(run.model_store("threshold")).threshold
    previous_predictions = threshold.predict(
        session_counts, fitted_threshold, "previous_sessions"
    )
    predictions = threshold.predict(
        previous_predictions.withColumnRenamed("prediction", "previous_prediction"),
        fitted_threshold,
    )
    columns = (
        "threshold",
        "previous_sessions",
        SESSION_COUNT_COLUMN,
        "previous_prediction",
        "prediction",
    )
    return run.publish(
        "later_window_predictions", predictions.select("customer_id", *columns)
    )


def train_and_report(run: Run, per_user: DataFrame) -> DataFrame:
    """Fit on materialized session counts, save the model and its test metrics, and return the predictions."""
    users = examples.engagement_examples(per_user, run.settings.min_sessions)
    model = _fit(run, users)
    model.save(run.model_store("threshold"))
    predictions = threshold.predict(users, model.threshold)
    test_metrics = metrics.classification_metrics(
        metrics.confusion_matrix(predictions.filter(~is_training()))
    )
    metrics_store = run.model_store("threshold_test_metrics")
    metrics_row = metrics_store.read(
        metrics_store.write(test_metrics), test_metrics.schema
    ).first()
    log.info(
        "Test quality at the threshold %s: %s", model.threshold, metrics_row.asDict()
    )
    return predictions


def _fit(run: Run, users: DataFrame) -> ThresholdModel:
    return ThresholdModel.fit(
        users.filter(is_training()), default=run.settings.min_sessions
    )
