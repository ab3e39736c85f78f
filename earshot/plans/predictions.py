"""Jobs that predict customer behavior from listening history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.models import examples, logistic, metrics, threshold, tiers
from earshot.models.examples import FEATURES, CHURN_DAYS, LOOKBACK_DAYS, is_training
from earshot.plans.run import Run
from earshot.settings import DEFAULTS, Settings
from earshot.sources.scratch import materialize

COMPARED_FEATURES = ("sessions", "active_days", "last_week_sessions")


def future_engagement_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare three features from the month before the window as threshold classifiers of engagement."""
    customers = _build_engagement_examples(Run(spark, data_dir, settings))
    return threshold.compare_features(
        customers, COMPARED_FEATURES, settings.min_sessions
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision-recall and ROC curves for the prior month's session count, to choose an operating point."""
    return threshold.threshold_curve(
        _build_engagement_examples(Run(spark, data_dir, settings)), "sessions"
    )


def engagement_probability_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a logistic model of engagement probability on the session count from the month before the window."""
    customers = materialize(
        _build_engagement_examples(Run(spark, data_dir, settings)).select(
            "customer_id", F.col("sessions").alias("june_sessions"), "label", "split"
        )
    )
    model = logistic.fit_count_probability(
        customers.filter(is_training()), "june_sessions"
    )
    return customers.withColumn("probability", model.probability())


def engagement_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster users into four usage tiers, as an alternative to the fixed buckets and session threshold."""
    return tiers.engagement_tiers(Run(spark, data_dir, settings).per_user)


def future_engagement_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``engagement_chances``: engagement probabilities predicted from the month before the window."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "engagement_chances",
        _fit_and_score(run, "engagement", _build_engagement_examples(run)),
    )


def engagement_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the calibration of the predicted engagement probabilities on held-out users."""
    run = Run(spark, data_dir, settings)
    scored = _fit_and_score(run, "engagement", _build_engagement_examples(run))
    return metrics.calibration(scored.filter(~is_training()))


def lapse_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``lapse_chances``: each active user's probability of churn (no sessions in the next two weeks)."""
    run = Run(spark, data_dir, settings)
    customers = examples.churn_examples(
        run.sessions_around(LOOKBACK_DAYS, CHURN_DAYS), settings.period
    )
    return run.publish("lapse_chances", _fit_and_score(run, "lapse", customers))


def lapse_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``lapse_watchlist``: churn scores for the window two weeks later, whose labels are not yet known."""
    run = Run(spark, data_dir, settings)
    sessions = run.sessions_around(LOOKBACK_DAYS, CHURN_DAYS)
    train = examples.churn_examples(sessions, settings.period).filter(is_training())
    model = logistic.fit_propensity(
        materialize(train.select("label", *FEATURES)), FEATURES
    )
    current_features = examples.listening_features(
        sessions, settings.period.shifted(CHURN_DAYS)
    )
    scored = current_features.select(
        "customer_id", "sessions", "idle_days", model.probability().alias("probability")
    )
    return run.publish("lapse_watchlist", scored)


def paid_conversion_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish ``conversion_chances``: the probability that a listener who has never paid converts in the window."""
    run = Run(spark, data_dir, settings)
    customers = examples.conversion_examples(
        run.sessions_around(LOOKBACK_DAYS), run.subscriptions, settings.period
    )
    return run.publish(
        "conversion_chances", _fit_and_score(run, "conversion", customers)
    )


def _build_engagement_examples(run: Run) -> DataFrame:
    sessions = run.sessions_around(LOOKBACK_DAYS)
    settings = run.settings
    return examples.future_engagement_examples(
        sessions, settings.period, settings.min_sessions
    )


def _fit_and_score(run: Run, name: str, customers: DataFrame) -> DataFrame:
    """Fit on the training split, save the model as ``name``, and score all customers."""
    customers = materialize(
        customers.select("customer_id", "split", "label", *FEATURES)
    )
    model = logistic.fit_propensity(customers.filter(is_training()), FEATURES)
    model.save(run.model_store(name))
    return customers.withColumn("probability", model.probability()).drop(*FEATURES)
