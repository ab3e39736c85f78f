"""Single-feature threshold classifier, tuned for F1. Predicts 1 at or above the threshold.

Examples are scanned once to build a histogram of the feature. Cumulative sums over the histogram
give the confusion matrix for every possible threshold, so evaluating more candidates, folds or
features never requires another pass over the customers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import indicator, integer_divide, divide_or_zero
from earshot.models.examples import NUM_BUCKETS, is_training
from earshot.models.metrics import CONFUSION_CELLS, classification_metrics, f1_score
from earshot.operators.activity import SESSION_COUNT_COLUMN
from earshot.operators.frames import (
    select_constants,
    alias_columns,
    named_struct,
    stack,
)
from earshot.operators.ordering import with_row_number, with_running_totals
from earshot.settings import MIN_ENGAGED_SESSIONS
from earshot.sources.versions import VersionedFolder

STEPS = 20


@dataclass(frozen=True)
class ThresholdModel:
    """A fitted threshold and its F1 score on the training set."""

    threshold: float
    f1: float

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        feature: str = SESSION_COUNT_COLUMN,
        default: float = MIN_ENGAGED_SESSIONS,
    ) -> ThresholdModel:
        """Select the feature quantile with the highest F1, or ``default`` if there are no examples."""
        return cls(
            **best_threshold(threshold_sweep(train, feature), default).first().asDict()
        )

    def save(self, folder: VersionedFolder) -> None:
        """Save the model as the latest version in ``folder``."""
        folder.write(select_constants(folder.spark, *alias_columns(asdict(self))))

    @classmethod
    def load(cls, folder: VersionedFolder) -> ThresholdModel:
        """Load the most recently saved model."""
        return cls(**folder.read().first().asDict())


def predict(
    users: DataFrame, threshold: float, feature: str = SESSION_COUNT_COLUMN
) -> DataFrame:
    """Add ``threshold`` and ``prediction``: 1 if the feature meets the threshold, 0 if lower or null."""
    threshold_col = F.lit(float(threshold))
    return users.withColumns(
        {
            "threshold": threshold_col,
            "prediction": indicator(F.col(feature) >= threshold_col),
        }
    )


def candidate_thresholds(
    train: DataFrame,
    feature: str = SESSION_COUNT_COLUMN,
    steps: int = STEPS,
    relative_error: float = 0.001,
) -> DataFrame:
    """Return the feature's approximate interior quantiles as ``step, quantile, threshold``, in bounded memory."""
    quantiles = [step / steps for step in range(1, steps)]
    values = F.percentile_approx(feature, quantiles, math.ceil(1 / relative_error))
    step = F.col("pos") + 1
    return train.select(F.posexplode(values)).select(
        step.alias("step"),
        (step / steps).alias("quantile"),
        F.col("col").cast("double").alias("threshold"),
    )


def threshold_sweep(
    train: DataFrame,
    feature: str = SESSION_COUNT_COLUMN,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Compute confusion counts and metrics for each distinct candidate ``threshold``.

    Candidates come from the ``threshold`` column of ``thresholds`` if provided, and default to
    the exact 5%, 10%, ..., 95% quantiles of the feature.
    """
    rows = train.select(F.col(feature).alias("threshold"), "label")
    if thresholds is None:
        points = _operating_points(
            rows, _class_conditions() | _ranked_condition()
        ).filter(_is_quantile())
    else:
        candidates = thresholds.select("threshold", F.lit(True).alias("asked")).dropna()
        points = _operating_points(
            stack([rows, candidates]), _class_conditions() | {"asked": F.col("asked")}
        )
        points = points.filter(F.col("asked") > 0)
    return classification_metrics(
        points.select(
            F.col("threshold").cast("double"), *alias_columns(_confusion_counts())
        )
    )


def best_threshold(
    sweep: DataFrame, default: float = MIN_ENGAGED_SESSIONS
) -> DataFrame:
    """Return a single ``threshold, f1`` row for the highest F1.

    Ties are broken by the lowest threshold. An empty sweep falls back to ``default``.
    """
    best = F.min_by("threshold", F.struct(-F.col("f1"), "threshold"))
    return sweep.agg(
        F.coalesce(best, F.lit(float(default))).alias("threshold"),
        F.zeroifnull(F.max("f1")).alias("f1"),
    )


def evaluate_holdout(
    examples: DataFrame,
    feature: str = SESSION_COUNT_COLUMN,
    default: float = MIN_ENGAGED_SESSIONS,
    model_keys: DataFrame | None = None,
) -> DataFrame:
    """Fit on the training split and return ``threshold, train_f1`` with test confusion counts and metrics.

    To fit several models at once, pass ``model_keys`` and include the same key columns in
    ``examples``. Returns one row per model, using ``default`` as the threshold if it has no training data.
    """
    group_cols = [] if model_keys is None else model_keys.columns
    fallback = F.lit(float(default)).alias("threshold")
    dfs = [
        examples.select(
            *group_cols, F.col(feature).alias("threshold"), "label", "split"
        ),
        (
            select_constants(examples.sparkSession, fallback)
            if model_keys is None
            else model_keys.select("*", fallback)
        ),
    ]
    conditions = (
        _class_conditions(is_training())
        | _class_conditions(~is_training(), "test_")
        | _ranked_condition(is_training())
    )
    train_counts = _confusion_counts()
    train_f1 = F.when(
        _is_quantile(),
        f1_score(train_counts["tp"], train_counts["fp"], train_counts["fn"]),
    )
    result = named_struct(
        threshold=F.col("threshold"),
        train_f1=F.col("train_f1"),
        **_confusion_counts("test_"),
    )
    return classification_metrics(
        _operating_points(stack(dfs), conditions, group_cols)
        .filter(
            _is_quantile()
            | ((F.col("total_ranked") == 0) & (F.col("threshold") == default))
        )
        .withColumn("train_f1", F.zeroifnull(train_f1))
        .groupBy(*group_cols)
        .agg(F.min_by(result, F.struct(-F.col("train_f1"), "threshold")).alias("best"))
        .select(*group_cols, "best.*")
    )


def cross_validate(
    examples: DataFrame,
    feature: str = SESSION_COUNT_COLUMN,
    default: float = MIN_ENGAGED_SESSIONS,
    num_folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation over the hash buckets to assess the stability of the fit."""
    fold_col = F.explode(F.sequence(F.lit(0), F.lit(num_folds - 1))).alias("fold")
    is_held_out = F.col("fold") == integer_divide(
        F.col("bucket") * num_folds, NUM_BUCKETS
    )
    fold_examples = examples.select("*", fold_col).withColumn(
        "split", F.when(is_held_out, "test").otherwise("train")
    )
    results = evaluate_holdout(
        fold_examples,
        feature,
        default,
        select_constants(examples.sparkSession, fold_col),
    )
    return results.select("fold", "threshold", "train_f1", *CONFUSION_CELLS, "f1")


def compare_features(
    examples: DataFrame, features: Sequence[str], default: float = MIN_ENGAGED_SESSIONS
) -> DataFrame:
    """Fit and evaluate one classifier per ``feature``."""
    feature_values = examples.unpivot(
        ["label", "split"], list(features), "feature", "value"
    )
    feature_names = select_constants(
        examples.sparkSession, F.explode(F.lit(list(features))).alias("feature")
    )
    results = evaluate_holdout(feature_values, "value", default, feature_names)
    return results.select("feature", "threshold", "train_f1", *CONFUSION_CELLS, "f1")


def threshold_curve(examples: DataFrame, feature: str) -> DataFrame:
    """Compute precision, recall and false positive rate at each feature value, plus the overall ROC AUC."""
    points = _operating_points(
        examples.select(F.col(feature).alias("threshold"), "label"), _class_conditions()
    )
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    midpoint_tpr = F.try_divide(tp - F.col("positives") / 2, "total_positives")
    auc = F.sum(F.try_divide(F.col("negatives") * midpoint_tpr, "total_negatives"))
    return points.filter(F.col("threshold").isNotNull()).select(
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        divide_or_zero(tp, tp + fp).alias("precision"),
        divide_or_zero(tp, "total_positives").alias("recall"),
        divide_or_zero(fp, "total_negatives").alias("false_positive_rate"),
        points.agg(auc).scalar().alias("roc_auc"),
    )


def score_users(examples: DataFrame, feature: str = SESSION_COUNT_COLUMN) -> DataFrame:
    """Add ``probability_like`` to test examples: the feature divided by its maximum in the test split.

    This is a ranking score, not a calibrated probability. It is null for training examples.
    """
    test_value = F.when(~is_training(), F.col(feature))
    divisor = examples.agg(
        F.coalesce(F.nullifzero(F.max(test_value)), F.lit(1))
    ).scalar()
    return examples.withColumn("probability_like", test_value / divisor)


def rank_scores(scored: DataFrame, feature: str = SESSION_COUNT_COLUMN) -> DataFrame:
    """Rank test users by descending score as ``seq``, breaking ties by the lowest customer ID."""
    test_users = scored.filter(~is_training()).select(
        "customer_id", feature, "label", "prediction", "probability_like"
    )
    return with_row_number(test_users, [F.desc(feature), "customer_id"])


def _operating_points(
    df: DataFrame, conditions: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows matching each condition per ``threshold``, with running (at or above) and overall totals."""
    histogram = df.groupBy(*group_cols, "threshold").agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return with_running_totals(
        histogram, [F.desc_nulls_last("threshold")], list(conditions), group_cols
    )


def _class_conditions(
    row_filter: Column | bool = True, prefix: str = ""
) -> dict[str, Column]:
    return {
        f"{prefix}positives": (F.col("label") == 1) & row_filter,
        f"{prefix}negatives": (F.col("label") == 0) & row_filter,
    }


def _confusion_counts(prefix: str = "") -> dict[str, Column]:
    tp = F.col(f"running_{prefix}positives")
    fp = F.col(f"running_{prefix}negatives")
    positives = F.col(f"total_{prefix}positives")
    negatives = F.col(f"total_{prefix}negatives")
    return {"tp": tp, "fp": fp, "tn": negatives - fp, "fn": positives - tp}


def _ranked_condition(row_filter: Column | bool = True) -> dict[str, Column]:
    return {"ranked": F.col("threshold").isNotNull() & row_filter}


def _is_quantile() -> Column:
    """Check whether a value occupies a quantile rank ``ceil(i * n / STEPS)`` for ``0 < i < STEPS``.

    This holds when the number of quantile ranks reached increases across the value's run of tied rows.
    """
    n = F.col("total_ranked")
    count_below = n - F.col("running_ranked")

    def count_quantiles_up_to(rank: Column) -> Column:
        return F.least(integer_divide(rank * STEPS, n), F.lit(STEPS - 1))

    return count_quantiles_up_to(count_below + F.col("ranked")) > count_quantiles_up_to(
        count_below
    )
