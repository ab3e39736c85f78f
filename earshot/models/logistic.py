"""Logistic regression models. Every feature is transformed with ``ln(1 + value)``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import total
from earshot.operators.frames import select_constants, alias_columns
from earshot.sources.scratch import materialize
from earshot.sources.versions import VersionedFolder

MAX_NEWTON_STEPS = 100
NEWTON_TOLERANCE = 1e-7
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature."""

    intercept: float
    weights: Mapping[str, float]

    def log_odds(self) -> Column:
        """Return the model's linear score."""
        return sum(
            (F.log1p(name) * w for name, w in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        return 1 / (1 + F.exp(-self.log_odds()))

    def save(self, folder: VersionedFolder) -> None:
        """Save the model as a new version in ``folder``: a single row with one column per coefficient."""
        folder.write(
            select_constants(
                folder.spark,
                *alias_columns({"intercept": self.intercept, **self.weights}),
            )
        )

    @classmethod
    def load(cls, folder: VersionedFolder) -> LogisticModel:
        """Load the most recently saved model."""
        weights = folder.read().first().asDict()
        return cls(weights.pop("intercept"), weights)


def fit_propensity(train: DataFrame, features: Sequence[str]) -> LogisticModel:
    """Fit a lightly regularised logistic regression on multiple features with Spark ML.

    Weights are rounded so that task completion order does not affect the scores.
    With fewer than two classes, returns an intercept-only model of the smoothed base rate.
    """
    n, n_positive = train.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if n_positive in (0, n):
        return LogisticModel(float(np.log((n_positive + 1) / (n - n_positive + 1))), {})
    vectors = train.select(
        "label", array_to_vector(F.array(*map(F.log1p, features))).alias("features")
    )
    model = LogisticRegression(regParam=1 / n, family="binomial").fit(vectors)
    weights = [round(float(w), WEIGHT_DECIMALS) for w in model.coefficients.toArray()]
    return LogisticModel(
        round(model.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
    )


def fit_count_probability(train: DataFrame, feature: str) -> LogisticModel:
    """Minimise the summed logistic loss plus ``(intercept**2 + weight**2) / 2`` for one count feature.

    Regularising the intercept, which Spark ML does not support, gives a unique finite solution
    even for single-class or empty input. Customers are first grouped by count and label,
    and each Newton step is one aggregation over that histogram.
    """
    histogram = materialize(train.groupBy(feature, "label").count())
    params = np.zeros(2)
    loss, step = _newton_step(histogram, feature, params)
    for _ in range(MAX_NEWTON_STEPS):
        if np.abs(step).max() < NEWTON_TOLERANCE:
            return _count_model(feature, params - step)
        next_loss, next_step = _newton_step(histogram, feature, params - step)
        if next_loss <= loss * (1 + 1e-12):
            params = params - step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    raise ArithmeticError(
        f"The fit on '{feature}' did not settle in {MAX_NEWTON_STEPS} steps"
    )


def _count_model(feature: str, params: np.ndarray) -> LogisticModel:
    return LogisticModel(float(params[0]), {feature: float(params[1])})


def _newton_step(
    histogram: DataFrame, feature: str, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the regularised loss at ``params`` and the Newton step to subtract from them."""
    model = _count_model(feature, params)
    x = F.log1p(feature)
    z = F.col("z")
    p = F.col("p")
    label = F.col("label")
    error, curvature = p - label, p * (1 - p)
    row_loss = F.greatest(z, F.lit(0.0)) - z * label + F.log1p(F.exp(-F.abs(z)))
    terms = [row_loss, error, error * x, curvature, curvature * x, curvature * x * x]
    loss, g0, g1, h00, h01, h11 = (
        histogram.withColumns({"z": model.log_odds(), "p": model.probability()})
        .agg(*[total(term * F.col("count")) for term in terms])
        .first()
    )
    hessian = np.array([[h00, h01], [h01, h11]]) + np.eye(2)
    return loss + params @ params / 2, np.linalg.solve(
        hessian, np.array([g0, g1]) + params
    )
