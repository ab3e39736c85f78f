"""Evaluation metrics for binary classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import divide_or_zero

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return one row of ``tp, fp, tn, fn`` counts from ``label`` and ``prediction``; all zero for empty input."""
    return predictions.agg(
        *[
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(cell)
            for cell, (label, prediction) in CONFUSION_CELLS.items()
        ]
    )


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute F1 with a single division, so that floating-point error does not affect tie-breaking."""
    return divide_or_zero(2 * tp, 2 * tp + fp + fn)


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Add ``precision, recall, f1, accuracy`` to confusion matrix counts. Undefined metrics are 0."""
    tp, fp, tn, fn = map(F.col, CONFUSION_CELLS)
    return confusion.withColumns(
        {
            "precision": divide_or_zero(tp, tp + fp),
            "recall": divide_or_zero(tp, tp + fn),
            "f1": f1_score(tp, fp, fn),
            "accuracy": divide_or_zero(tp + tn, tp + fp + tn + fn),
        }
    )


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Return the predicted and observed positive rates for equal-width bins of ``probability``."""
    bin_index = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1))
    return scored.groupBy((bin_index / bands).alias("band_start")).agg(
        F.count("*").alias("customers"),
        F.avg("probability").alias("predicted_rate"),
        F.avg("label").alias("observed_rate"),
    )
