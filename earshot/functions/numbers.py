"""Numeric helpers that handle division by zero, nulls and empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` rounded half up to 2 decimals, or null if ``denominator`` is 0."""
    return F.round(
        F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator), 2
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` without rounding, or 0 if ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated towards zero, or null if ``divisor`` is 0."""
    return F.call_function("div", dividend, F.nullif(F.lit(divisor), F.lit(0)))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
