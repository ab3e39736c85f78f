"""Approximate distinct counts using HyperLogLog. Each sketch takes about 2 KB and has a 1.6% standard error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG2_REGISTERS = 12


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values of an integer or string column into a mergeable HLL sketch."""
    return F.hll_sketch_agg(column, LOG2_REGISTERS)


def estimate_distinct(column: Column | str) -> Column:
    """Estimate the number of distinct non-null values in a column."""
    return F.hll_sketch_estimate(distinct_sketch(column))


def estimate_merged_distinct(sketch: Column | str) -> Column:
    """Merge HLL sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
