"""Helpers for text columns, row keys and sampling in corpus tables."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLE_HASH_RANGE = 1 << 53


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite document key: a struct of ``id`` and the text's ``digest``.

    It is safe as a join key even with null or duplicate ids. Only rows with equal id and text share a key.
    """
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("digest"),
    )


def bounded_sample(df: DataFrame, limit: int, *key_columns: str) -> DataFrame:
    """Sample at most ``limit`` distinct rows for model fitting, using a hash of ``key_columns``.

    The sample does not depend on partitioning. Rows are filtered before sorting, so only
    about ``2 * limit`` are shuffled regardless of the size of ``df``.
    """
    sample_hash = F.pmod(F.xxhash64(*key_columns), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, 2 * limit / max(df.count(), 1))
    return (
        df.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .distinct()
        .orderBy(sample_hash, *df.columns)
        .limit(limit)
    )
