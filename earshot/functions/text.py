"""Label normalisation and number parsing for raw string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(text: Column | str, default: str | None = None) -> Column:
    """Trim and lowercase ``text``, returning ``default`` if the result is null or empty."""
    return F.coalesce(F.nullif(F.lower(F.trim(text)), F.lit("")), F.lit(default))


def parse_digits(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string of ASCII digits as a number, returning null for any other input or on overflow.

    The cast already rejects non-digits inside the string, so checking the first and last characters
    rules out signs and padding without a regular expression. Dates and decimals are excluded first
    because they are common and each failed cast incurs the cost of an exception.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    may_be_integer = (
        ~text.contains("-")
        & ~text.contains(".")
        & (text >= "0")
        & (text < ":")
        & last_byte.between(F.lit(b"0"), F.lit(b"9"))
    )
    return F.when(may_be_integer, text.try_cast(data_type))
