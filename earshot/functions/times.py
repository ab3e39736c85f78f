"""Date and time expressions. Dates and strings without an offset use UTC, regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.numbers import integer_divide
from earshot.settings import DateRange

SECONDS_PER_DAY = 86_400

# An epoch strictly above a threshold is interpreted in that unit; all others are treated as seconds.
EPOCH_NANOS_THRESHOLD = 10**18
EPOCH_MICROS_THRESHOLD = 10**15
EPOCH_MILLIS_THRESHOLD = 10**12

# Epoch seconds of 0001-01-01 and 10000-01-01. Values outside this range convert to null.
CALENDAR_START_SECONDS = -62_135_596_800
CALENDAR_END_SECONDS = 253_402_300_800

# Uses unrolled digits and possessive quantifiers, which Java matches much faster than counted repetition.
ISO_TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,9}+)?+(?:Z|[+-]\d\d:\d\d)?+)?+\z"


def infer_epoch_unit(epoch: Column) -> Column:
    """Infer an epoch's unit from its magnitude: ``ns``, ``us``, ``ms`` or ``s``."""
    return (
        F.when(epoch > EPOCH_NANOS_THRESHOLD, "ns")
        .when(epoch > EPOCH_MICROS_THRESHOLD, "us")
        .when(epoch > EPOCH_MILLIS_THRESHOLD, "ms")
        .when(epoch.isNotNull(), "s")
    )


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert a 64-bit epoch in any unit to a timestamp, with microsecond precision and no overflow."""

    def to_micros(units_per_sec: int) -> Column:
        in_range = (epoch >= CALENDAR_START_SECONDS * units_per_sec) & (
            epoch < CALENDAR_END_SECONDS * units_per_sec
        )
        return F.when(in_range, epoch * (1_000_000 // units_per_sec))

    return F.timestamp_micros(
        F.when(epoch > EPOCH_NANOS_THRESHOLD, integer_divide(epoch, 1_000))
        .when(epoch > EPOCH_MICROS_THRESHOLD, to_micros(1_000_000))
        .when(epoch > EPOCH_MILLIS_THRESHOLD, to_micros(1_000))
        .otherwise(to_micros(1))
    )


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, without inferring the unit."""
    return F.when(
        (seconds >= CALENDAR_START_SECONDS) & (seconds < CALENDAR_END_SECONDS),
        seconds.cast("timestamp"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[( |T)HH:MM:SS[.fraction][Z|+HH:MM|-HH:MM]]``, returning null for anything else.

    The time defaults to midnight and the zone to UTC. Spark's cast validates the values but accepts
    many other formats, so the format is checked first.
    """
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), _cast_as_utc(text))


def null_if_out_of_range(timestamp: Column) -> Column:
    """Return ``timestamp`` if it falls in the years 1 to 9999, and null otherwise."""
    return F.when(
        F.unix_seconds(timestamp).between(
            CALENDAR_START_SECONDS, CALENDAR_END_SECONDS - 1
        ),
        timestamp,
    )


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    return F.when(_session_is_utc(), timestamp_ntz.cast("timestamp")).otherwise(
        _cast_as_utc(timestamp_ntz.cast("string"))
    )


def epoch_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp as days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def ceil_to_day(timestamp: Column) -> Column:
    """Return the first date that starts (00:00 UTC) at or after ``timestamp``."""
    return utc_date(F.timestamp_micros(F.unix_micros(timestamp) - 1)) + 1


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(F.lit(day)).cast("bigint") * SECONDS_PER_DAY)


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column) -> Column:
    """Return a sequential index for a date's month; consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day)


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``minutes``."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(minutes * 60)))


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add elapsed minutes to ``timestamp``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(minutes).cast("bigint") * 60_000_000
    )


def is_in_period(timestamp: Column, period: DateRange) -> Column:
    """Check whether a timestamp falls on a day in ``period``, in a form that supports predicate pushdown."""
    return (timestamp >= utc_midnight(period.first)) & (
        timestamp < utc_midnight(F.lit(period.last) + 1)
    )


def may_be_in_period(text: Column, period: DateRange) -> Column:
    """Build a cheap pushdown filter on raw timestamp strings that keeps every row matching ``is_in_period``.

    An epoch in any unit starts with the digits of its epoch seconds, and a zone offset shifts a date by
    less than a day, so each format maps to one lexicographic range. Padded strings sort before ``1``.
    """
    start_secs, end_secs = (
        (day - date(1970, 1, 1)).days * SECONDS_PER_DAY
        for day in (period.first, period.last)
    )
    end_secs += SECONDS_PER_DAY
    if not 10**9 <= start_secs < end_secs < 10**10:
        # Outside the years 2002 to 2285, epochs may differ in length and cannot be compared as strings.
        return F.lit(True)
    in_epoch_range = (text >= str(start_secs)) & (text < str(end_secs))
    in_date_range = (text >= str(period.first - timedelta(1))) & (
        text < str(period.last + timedelta(2))
    )
    return in_date_range | in_epoch_range | (text < "1")


def _session_is_utc() -> Column:
    """Check for a UTC session time zone. Constant-folded during planning, so UTC sessions skip zone handling."""
    return F.current_timezone().isin("UTC", "Etc/UTC", "GMT", "Z")


def _cast_as_utc(text: Column) -> Column:
    text_with_zone = (
        F.when(_session_is_utc(), text)
        .when(F.octet_length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-"), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return text_with_zone.try_cast("timestamp")
