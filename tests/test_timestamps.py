"""Tests for timestamp parsing against hand-computed cases and a naive Python reference implementation."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot import DateRange
from earshot.functions import times
from earshot.functions.text import parse_digits
from earshot.operators.timestamps import (
    START,
    find_time_column,
    normalize_epochs,
    normalize_sessions,
    normalize_window,
)
from tests.compare import ordered_rows, rows

EPOCH = datetime(1970, 1, 1)
TIMESTAMP_PATTERN = re.compile(
    r" *(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):([0-5]\d))?)? *",
    re.ASCII,
)

# Synthetic inputs; those mapped to None are intentionally malformed.
PARSE_CASES = {
    "1754006400": datetime(2025, 8, 1),
    "1754006400123": datetime(2025, 8, 1, 0, 0, 0, 123_000),
    "1754006400123456": datetime(2025, 8, 1, 0, 0, 0, 123_456),
    "1754006400123456789": datetime(2025, 8, 1, 0, 0, 0, 123_456),
    "1000000000000": None,
    "1000000000001": datetime(2001, 9, 9, 1, 46, 40, 1_000),
    "253402300799": datetime(9999, 12, 31, 23, 59, 59),
    "253402300800": None,
    "9223372036854775807": datetime(2262, 4, 11, 23, 47, 16, 854_775),
    "9223372036854775808": None,
    "0000000000000000000000060": datetime(1970, 1, 1, 0, 1),
    "20250801": datetime(1970, 8, 23, 9, 13, 21),
    "2025-08-01": datetime(2025, 8, 1),
    " 2025-08-01T02:00:00+02:00 ": datetime(2025, 8, 1),
    "2025-08-01 00:00:00.999999999Z": datetime(2025, 8, 1, 0, 0, 0, 999_999),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-08-01T00:00:00-18:00": datetime(2025, 8, 1, 18),
    "2025-08-01T00:00:00-18:01": None,
    "1582-10-10": datetime(1582, 10, 10),
    "0001-01-01 00:00:00": datetime(1, 1, 1),
    "0001-01-01 00:00:00+00:01": None,
    "9999-12-31 23:59:59-00:01": None,
    "2025-02-29": None,
    "2025-08-01 24:00:00": None,
    "2025-08-01 23:59:60": None,
    "2025-08-01 10:00": None,
    "2025-08-01Z": None,
    "2025-08-01\n": None,
    "2025-08-01 10:00:00 UTC": None,
    "1754006400.5": None,
    "1754006400\n": None,
    "１７５４": None,
    "-5": None,
    "now": None,
    "": None,
}


def reference_parse_timestamp(text):
    try:
        if re.fullmatch("[0-9]+", text) and int(text) < 2**63:
            n = int(text)
            nanos = n * (
                1
                if n > 10**18
                else 10**3 if n > 10**15 else 10**6 if n > 10**12 else 10**9
            )
            return EPOCH + timedelta(microseconds=nanos // 1_000)
        if not (match := TIMESTAMP_PATTERN.fullmatch(text)):
            return None
        *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
        offset = timedelta(hours=int(hours), minutes=int(minutes))
        local_time = datetime(
            *map(int, datetime_parts), int(fraction.ljust(6, "0")[:6])
        )
        return (
            local_time + (offset if sign == "-" else -offset)
            if offset <= timedelta(hours=18)
            else None
        )
    except (ValueError, OverflowError):
        return None


def generate_fuzzed_timestamps(count):
    """Yield inputs from ``PARSE_CASES`` with characters randomly deleted, inserted or replaced."""
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice([case for case in PARSE_CASES if not case.startswith("0001")])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *"0123456789-+:.TZ \t\x00eL٣"])
                + text[pos + rng.randint(0, 1) :]
            )
        yield text


def parse_with_spark(spark, values, arrow_type=None):
    df = spark.createDataFrame(pa.table({"ts": pa.array(values, arrow_type)}))
    return [row[0] for row in ordered_rows(normalize_sessions(df).select(START))]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parses_known_cases(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    assert (
        dict(zip(PARSE_CASES, parse_with_spark(spark, list(PARSE_CASES))))
        == PARSE_CASES
    )


@pytest.mark.parametrize(
    ("zone", "ansi"), [("UTC", "true"), ("Asia/Kathmandu", "false")]
)
def test_fuzzed_timestamps_match_reference_parser(spark, configure, zone, ansi):
    configure({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    inputs = sorted(set(generate_fuzzed_timestamps(30_000)))
    assert {
        text: actual
        for text, actual in zip(inputs, parse_with_spark(spark, inputs))
        if actual != reference_parse_timestamp(text)
    } == {}


@pytest.mark.parametrize(
    ("first", "last"),
    [
        ("2025-08-01", "2025-08-01"),
        ("2025-07-01", "2025-07-31"),
        ("1970-01-01", "2001-09-09"),
    ],
)
def test_window_prefilter_keeps_all_rows_in_date_range(spark, first, last):
    boundary_cases = [
        "2025-07-31T06:00:00-18:00",
        "2025-08-02T17:59:59+18:00",
        "01754006400",
        "1754092799999",
    ]
    inputs = sorted(
        {*PARSE_CASES, *boundary_cases, *generate_fuzzed_timestamps(10_000)}
    )
    filtered_df = normalize_window(
        spark.createDataFrame(pa.table({"ts": inputs})), DateRange.of(first, last)
    )
    expected = [
        (text,)
        for text in inputs
        if (parsed := reference_parse_timestamp(text))
        and first <= str(parsed.date()) <= last
    ]
    assert rows(filtered_df.select("ts")) == expected


@pytest.mark.parametrize(
    ("value", "kind", "expected"),
    [
        (1_754_006_400, pa.int32(), datetime(2025, 8, 1)),
        (-1, pa.int64(), datetime(1969, 12, 31, 23, 59, 59)),
        (Decimal(1_754_006_400_000), pa.decimal128(20, 0), datetime(2025, 8, 1)),
        (Decimal(10**19), pa.decimal128(20, 0), None),
        (1_754_006_400.5, pa.float64(), datetime(2025, 8, 1, 0, 0, 0, 500_000)),
        (float("nan"), pa.float64(), None),
        (date(2025, 8, 1), pa.date32(), datetime(2025, 8, 1)),
    ],
)
def test_parses_numeric_and_date_columns(spark, configure, value, kind, expected):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert parse_with_spark(spark, [value, None], kind) == [expected, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_ntz_is_treated_as_utc_even_in_dst_gap(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    ntz_df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00.25' AS ts")
    assert rows(normalize_sessions(ntz_df).select(START)) == [
        (datetime(2025, 3, 9, 2, 30, 0, 250_000),)
    ]


def test_rejects_unsupported_time_column_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        normalize_sessions(spark.sql("SELECT true AS ts"))


def test_extreme_epoch_values_do_not_overflow(spark):
    extremes = [-(2**63), 10**12, 10**15, 10**18, 2**63 - 1]
    normalized_df = normalize_epochs(spark.createDataFrame(pa.table({"ts": extremes})))
    assert [
        (unit, timestamp and timestamp.year)
        for _, unit, timestamp in rows(normalized_df)
    ] == [
        ("s", None),
        ("s", None),
        ("ms", None),
        ("us", None),
        ("ns", 2262),
    ]


def test_finds_preferred_time_column_case_insensitively(spark):
    assert (
        find_time_column(spark.sql("SELECT 1 AS ts, 2 AS Started_At, 3 AS timestamp"))
        == "Started_At"
    )
    with pytest.raises(ValueError, match=r"found \['id'\]"):
        find_time_column(spark.range(1))


def test_parse_digits_accepts_only_in_range_digit_strings(spark):
    inputs = [
        "007",
        "2147483647",
        "2147483648",
        "+1",
        "1 ",
        " 1",
        "1 1",
        "1.",
        "1e3",
        "",
    ]
    parsed_df = spark.createDataFrame(pa.table({"text": inputs})).select(
        parse_digits(F.col("text"), "int")
    )
    assert [n for (n,) in ordered_rows(parsed_df)] == [7, 2**31 - 1] + [None] * 8


def test_rounds_pre_epoch_timestamps_to_day_and_window_boundaries(spark):
    timestamp = F.timestamp_micros(F.lit(-1))
    rounded = [
        times.utc_date(timestamp),
        times.ceil_to_day(timestamp),
        times.floor_to_minutes(timestamp, 5),
    ]
    assert rows(spark.range(1).select(*rounded)) == [
        (date(1969, 12, 31), date(1970, 1, 1), datetime(1969, 12, 31, 23, 55))
    ]
