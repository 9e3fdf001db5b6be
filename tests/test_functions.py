"""Test the timestamp and grade column functions."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, unix_micros

from rollbook.functions import times
from rollbook.functions.values import (
    grade_to_double,
    greatest_strict,
    safe_mean,
    grade_to_decimal,
)
from tests.support import march, collect_rows


@pytest.fixture
def value_of(spark):
    return lambda expression: collect_rows(spark.range(1).select(expression))[0][0]


@pytest.mark.parametrize(
    ("seconds", "zone", "text"),
    [
        (0, "UTC", "1970-01-01 00:00:00"),
        (0, "America/Sao_Paulo", "1969-12-31 21:00:00"),
        (1541300399, "America/Sao_Paulo", "2018-11-03 23:59:59"),
        (1541300400, "America/Sao_Paulo", "2018-11-04 01:00:00"),
        (1741487400, "UTC", "2025-03-09 02:30:00"),
        (-30610224000, "UTC", "1000-01-01 00:00:00"),
        (253402300799, "UTC", "9999-12-31 23:59:59"),
        (253402300800, "UTC", None),
        (2**63 - 1, "UTC", None),
        (None, "UTC", None),
    ],
)
def test_converts_epoch_seconds_to_local_datetime(value_of, seconds, zone, text):
    epoch_col = lit(seconds).cast("bigint")
    assert value_of(times.format_epoch(epoch_col, zone)) == text
    assert value_of(times.epoch_to_datetime(epoch_col, zone)) == (
        text and datetime.fromisoformat(text)
    )


@pytest.mark.parametrize(
    "instant",
    [march(9, 9000.5), march(1), datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)],
)
def test_timestamp_conversions_use_utc(value_of, instant):
    timestamp_col = times.load_timestamp(instant)
    assert value_of(times.utc_date(timestamp_col)) == date(
        instant.year, instant.month, instant.day
    )
    assert value_of(
        times.start_of_day(times.utc_date(timestamp_col))
    ) == datetime.combine(instant, time(), UTC)
    assert value_of(times.to_utc_ntz(timestamp_col)) == instant.replace(tzinfo=None)
    assert value_of(times.from_utc_ntz(times.to_utc_ntz(timestamp_col))) == instant
    assert times.from_micros(value_of(unix_micros(timestamp_col))) == instant


def test_naive_timestamp_defaults_to_utc(value_of):
    assert value_of(times.load_timestamp("2025-03-09 03:00:00")) == march(9, 10800)
    assert value_of(times.load_timestamp("2025-03-09 00:00:00-03:00")) == march(
        9, 10800
    )


@pytest.mark.parametrize(
    ("seconds", "days"), [(86399.999999, 0), (86400, 1), (-0.000001, -1)]
)
def test_whole_days_between_rounds_down(value_of, seconds, days):
    assert (
        value_of(times.whole_days_between(lit(march(9)), lit(march(9, seconds))))
        == days
    )


@pytest.mark.parametrize(
    ("given", "stored"),
    [
        ("85.555", "85.56"),
        ("-2.505", "-2.51"),
        ("999.99499", "999.99"),
        ("999.995", None),
    ],
)
def test_grade_to_decimal_rounds_half_away_from_zero(value_of, given, stored):
    assert value_of(grade_to_decimal(lit(Decimal(given)))) == (
        stored and Decimal(stored)
    )


def test_grade_to_double_and_safe_mean(value_of):
    assert value_of(grade_to_double(lit(Decimal("7.50")))) == 7.5
    assert value_of(safe_mean(lit(Decimal("1.00")), lit(3))) == 1 / 3
    assert value_of(safe_mean(lit(0), lit(0))) is None


@pytest.mark.parametrize(
    ("first", "second", "expected"), [(1, 2, 2), (1, None, None), (None, 2, None)]
)
def test_greatest_strict(value_of, first, second, expected):
    assert value_of(greatest_strict(lit(first), lit(second))) == expected
