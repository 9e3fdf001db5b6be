"""Conversions between epoch values, timestamps, local times (``TIMESTAMP_NTZ``) and dates.

None of these expressions depends on the session or system time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from rollbook.functions import as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Bounds in epoch seconds: the years 1000 to 9999, and the signed 32-bit range.
STORABLE_EPOCH_RANGE = (-30_610_224_000, 253_402_300_799)
INT32_EPOCH_RANGE = (-(2**31), 2**31 - 1)


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_to_datetime(
    seconds: Column | str,
    zone: str = "UTC",
    valid_range: tuple[int, int] = STORABLE_EPOCH_RANGE,
) -> Column:
    """Convert epoch seconds to local time in ``zone``; null outside ``valid_range``. Zero is not treated as missing."""
    seconds = as_column(seconds)
    utc_time = timestamp_add(
        "SECOND", when(seconds.between(*valid_range), seconds), _epoch_ntz()
    )
    return (
        utc_time if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_time)
    )


def epoch_to_storable_datetime(seconds: Column | str, zone: str = "UTC") -> Column:
    """Convert epoch seconds to local time in ``zone``; null if the local time is outside the years 1000 to 9999."""
    if zone == "UTC":
        return epoch_to_datetime(seconds)
    local_time = epoch_to_datetime(
        seconds,
        zone,
        (STORABLE_EPOCH_RANGE[0] - 86_400, STORABLE_EPOCH_RANGE[1] + 86_400),
    )
    return when(year(local_time).between(1000, 9999), local_time)


def format_epoch(
    seconds: Column | str,
    zone: str = "UTC",
    valid_range: tuple[int, int] = STORABLE_EPOCH_RANGE,
) -> Column:
    """Format epoch seconds as a string such as ``2025-03-03 14:05:09``, in ``zone``."""
    # ``date_format`` would shift times that fall in a daylight saving gap of the session time zone.
    return epoch_to_datetime(seconds, zone, valid_range).cast("string")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch_ntz())


def from_utc_ntz(timestamp_ntz: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to a timestamp."""
    return concat(as_column(timestamp_ntz).cast("string"), lit("Z")).cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def start_of_day(day: Column) -> Column:
    """Return midnight UTC of a date as a timestamp. Unlike ``utc_date``, this allows predicate pushdown."""
    return timestamp_seconds(unix_date(day).cast("bigint") * 86_400)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour days between two timestamps, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    floored_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return call_function("div", floored_micros, lit(MICROS_PER_DAY)).cast("int")


def load_timestamp(timestamp: datetime | str) -> Column:
    """Return a timestamp literal, so all rows of a load share one value. Naive input is treated as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def from_micros(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` to a UTC datetime. Collected timestamps would use the system time zone."""
    return EPOCH + timedelta(microseconds=micros)
