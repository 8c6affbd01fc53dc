"""UTC date arithmetic, and timestamp parsing and formatting."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR, DAY = 3_600, 86_400

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

# Epoch values of at least this magnitude are treated as milliseconds rather than seconds.
_EPOCH_MILLIS_THRESHOLD = 10**12

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ](\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)({_TIMEZONE_PATTERN})?)?\z"
_EXPORT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d\.\d\d\dZ\z"


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index since the epoch of the period (e.g. hour or day) containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(periods_since_epoch(timestamp, HOUR), 24).cast("int")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_day(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(periods_since_epoch(timestamp, HOUR) * HOUR)


def week_start(day: Column) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(F.next_day(day, "Sun"), 7)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count the UTC day boundaries from ``start`` to ``end``: 23:59 to 00:01 is one day."""
    return periods_since_epoch(end, DAY) - periods_since_epoch(start, DAY)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries from ``start`` to ``end``: 05:59 to 06:00 is one hour."""
    return periods_since_epoch(end, HOUR) - periods_since_epoch(start, HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Count the second boundaries from ``start`` to ``end``: 00.900 to 01.100 is one second."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def seconds_elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time truncated to whole seconds: 00.900 to 01.100 is zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )


def parse_day(text: Column) -> Column:
    """Parse the leading YYYY-MM-DD as a date, or return null. Any time zone is ignored."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}"), F.substring(text, 1, 10).try_cast("date")
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp (UTC by default), truncated to milliseconds; null if invalid.

    Spark's cast is both too lenient (accepts ``now``, ``2024-1-5``) and too strict (rejects
    ``10:30Z``), so the string is validated and expanded to the full format before casting.
    """
    time_part = F.translate(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), ",", ".")
    padding = F.substr(F.lit("00:00:00"), F.length(time_part) + 1)
    zone = F.regexp_replace(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2), r"\A\z", "Z"
    )
    expanded = F.concat(F.substring(text, 1, 10), F.lit("T"), time_part, padding, zone)
    return F.when(
        text.rlike(_EXPORT_TIMESTAMP_PATTERN), text.try_cast("timestamp")
    ).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        _from_millis(F.unix_millis(expanded.try_cast("timestamp"))),
    )


def from_epoch(number: Column) -> Column:
    """Convert integer epoch seconds or milliseconds to a timestamp, floored to the second."""
    is_seconds = number.between(
        1 - _EPOCH_MILLIS_THRESHOLD, _EPOCH_MILLIS_THRESHOLD - 1
    )
    floored = F.try_subtract(number, F.pmod(number, 1000))
    return _from_millis(
        F.when(is_seconds, F.try_multiply(number, F.lit(1000))).otherwise(floored)
    )


def _from_millis(millis: Column) -> Column:
    is_in_range = millis.between(_FIRST_SECOND * 1000, _LAST_SECOND * 1000 + 999)
    return F.timestamp_millis(F.when(is_in_range, millis))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def from_utc_ntz(column_name: str) -> Column:
    """Invert :func:`to_utc_ntz` via a string, as a direct cast would use the session time zone."""
    return F.concat(F.col(column_name).cast("string"), F.lit("Z")).cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. 2024-01-30T06:00:00.000Z."""
    # Casting drops trailing zeros from fractional seconds, so add one microsecond to preserve them.
    padded = F.timestamp_micros(F.unix_millis(timestamp) * 1000 + 1)
    formatted = F.substring(to_utc_ntz(padded).cast("string"), 1, 23)
    return F.concat(F.overlay(formatted, F.lit("T"), 11), F.lit("Z"))


def instant_of(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime, regardless of local time zone."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)
