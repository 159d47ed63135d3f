"""Helpers for local timestamps and ``yyyyMMdd`` load labels.

Timestamps are ``timestamp_ntz`` throughout. Nothing here uses the session time zone, where a
daylight saving gap could shift a value.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    lit,
    regexp_replace,
    sequence,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)
_LABEL_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"


def timestamp_ntz_lit(value: date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed number of seconds from ``start`` to ``end``, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def to_local_time(timestamp: Column, time_zone: str) -> Column:
    """Convert a ``timestamp`` to a local ``timestamp_ntz`` in ``time_zone``."""
    utc_time = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_lit(EPOCH)
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)


def from_local_time(local_time: Column, time_zone: str) -> Column:
    """Convert a local ``timestamp_ntz`` in ``time_zone`` to a ``timestamp``."""
    utc_time = convert_timezone(lit(time_zone), lit("UTC"), local_time)
    return timestamp_seconds(seconds_between(timestamp_ntz_lit(EPOCH), utc_time))


def load_label(day: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` load label."""
    return date_format(day, "yyyyMMdd")


def parse_load_date(label: Column) -> Column:
    """Parse a load label, returning null unless it is a valid ``yyyyMMdd`` date."""
    iso_date = regexp_replace(label, _LABEL_PATTERN, "$1-$2-$3")
    return when(label.rlike(_LABEL_PATTERN), iso_date.try_cast("date"))


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if ``start`` is later."""
    return when(start <= end, sequence(start, end))
