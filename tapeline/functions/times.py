"""Timestamp arithmetic, formatting and parsing."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    date_format,
    lit,
    pmod,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    when,
)

from tapeline.functions.values import as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Format of window bounds in advice and advisories.
BOUND_FORMAT = "yyyy-MM-dd HH:mm:ss"
BOUND_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``. Negative values round toward negative infinity."""
    return number - pmod(number, lit(step))


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``step``."""
    return timestamp_micros(floor_to_multiple(unix_micros(timestamp), micros(step)))


def add_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``, avoiding the calendar lookup overhead of interval arithmetic."""
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def format_bound(timestamp: Column | str) -> Column:
    return date_format(timestamp, BOUND_FORMAT)


def parse_bound(text: Column | str) -> Column:
    """Parse a window bound, returning null unless it exactly matches the format of :func:`format_bound`."""
    return when(
        as_column(text).rlike(BOUND_PATTERN), try_to_timestamp(text, lit(BOUND_FORMAT))
    )


def processing_millis() -> Column:
    """Return the processing time in epoch milliseconds, evaluated once per query or micro-batch."""
    return unix_millis(current_timestamp())


def ingestion_time(arrival_time: Column | str, clock: Column | None = None) -> Column:
    """Parse an arrival time (timestamp or ISO string), falling back to ``clock`` (default: now) if null or invalid."""
    return coalesce(
        as_column(arrival_time).try_cast("timestamp"),
        current_timestamp() if clock is None else clock,
    )
