"""UTC timestamp and date expressions.

All calculations use epoch seconds, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

HOUR = 3_600
DAY = 24 * HOUR

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range warehouses accept.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_seconds(millis: Column | str) -> Column:
    """Convert epoch milliseconds to seconds, truncating toward zero."""
    return call_function("div", millis, lit(1000))


def epoch_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a second-precision timestamp; null outside years 1 to 9999."""
    seconds = epoch_seconds(millis)
    return timestamp_seconds(
        when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    )


def epoch_date(millis: Column | str) -> Column:
    """Return the UTC date of :func:`epoch_timestamp`."""
    return utc_date(epoch_timestamp(millis))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on a date. Comparisons against it support Parquet predicate pushdown."""
    midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return timestamp_seconds(lit(int(midnight.timestamp())))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)
