"""UTC timestamp expressions. They operate on instants, so they are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    rlike,
    timestamp_micros,
    timestamp_millis,
    trim,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from emberline.rules import UTC_TIME_PATTERN

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?"


def to_micros(duration: timedelta) -> int:
    """Return a duration in whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def subtract_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Subtract ``duration`` from ``timestamp``."""
    return add_duration(timestamp, -duration)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``; a day is always 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def time_of_day(timestamp: Column | str, millis: bool = False) -> Column:
    """Format the UTC time of day as ``07:08:09``, or ``07:08:09.040`` with ``millis``."""
    micros_since_midnight = pmod(unix_micros(timestamp), lit(to_micros(DAY)))

    def format_part(unit: timedelta, modulus: int, width: int) -> Column:
        return lpad(
            (floor(micros_since_midnight / to_micros(unit)) % modulus).cast("string"),
            width,
            "0",
        )

    hms = concat(
        format_part(HOUR, 24, 2),
        lit(":"),
        format_part(MINUTE, 60, 2),
        lit(":"),
        format_part(SECOND, 60, 2),
    )
    return concat(hms, lit("."), format_part(MILLISECOND, 1000, 3)) if millis else hms


def format_iso_millis(timestamp: Column | str) -> Column:
    """Format a timestamp in the device format, ``2025-03-06T07:08:09.120Z``, truncated to milliseconds."""
    return concat(
        utc_date(timestamp).cast("string"),
        lit("T"),
        time_of_day(timestamp, millis=True),
        lit("Z"),
    )


def parse_device_time(text: Column | str, pattern: str = UTC_TIME_PATTERN) -> Column:
    """Parse a valid ISO timestamp that fully matches ``pattern``; return null otherwise.

    The pattern must require a time zone. The default requires a trailing Z, after 1 to 3 fractional digits.
    """
    return when(
        rlike(text, lit(rf"^(?:{pattern})\z")), upper(text).try_cast("timestamp")
    )


def parse_any_time(text: Column | str) -> Column:
    """Parse a timestamp in an unambiguous format, truncated to milliseconds; return null otherwise.

    Accepts 13-digit epoch milliseconds and ISO timestamps with optional fractional seconds and
    with Z, an offset or no time zone (treated as UTC). Surrounding spaces are ignored.
    """
    normalized = upper(trim(text))
    timestamp = (
        when(
            normalized.rlike(r"^\d{13}\z"),
            timestamp_millis(normalized.try_cast("bigint")),
        )
        .when(
            normalized.rlike(_ISO_TIMESTAMP_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"),
            normalized.try_cast("timestamp"),
        )
        .when(
            normalized.rlike(_ISO_TIMESTAMP_PATTERN + r"\z"),
            concat(normalized, lit("Z")).try_cast("timestamp"),
        )
    )
    return floor_time(timestamp, MILLISECOND)
