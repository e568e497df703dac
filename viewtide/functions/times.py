"""Epoch-based time arithmetic, so results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    format_string,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from viewtide.functions.columns import ColumnOrName, as_column, integer_divide

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The last millisecond of the year 9999.
LAST_VALID_MS = 253_402_300_799_999


def to_millis(duration: timedelta) -> int:
    return duration // MILLISECOND


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_millis(duration)} milliseconds"


def is_valid_time(epoch_ms: ColumnOrName) -> Column:
    """Return whether epoch milliseconds fall within the years 1970 to 9999."""
    return as_column(epoch_ms).between(0, LAST_VALID_MS)


def from_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the valid range."""
    return when(is_valid_time(epoch_ms), timestamp_millis(epoch_ms))


def shift_timestamp(
    timestamp: ColumnOrName, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(to_micros(duration)).cast("long") * multiplier
    )


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned ``[start, end)`` bucket of the given width containing the timestamp."""
    return integer_divide(unix_micros(window_start(timestamp, width)), to_micros(width))


def time_bucket_start(bucket_index: ColumnOrName, width: timedelta) -> Column:
    return timestamp_micros(as_column(bucket_index) * to_micros(width))


def window_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def window_end(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned window containing the timestamp."""
    return shift_timestamp(window_start(timestamp, width), width)


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def date_hour(timestamp: ColumnOrName) -> Column:
    """Format the UTC hour as ``yyyy-MM-dd-HH``, the key used to store the per-minute history."""
    return concat(
        utc_day(timestamp).cast("string"),
        lit("-"),
        _format_time_part(timestamp, HOUR, 24),
    )


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC with no zone suffix. Include six-digit microseconds only if nonzero."""
    microseconds = pmod(unix_micros(timestamp), lit(to_micros(SECOND)))
    time_parts = [
        _format_time_part(timestamp, unit, modulus)
        for unit, modulus in ((HOUR, 24), (MINUTE, 60), (SECOND, 60))
    ]
    return concat(
        utc_day(timestamp).cast("string"),
        lit("T"),
        concat_ws(":", *time_parts),
        when(microseconds > 0, format_string(".%06d", microseconds)).otherwise(""),
    )


def _format_time_part(timestamp: ColumnOrName, unit: timedelta, modulus: int) -> Column:
    return lpad(pmod(time_bucket(timestamp, unit), lit(modulus)).cast("string"), 2, "0")
