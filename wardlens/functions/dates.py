"""Date and time expressions for wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    substring_index,
    timestamp_add,
    timestamp_diff,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

MICROSECONDS_PER_HOUR = 3_600e6


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return timestamp_diff("MICROSECOND", start, end) / MICROSECONDS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed 24-hour days, rounded down: 23:00 to 01:00 gives 0, and minus two hours gives -1."""
    return floor(hours_between(start, end) / 24)


def year_month(column: str) -> Column:
    """Format a timestamp column as ``yyyy-MM``."""
    return substring_index(col(column).cast("date").cast("string"), "-", 2)


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse text in ISO format or the datetime ``pattern`` as ``timestamp_ntz``, returning null if invalid."""
    text = trim(text)
    is_iso = text.rlike(
        r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?\z"
    )
    # Parse as UTC to avoid daylight saving time gaps.
    utc_ts = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    local_ts = timestamp_add(
        "MICROSECOND", unix_micros(utc_ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    return when(is_iso, text.try_cast("timestamp_ntz")).otherwise(local_ts)
