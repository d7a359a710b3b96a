"""Column expressions for record dates and timestamps.

Record timestamps are in UTC. These expressions avoid Spark's datetime pattern parser and formatter,
which use the session time zone, so they return the same result in any session and never raise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    floor,
    length,
    lit,
    lpad,
    monthname,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    year,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Patterns for yyyyMMddHHmmss and yyyy-MM-dd. Year 0000 is rejected as an invalid calendar year.
_RECORD_TIME_PATTERN = r"\A(?!0000)[0-9]{8}(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _format_iso_date(text: Column) -> Column:
    return concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))


def cut_day(text: Column) -> Column:
    """Format the first eight characters as ``yyyy-MM-dd`` without validation; null if too short."""
    return when(length(text) >= 8, _format_iso_date(text))


def record_day(text: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` string to a date; null if invalid."""
    return when(
        text.rlike(_RECORD_TIME_PATTERN), _format_iso_date(text).try_cast("date")
    )


def record_time(text: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` string to a timestamp; null if invalid."""
    hours, minutes, seconds = (
        text.substr(start, 2).try_cast("int") for start in (9, 11, 13)
    )
    return day_start(record_day(text), hours * HOUR_SECONDS + minutes * 60 + seconds)


def iso_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string to a date; null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_start(day: Column, offset_seconds: Column | int = 0) -> Column:
    """Return the timestamp of midnight UTC on ``day``, plus ``offset_seconds``."""
    return timestamp_seconds(
        unix_date(day).cast("bigint") * DAY_SECONDS + offset_seconds
    )


def late_arrival_cutoff(day: Column, grace_hours: int) -> Column:
    """Return the earliest timestamp at which a record for ``day`` is considered late."""
    return day_start(day, DAY_SECONDS + grace_hours * HOUR_SECONDS)


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS).cast("int"))


def day_label(day: Column) -> Column:
    """Format a date as a timeline axis label, such as ``' 3 Feb 2020'``."""
    return concat(
        lpad(dayofmonth(day).cast("string"), 2, " "),
        lit(" "),
        monthname(day),
        lit(" "),
        lpad(year(day).cast("string"), 4, "0"),
    )
