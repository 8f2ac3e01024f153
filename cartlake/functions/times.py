"""Helpers for timezone-naive timestamps (TIMESTAMP_NTZ).

`date_format`, `date_trunc` and `timestampdiff` convert through the session time zone and shift timestamps
that fall in a daylight saving gap, so these helpers use casts and intervals instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_diff,
    expr,
    hour,
    lit,
    make_dt_interval,
    raise_error,
    substring,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?\z"


def parse_exact_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd[( |T)HH:mm:ss[.fraction]]`, truncating to microseconds. Return null for any other input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_formatted_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp with a Spark datetime pattern such as `dd/MM/yyyy HH:mm`. Return null if parsing fails."""
    micros = unix_micros(try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X")))
    timestamp = (
        expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 MICROSECOND") * micros
    )
    return when(year(timestamp).between(1, 9999), timestamp)


def parse_time(
    text: Column | str, *, strict: bool = False, formats: Sequence[str] = ()
) -> Column:
    """Parse a timestamp in the default format or one of `formats`, ignoring leading and trailing spaces.

    Unparseable values become null, or fail the job if `strict` is set.
    """
    trimmed = trim(text)
    parsed = parse_exact_time(trimmed)
    for pattern in formats:
        parsed = coalesce(parsed, parse_formatted_time(trimmed, pattern))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("unreadable time: "), trimmed))
    return when(trimmed.isNotNull(), coalesce(parsed, parse_error))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, dropping fractional seconds."""
    return substring(timestamp.cast("string"), 1, 19)


def format_month_partition(timestamp: Column) -> Column:
    """Format a timestamp as a `yyyy-MM` partition value, or `unknown` if it is null."""
    return coalesce(substring(timestamp.cast("string"), 1, 7), lit("unknown"))


def days_between(end: Column, start: Column) -> Column:
    """Count calendar days from `start` to `end`: 23:59 to 00:01 the next day is one day."""
    return date_diff(end.cast("date"), start.cast("date"))


def seconds_between(end: Column, start: Column) -> Column:
    """Return the time from `start` to `end`, truncated to whole seconds."""
    return (end - start).cast("long")


def to_whole_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since 0001-01-01 00:00:00, dropping fractional seconds."""
    return seconds_between(timestamp, expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"))


def add_hours(timestamp: Column, hours: int) -> Column:
    """Add `hours` to a timestamp using wall-clock arithmetic."""
    return timestamp + make_dt_interval(hours=lit(hours))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return trunc(timestamp.cast("date"), "month")
