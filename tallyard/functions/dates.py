"""Date and timestamp expressions. Dates are in UTC, regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(timestamp))


def is_after_day(timestamp_col: str, day: date) -> Column:
    """Check whether the timestamp's UTC date is after `day`, using a plain comparison for predicate pushdown."""
    return col(timestamp_col) >= utc_midnight(date_add(lit(day), 1))


def is_within_days(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether the timestamp's UTC date is between `start_date` and `end_date`, inclusive."""
    return (col(timestamp_col) >= utc_midnight(lit(start_date))) & ~is_after_day(
        timestamp_col, end_date
    )


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of full 24-hour periods between two timestamps."""
    micros = unix_micros(end) - unix_micros(start)
    return floor(micros / (SECONDS_PER_DAY * 1_000_000)).cast("int")
