"""Strict parsing of exported dates and timestamps, always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    unix_date,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    # The regex enforces the format; the cast ignores padding and any time component, and rejects invalid dates.
    return when(text.rlike(rf"\A[ \t]*{pattern}[ \t]*\z"), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return _parse_date_if_matches(text, _DATE_PATTERN)


def parse_date_of_time(text: Column) -> Column:
    """Parse the date from a yyyy-MM-dd HH:mm:ss string with optional fractional seconds; null if invalid."""
    return _parse_date_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def parse_seconds_of_day(text: Column) -> Column:
    """Return whole seconds since midnight for a timestamp string that `parse_date_of_time` accepts."""
    timestamp = text.try_cast("timestamp_ntz")
    return (timestamp - timestamp.cast("date").cast("timestamp_ntz")).cast("long")


def midnight_epoch(date: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date).cast("long") * SECONDS_PER_DAY


def utc_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch / SECONDS_PER_DAY).cast("int"))


def utc_day_of_month(epoch: Column) -> Column:
    """Extract the UTC day of month from epoch seconds."""
    return dayofmonth(utc_date(epoch))
