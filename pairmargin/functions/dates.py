"""Extract UTC days and weeks from timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

_SECONDS_PER_DAY = 86_400
_FIRST_MONDAY = 4  # 1970-01-05, in days since the epoch


def utc_day(timestamp: Column) -> Column:
    """Return the UTC day of a timestamp, in days since the epoch."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(utc_day(timestamp))


def utc_week(timestamp: Column) -> Column:
    """Return the sequential week index of a timestamp. Weeks start on Monday at 00:00 UTC."""
    return floor((utc_day(timestamp) - _FIRST_MONDAY) / 7).cast("int")


def week_start(week: Column) -> Column:
    """Return the start date (Monday) for a ``utc_week`` index."""
    return date_from_unix_date(week * 7 + _FIRST_MONDAY)
