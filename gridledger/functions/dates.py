"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(day: Column) -> Column:
    """First day of the day's month, as a date (NULL stays NULL)."""
    return F.trunc(day, "month")


def prior_day(run_ts: Column) -> Column:
    """The calendar day before a run's start: the feed's default request day."""
    return F.date_sub(F.to_date(run_ts), 1)


def ntz_as_utc_micros(ts_ntz: Column) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_diff("MICROSECOND", epoch, ts_ntz)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

