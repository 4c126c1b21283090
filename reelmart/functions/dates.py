"""Date keys and durations. Timestamps are timezone-naive, and results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions import ColumnOrName, as_column


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as a YYYYMM integer, or null for null input."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as a YYYYMMDD integer, or null for null input."""
    return month_key(timestamp) * 100 + F.dayofmonth(timestamp)


def calendar_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(end, start)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, floored so that minus one hour gives -1."""
    day_diff = calendar_days(start, end)
    is_last_day_partial = as_column(end) - as_column(start) < F.make_dt_interval(
        day_diff
    )
    return day_diff - is_last_day_partial.cast("int")


def elapsed_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole minutes from ``start`` to a later ``end``."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("bigint")


def days_overdue(days_rented: ColumnOrName, days_allowed: ColumnOrName) -> Column:
    """Return the number of days overdue, clamped at 0, or null if ``days_rented`` is null."""
    excess_days = as_column(days_rented) - as_column(days_allowed)
    return F.when(excess_days < 0, 0).otherwise(excess_days)
