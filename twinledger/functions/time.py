"""Helpers for ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, make_dt_interval


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(col_name: str) -> Column:
    """Truncate a date or timestamp column to midnight."""
    return col(col_name).cast("date").cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return make_dt_interval(hours=lit(hours))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds between two timestamp columns, including fractional seconds."""
    return (col(end_col) - col(start_col)).cast("decimal(20,6)").cast("double")
