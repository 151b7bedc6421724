"""Calendar truncation for timezone-naive timestamps stored in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def truncate_to_period(timestamp_col: str, period: str) -> Column:
    """Return the first day of the timestamp's 'month' or 'quarter', regardless of the session time zone."""
    return F.trunc(truncate_to_day(timestamp_col), period)
