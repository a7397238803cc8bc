"""Dates from epoch seconds, independent of the session time zone."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(epoch_seconds: Column | str) -> Column:
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def date_id(date: Column) -> Column:
    """yyyyMMdd text of a date."""
    return F.date_format(date, "yyyyMMdd")


def sunday_week(date: Column) -> Column:
    """Week of year starting on Sundays: 0 before the year's first Sunday."""
    return F.floor((F.dayofyear(date) + 7 - F.dayofweek(date)) / 7).cast("int")
