"""Calendar expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(date: str | Column) -> Column:
    """Last day of the date's month: the key of every monthly report row."""
    return F.last_day(F.col(date) if isinstance(date, str) else date)


def month_index(date: str | Column) -> Column:
    """``year * 12 + month``: months as integers, so earlier/later is a plain comparison."""
    c = F.col(date) if isinstance(date, str) else date
    return F.year(c) * 12 + F.month(c)


def is_weekend(date: str | Column) -> Column:
    """Saturday or Sunday."""
    c = F.col(date) if isinstance(date, str) else date
    return F.dayofweek(c).isin(1, 7)


def weekday_name(date: str | Column) -> Column:
    """Full English weekday name, Monday ... Sunday."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_format(c, "EEEE")
