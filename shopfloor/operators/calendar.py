"""The business calendar: working days and how far into its month and year a day is.

A working day is Monday to Friday and not a listed holiday.  The calendar has
one row per day of a range, so it is small and bounded by its range (a century
is 36,525 rows); windows over it may be unpartitioned and it may be broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import is_weekend, weekday_name

DEFAULT_START = "2016-01-01"
DEFAULT_END = "2017-12-31"


def holiday_dates(holidays: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct holiday dates (repeated holiday rows count once), optionally within a range."""
    days = holidays.select(F.col("holiday_date").alias("date")).where(F.col("date").isNotNull())
    if start is not None:
        days = days.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        days = days.where(F.col("date") <= F.lit(end).cast("date"))
    return days.distinct()


def business_calendar(holidays: DataFrame, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Columns ``date, weekday_name, is_holiday, is_working``.  Raises when
    ``start`` is after ``end``.
    """
    if _dt.date.fromisoformat(start) > _dt.date.fromisoformat(end):
        raise ValueError(f"calendar start {start} is after its end {end}")
    spark = holidays.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    return calendar_of_days(days, holidays, start, end)


def calendar_of_days(days: DataFrame, holidays: DataFrame, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Calendar columns for an arbitrary DataFrame of distinct ``date`` values."""
    hol = holiday_dates(holidays, start, end).withColumn("is_holiday", F.lit(True))
    return (
        days.join(F.broadcast(hol), "date", "left")
        .select(
            "date",
            weekday_name("date").alias("weekday_name"),
            F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"),
        )
        .withColumn("is_working", ~is_weekend("date") & ~F.col("is_holiday"))
    )


def calendar_for_years(years: DataFrame, holidays: DataFrame, year_col: str = "year") -> DataFrame:
    """Whole-year calendar for the distinct years in ``years`` (bounded by 366 rows a year)."""
    y = F.col(year_col)
    days = years.select(y.alias("_y")).where(F.col("_y").isNotNull()).distinct().select(
        F.explode(F.sequence(F.make_date(F.col("_y"), F.lit(1), F.lit(1)),
                             F.make_date(F.col("_y"), F.lit(12), F.lit(31)))).alias("date"))
    return calendar_of_days(days, holidays)


def working_day_index(calendar: DataFrame) -> DataFrame:
    """``(date, ordinal)``: every working day numbered from 1 in date order."""
    return (
        calendar.where("is_working")
        .select("date", F.row_number().over(Window.orderBy("date")).cast("bigint").alias("ordinal"))
    )


def working_day_progress(calendar: DataFrame) -> DataFrame:
    """Working days elapsed (the day included) and remaining, for month and year.

    Columns ``date, month_elapsed, month_remaining, year_elapsed,
    year_remaining``.  Needs whole months and years to count remaining days right.
    """
    work = F.col("is_working").cast("bigint")
    month = Window.partitionBy(F.trunc("date", "month"))
    year = Window.partitionBy(F.year("date"))
    running = Window.unboundedPreceding
    m_el = F.sum(work).over(month.orderBy("date").rowsBetween(running, 0))
    y_el = F.sum(work).over(year.orderBy("date").rowsBetween(running, 0))
    return calendar.select(
        "date",
        m_el.alias("month_elapsed"),
        (F.sum(work).over(month) - m_el).alias("month_remaining"),
        y_el.alias("year_elapsed"),
        (F.sum(work).over(year) - y_el).alias("year_remaining"),
    )
