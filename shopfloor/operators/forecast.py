"""Daily store sales, period-to-date figures and working-day run-rate forecasts.

A run rate extrapolates what a store sold so far in a period over the working
days still left in it: ``to_date * remaining / elapsed``.  The forecast for the
period end is the actual to date plus that run rate.

Scale: order lines are summed per order once (exactly, as decimals), joined to
orders on ``order_id`` and summed per ``(date, store_id)`` before the store names
are attached; every window afterwards runs over one row per store and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import div_half_away, month_index, round_whole
from shopfloor.operators.calendar import calendar_for_years, working_day_progress
from shopfloor.operators.orders import COMPLETED, distinct_lines, with_line_amount


def order_line_sums(lines: DataFrame, dealt: bool = False) -> DataFrame:
    """``(order_id, line_sum)``: exact, unrounded net amount of each order's lines.

    ``dealt`` says that a large table of lines is already dealt out by order.
    """
    return (
        with_line_amount(distinct_lines(lines, dealt))
        .groupBy("order_id").agg(F.sum("line_amount").alias("line_sum"))
    )


def daily_store_sales(orders: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """``(date, store, amount, completed_amount)`` per order date and store **name**.

    ``amount`` covers all statuses, ``completed_amount`` status 4 only; both are
    exact line sums rounded half away from zero, NULL when no line contributes.
    Stores sharing a name merge; unknown stores form the NULL store.  Orders
    repeated under one ``order_id`` (gap clones) count once per row.
    """
    completed = F.col("order_status") == COMPLETED
    per_store_day = (
        orders.select("order_id", "order_date", "store_id", "order_status")
        .join(order_line_sums(lines), "order_id", "left")
        .groupBy("order_date", "store_id")
        .agg(F.sum("line_sum").alias("all_sum"),
             F.sum(F.when(completed, F.col("line_sum"))).alias("completed_sum"))
    )
    names = stores.select("store_id", F.col("store_name").alias("store"))
    return (
        per_store_day.join(names, "store_id", "left")
        .groupBy(F.col("order_date").alias("date"), "store")
        .agg(round_whole(F.sum("all_sum")).alias("amount"),
             round_whole(F.sum("completed_sum")).alias("completed_amount"))
    )


def monthly_store_sales(daily: DataFrame) -> DataFrame:
    """Monthly sums of the rounded daily store figures."""
    return (
        daily.groupBy(F.last_day("date").alias("month"), "store")
        .agg(F.sum("amount").alias("amount"), F.sum("completed_amount").alias("completed_amount"))
    )


def period_to_date(daily: DataFrame, before: str | None = None) -> DataFrame:
    """Adds running ``mtd`` and ``ytd`` completed sales per store, for dates before ``before``."""
    if before is not None:
        daily = daily.where(F.col("date") < F.lit(before).cast("date"))
    running = (Window.unboundedPreceding, 0)
    by_month = Window.partitionBy("store", F.trunc("date", "month")).orderBy("date").rowsBetween(*running)
    by_year = Window.partitionBy("store", F.year("date")).orderBy("date").rowsBetween(*running)
    return (
        daily.withColumn("mtd", F.sum("completed_amount").over(by_month))
        .withColumn("ytd", F.sum("completed_amount").over(by_year))
    )


def latest_snapshot(to_date: DataFrame, keys: tuple[str, ...] = ("store",), date: str = "date") -> DataFrame:
    """Each key's last row, so stores can have different as-of dates."""
    w = Window.partitionBy(*keys)
    return (
        to_date.withColumn("_last", F.max(date).over(w))
        .where(F.col(date) == F.col("_last"))
        .drop("_last")
    )


def attach_progress(snapshot: DataFrame, progress: DataFrame, date: str = "as_of_date",
                    how: str = "inner") -> DataFrame:
    """Joins working-day progress on the snapshot date (the calendar side is broadcast:
    it has one row per day)."""
    p = progress.withColumnRenamed("date", date)
    return snapshot.join(F.broadcast(p), date, how)


def run_rate(to_date: str, remaining: str, elapsed: str):
    """Whole-unit run rate ``to_date * remaining / elapsed``; NULL without to-date or elapsed days."""
    return div_half_away(F.col(to_date) * F.col(remaining), F.col(elapsed))


def store_snapshots(daily: DataFrame, before: str) -> DataFrame:
    """``(store, as_of_date, mtd, ytd)``: each store's last order day before ``before``."""
    return (
        latest_snapshot(period_to_date(daily, before))
        .select("store", F.col("date").alias("as_of_date"), "mtd", "ytd")
    )


def _years(dates: DataFrame | None, fallback: DataFrame, col: str) -> DataFrame:
    source = dates if dates is not None else fallback.select(F.col(col).alias("date"))
    return source.select(F.year("date").alias("year")).where(F.col("year").isNotNull()).distinct()


def run_rate_forecast(daily: DataFrame, holidays: DataFrame, before: str,
                      dates: DataFrame | None = None) -> DataFrame:
    """Month-end and year-end forecasts per store, as of its last order day before ``before``.

    Working days are counted on a whole-year calendar built for the years of
    ``dates`` (a cheap one-column ``date`` source such as the feed's order
    dates; by default the daily figures themselves), so no store is dropped for
    lying outside a fixed range.
    """
    snap = store_snapshots(daily, before)
    progress = working_day_progress(calendar_for_years(_years(dates, snap, "as_of_date"), holidays))
    rated = attach_progress(snap, progress, how="left")
    m_rate = run_rate("mtd", "month_remaining", "month_elapsed")
    y_rate = run_rate("ytd", "year_remaining", "year_elapsed")
    return rated.select(
        "as_of_date", "store",
        F.col("mtd").alias("month_actual"), m_rate.alias("month_run_rate"),
        (F.col("mtd") + m_rate).alias("month_forecast"),
        F.col("ytd").alias("year_actual"), y_rate.alias("year_run_rate"),
        (F.col("ytd") + y_rate).alias("year_forecast"),
    )


def backtest_rows(daily: DataFrame, holidays: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per store order day: month-to-date completed sales, the month's total and working days.

    Columns ``store, date, mtd, month_total, month_elapsed, month_remaining``.
    Working days come from a whole-year calendar for the years of ``dates``
    (default: the daily figures' own dates).
    """
    month_start = F.trunc("date", "month")
    running = Window.partitionBy("store", month_start).orderBy("date") \
        .rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("store", month_start)
    with_mtd = daily.select(
        "store", "date",
        F.sum("completed_amount").over(running).alias("mtd"),
        F.sum("completed_amount").over(whole).alias("month_total"),
    )
    progress = working_day_progress(calendar_for_years(_years(dates, daily, "date"), holidays))
    return with_mtd.join(F.broadcast(progress.select("date", "month_elapsed", "month_remaining")),
                         "date", "left")


def run_rate_backtest(daily: DataFrame, holidays: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """The month-end forecast made on every store order day, against the month's actual total."""
    rated = backtest_rows(daily, holidays, dates)
    forecast = F.col("mtd") + run_rate("mtd", "month_remaining", "month_elapsed")
    return rated.select(
        "store", "date", forecast.alias("month_forecast"), "month_total",
        (forecast - F.col("month_total")).alias("error"),
    )


LOOK_BACK = 24    # months whose errors tell how wide a range has to be
TAIL = 0.075      # share of past errors left out on either side; see forecast_ranges


def _past_errors(rated: DataFrame, spread: Column) -> DataFrame:
    """Lowest and highest usual error ``(m, month_elapsed, least, most)`` as each month ``m`` begins.

    An error is the month's total less its forecast, in units of ``spread``.
    Errors are counted in steps of a tenth, so that a month leaves a bounded
    number of rows, which are then copied to the months that look back on it.
    Days with one working day more or less gone count as well.
    """
    counted = (
        rated.select("m", "month_elapsed", F.round((F.col("month_total") - F.col("month_forecast")) / spread, 1).alias("error"))
        .where("error is not null").groupBy("m", "month_elapsed", "error").agg(F.count("*").alias("n"))
    )
    near = F.array(*[F.col("month_elapsed") + step for step in (-1, 0, 1)])
    return (
        counted.select(F.explode(F.sequence(F.col("m") + 1, F.col("m") + LOOK_BACK)).alias("m"), near.alias("near"), "error", "n")
        .select("m", F.explode("near").alias("month_elapsed"), "error", "n")
        .groupBy("m", "month_elapsed")
        .agg(F.percentile("error", F.lit(TAIL), F.col("n")).alias("least"),
             F.percentile("error", F.lit(1 - TAIL), F.col("n")).alias("most"))
    )


def forecast_ranges(daily: DataFrame, holidays: DataFrame, start: str, dates: DataFrame | None = None) -> DataFrame:
    """``(store, date, month_forecast, low, high)`` from ``start`` on: the range holds the month's total four times in five.

    The range comes from how far the same forecasts were off in earlier months
    at the same stage of the month.  A store's sales are a sum over many orders,
    so errors grow as the square root of its size, which lets large and small
    stores learn from each other.  Days of one month err alike, so the errors
    seen are few and a little too narrow; somewhat less than a tenth is left out
    on either side to make up for that.  Without earlier months there is no range.
    """
    forecast = F.col("mtd") + run_rate("mtd", "month_remaining", "month_elapsed")
    spread = F.sqrt(F.greatest(F.abs("month_forecast"), F.lit(1)))
    rated = backtest_rows(daily, holidays, dates).withColumns({"month_forecast": forecast, "m": month_index("date")})
    ranged = (
        rated.where(F.col("date") >= F.lit(start).cast("date"))
        .join(_past_errors(rated, spread), ["m", "month_elapsed"], "left")
    )
    low, high = (F.round(F.col("month_forecast") + F.col(error) * spread).cast("bigint") for error in ("least", "most"))
    return ranged.select("store", "date", "month_forecast", low.alias("low"), high.alias("high"))
