"""Business-calendar, schedule-normalization and run-rate jobs over a folder of tables.

Defaults: the calendar runs from 2016-01-01 to 2017-12-31 and forecasts are
made as of each store's last order day before 2017-05-15.  Jobs that produce a
table (calendar, normalized orders, forecasts) write it under the shared
folder named by ``spark.checkpoint.dir`` and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import is_weekend
from shopfloor.operators import calendar as cal
from shopfloor.operators import forecast as fc
from shopfloor.operators import schedule as sch
from shopfloor.operators.orders import current_orders
from shopfloor.sources.sinks import materialize, replace_table, table_location
from shopfloor.sources.tables import ORDER_COLUMNS, Tables

START, END = cal.DEFAULT_START, cal.DEFAULT_END
CUT_OFF = "2017-05-15"


def _calendar(t: Tables, start: str = START, end: str = END) -> DataFrame:
    return cal.business_calendar(t.holidays, start, end)


# --------------------------------------------------------------------------- calendar


def build_business_calendar(spark: SparkSession, tables_dir: str, start: str = START,
                            end: str = END) -> DataFrame:
    """Write the business calendar table (one row per day) and return it."""
    t = Tables(spark, tables_dir)
    return replace_table(_calendar(t, start, end).coalesce(1),
                         table_location(spark, tables_dir, "calendar"))


def working_day_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every working day of the calendar numbered in date order."""
    return cal.working_day_index(_calendar(Tables(spark, tables_dir)))


def working_day_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working days elapsed and remaining in each day's month and year."""
    return cal.working_day_progress(_calendar(Tables(spark, tables_dir)))


# --------------------------------------------------------------------------- schedule


def non_working_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order dates on weekends or holidays, numbered in date order."""
    t = Tables(spark, tables_dir)
    return sch.non_working_order_dates(t.store_orders, _calendar(t))


def redating_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k-th non-working order date paired with the k-th working day."""
    t = Tables(spark, tables_dir)
    return sch.redating_map(t.store_orders, _calendar(t))


def _redated(t: Tables, calendar: DataFrame) -> DataFrame:
    return sch.remap_dates(current_orders(t.store_orders), sch.redating_map(t.store_orders, calendar))


def redated_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with weekend and holiday dates moved to their paired working day."""
    t = Tables(spark, tables_dir)
    return _redated(t, _calendar(t))


def missing_working_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working days with no re-dated order in any store, numbered."""
    t = Tables(spark, tables_dir)
    calendar = _calendar(t)
    return sch.missing_working_days(_redated(t, calendar), calendar)


def gap_clone_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of the k-th earliest order date's orders onto the k-th empty working day."""
    t = Tables(spark, tables_dir)
    calendar = _calendar(t)
    # Read twice (dates, rows to copy): checkpointed rather than recomputed.
    return sch.gap_clones(materialize(_redated(t, calendar)), calendar)


def _normalized(t: Tables) -> DataFrame:
    return sch.normalize_schedule(current_orders(t.store_orders), _calendar(t), feed=t.store_orders)


def normalized_order_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the normalized orders table (re-dated orders plus flagged clones) and return it."""
    t = Tables(spark, tables_dir)
    return replace_table(_normalized(t), table_location(spark, tables_dir, "orders_normalized"))


# --------------------------------------------------------------------------- checks


def weekend_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders dated on a Saturday or Sunday (should be none after re-dating)."""
    orders = current_orders(Tables(spark, tables_dir).store_orders, keep_ingested_at=True)
    return orders.where(is_weekend("order_date"))


def uncovered_working_days(spark: SparkSession, tables_dir: str, start: str = START,
                           end: str = END) -> DataFrame:
    """Working days of the calendar on which no order row is dated."""
    t = Tables(spark, tables_dir)
    dates = t.store_orders.select(F.col("order_date").alias("date")).distinct()
    return _calendar(t, start, end).where("is_working").select("date").join(dates, "date", "left_anti")


def store_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, working days between its first and last order with no order row."""
    t = Tables(spark, tables_dir)
    feed = t.store_orders.select("store_id", "order_date").where(F.col("order_date").isNotNull())
    spans = feed.groupBy("store_id").agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = spans.select("store_id", F.explode(F.sequence("lo", "hi")).alias("date"))
    holidays = cal.holiday_dates(t.holidays)
    working = days.where(~is_weekend("date")).join(F.broadcast(holidays), "date", "left_anti")
    taken = feed.select("store_id", F.col("order_date").alias("date")).distinct()
    return working.join(taken, ["store_id", "date"], "left_anti").select("store_id", "date")


# --------------------------------------------------------------------------- store sales


DAILY_COLUMNS = ["order_date", "store_id", "order_status"]


def _daily(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    if orders is None:
        orders = current_orders(t.store_orders, columns=DAILY_COLUMNS)
    return fc.daily_store_sales(orders, t.order_lines, t.stores)


def _order_dates(t: Tables) -> DataFrame:
    """The feed's order dates: a one-column scan that tells which years the calendar needs."""
    return t.store_orders.select(F.col("order_date").alias("date"))


def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-status and completed revenue per order date and store name."""
    return _daily(Tables(spark, tables_dir))


def monthly_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly store revenue as sums of the rounded daily figures."""
    return fc.monthly_store_sales(_daily(Tables(spark, tables_dir)))


def store_period_to_date(spark: SparkSession, tables_dir: str, before: str = CUT_OFF) -> DataFrame:
    """Month- and year-to-date completed sales per store on every order day before the cut-off."""
    return fc.period_to_date(_daily(Tables(spark, tables_dir)), before) \
        .select("date", "store", "completed_amount", "mtd", "ytd")


def store_latest_snapshot(spark: SparkSession, tables_dir: str, before: str = CUT_OFF) -> DataFrame:
    """Each store's last order day before the cut-off with its to-date sales."""
    return fc.store_snapshots(_daily(Tables(spark, tables_dir)), before)


def store_run_rate(spark: SparkSession, tables_dir: str, before: str = CUT_OFF) -> DataFrame:
    """Working days elapsed and remaining and the month and year run rates per store snapshot.

    Stores whose as-of date is outside the calendar are dropped.
    """
    t = Tables(spark, tables_dir)
    snap = fc.store_snapshots(_daily(t), before)
    rated = fc.attach_progress(snap, cal.working_day_progress(_calendar(t)))
    return rated.select(
        "store", "as_of_date", "month_elapsed", "month_remaining",
        fc.run_rate("mtd", "month_remaining", "month_elapsed").alias("month_run_rate"),
        "year_elapsed", "year_remaining",
        fc.run_rate("ytd", "year_remaining", "year_elapsed").alias("year_run_rate"),
    )


def run_rate_forecast_unnormalized(spark: SparkSession, tables_dir: str,
                                   before: str = CUT_OFF) -> DataFrame:
    """Write and return month-end and year-end forecasts per store from the orders as dated."""
    t = Tables(spark, tables_dir)
    result = fc.run_rate_forecast(_daily(t), t.holidays, before, _order_dates(t))
    return replace_table(result, table_location(spark, tables_dir, "run_rate_forecast_unnormalized"))


def run_rate_forecast(spark: SparkSession, tables_dir: str, before: str = CUT_OFF) -> DataFrame:
    """Normalize orders onto working days, then write and return the per-store forecasts.

    Clones keep their order id, so their lines count again on the day they fill.
    """
    t = Tables(spark, tables_dir)
    normalized = _normalized(t).select(*ORDER_COLUMNS)
    # Re-dating can move orders into another year, so the calendar follows the new dates too.
    dates = _order_dates(t).union(normalized.select("order_date"))
    result = fc.run_rate_forecast(_daily(t, normalized), t.holidays, before, dates)
    return replace_table(result, table_location(spark, tables_dir, "run_rate_forecast"))


def run_rate_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month-end run-rate forecast made on each store order day against the actual month."""
    t = Tables(spark, tables_dir)
    return fc.run_rate_backtest(_daily(t), t.holidays, _order_dates(t))


def run_rate_forecast_ranges(spark: SparkSession, tables_dir: str, start: str = "2018-01-01") -> DataFrame:
    """The month-end forecast made on each store order day, with a range that holds four times in five."""
    t = Tables(spark, tables_dir)
    return fc.forecast_ranges(_daily(t).where("store is not null"), t.holidays, start, _order_dates(t))
