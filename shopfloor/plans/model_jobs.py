"""Approximate statistics and learned forecasts over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import month_end
from shopfloor.operators import approx, models
from shopfloor.operators import forecast as fc
from shopfloor.operators.orders import COMPLETED, current_orders, distinct_lines, order_totals
from shopfloor.operators.sales import valued_current_orders
from shopfloor.sources.tables import Tables

CUT_OFF = "2017-05-15"


def approx_buying_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers with a completed order per month (HyperLogLog++, 1% RSD)."""
    orders = current_orders(Tables(spark, tables_dir).store_orders,
                            columns=["customer_id", "order_status", "order_date"]) \
        .withColumn("month", month_end("order_date"))
    return approx.approx_buying_customers(orders)


def approx_order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order amounts per month."""
    t = Tables(spark, tables_dir)
    valued = valued_current_orders(t.store_orders, t.order_lines, columns=["order_status", "order_date"])
    return approx.approx_amount_quantiles(valued)


def approx_top_products_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least one percent of the month's completed order lines, with their share."""
    t = Tables(spark, tables_dir)
    completed = current_orders(t.store_orders, columns=["order_status", "order_date"]) \
        .where(F.col("order_status") == COMPLETED) \
        .select("order_id", month_end("order_date").alias("month"))
    lines = completed.join(distinct_lines(t.order_lines).select("order_id", "product_id"), "order_id")
    return approx.top_product_shares(lines)


def _rejection_features(t: Tables) -> DataFrame:
    totals = order_totals(t.order_lines).join(
        distinct_lines(t.order_lines).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count")),
        "order_id")
    columns = ["customer_id", "store_id", "staff_id", "order_date", "order_status", "required_date"]
    return models.rejection_features(current_orders(t.store_orders, columns=columns), totals)


def order_rejection_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every open order's risk of being rejected, learned from decided orders, and whether anything was learned."""
    return models.rejection_risks(_rejection_features(Tables(spark, tables_dir)).cache())


def store_month_end_model(spark: SparkSession, tables_dir: str, before: str = CUT_OFF) -> DataFrame:
    """Learn how far to trust this month's sales over the last month's; predict each store's month end.

    Trained on store days of the months before the cut-off's month (their totals
    are known); applied to each store's last order day before the cut-off.
    """
    t = Tables(spark, tables_dir)
    orders = current_orders(t.store_orders, columns=["order_date", "store_id", "order_status"])
    daily = fc.daily_store_sales(orders, t.order_lines, t.stores)
    dates = t.store_orders.select(F.col("order_date").alias("date"))
    rows = models.month_end_training_rows(fc.backtest_rows(daily, t.holidays, dates)).cache()
    cut = F.lit(before).cast("date")
    model = models.train_month_end_model(rows.where(F.col("date") < F.trunc(cut, "month")))
    latest = rows.where(F.col("date") < cut)
    snapshot = fc.latest_snapshot(latest)
    return models.predict_month_end(model, snapshot).select(
        "store", F.col("date").alias("as_of_date"), "mtd", "month_elapsed", "month_remaining",
        F.round("run_rate_forecast").cast("bigint").alias("run_rate_forecast"),
        F.round("prediction").cast("bigint").alias("predicted_month_total"))
