"""Customer jobs: who comes back, by cohort and one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import retention
from shopfloor.operators.orders import current_orders
from shopfloor.sources.tables import Tables

CUT_OFF = "2017-05-15"


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the month of their first completed order, and how many order in each later month."""
    feed = Tables(spark, tables_dir).store_orders
    return retention.cohort_retention(current_orders(feed, columns=["customer_id", "order_status", "order_date"]))


def customer_return_model(spark: SparkSession, tables_dir: str, before: str = CUT_OFF) -> DataFrame:
    """Every past buyer's chance to order again within 90 days of the cut-off, learned from earlier periods."""
    return retention.return_scores(Tables(spark, tables_dir).store_orders, before, days=90)
