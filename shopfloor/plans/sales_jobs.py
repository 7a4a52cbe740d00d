"""Sales report jobs: each reads the tables of one folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds one
``<table>.parquet`` per table.  Orders are always read at their current state
(latest ``ingested_at`` per ``order_id``), order lines once per
``(order_id, item_id)``.  Amounts are exact decimal sums rounded half away from
zero to whole units; ratios are rounded the same way to two places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import month_end, ratio2, round_whole
from shopfloor.operators.baskets import product_pairs
from shopfloor.operators.hierarchy import team_totals
from shopfloor.operators.orders import COMPLETED, REJECTED, current_orders, order_amounts, order_product_sums
from shopfloor.operators.orders import order_totals as _order_totals
from shopfloor.operators.revisions import amounts_as_reported
from shopfloor.operators.sales import (
    VALUED_COLUMNS, attach_leaders, customer_months, flag_delayed, labelled_sales, monthly_figures,
    rank_managers, rank_products, rank_stores, valued_current_orders,
)
from shopfloor.operators.sales import lost_customer_months as _lost_customer_months
from shopfloor.operators.trends import lost_sales_ratio, vs_trailing_average, year_over_year, year_to_date
from shopfloor.sources.sinks import materialize
from shopfloor.sources.tables import Tables

LABEL_COLUMNS = ["order_status", "order_date", "staff_id", "store_id"]
DELAY_COLUMNS = ["order_date", "required_date", "shipped_date"]

REPORT_COLUMNS = [
    "month", "completed_amount", "pending_amount", "lost_amount", "lost_ratio", "trailing_ratio",
    "ytd_amount", "prior_ytd_amount", "ytd_ratio", "prior_year_amount", "yoy_ratio",
    "avg_order_amount", "min_order_amount", "max_order_amount", "completed_orders", "lost_orders",
    "delayed_orders", "buying_customers", "lost_customers", "retained_customers",
    "top_manager", "top_product", "top_store",
]


def _monthly(spark: SparkSession, tables_dir: str, as_written: bool = False) -> DataFrame:
    t = Tables(spark, tables_dir)
    valued = valued_current_orders(t.store_orders, t.order_lines)
    return monthly_figures(customer_months(valued, as_written=as_written))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return labelled_sales(current_orders(t.store_orders, columns=LABEL_COLUMNS), t.order_lines,
                          t.products, t.brands, t.staffs, t.stores)


# --------------------------------------------------------------------------- order level


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net amount (whole units) and distinct product count of every order present in the lines."""
    return _order_totals(Tables(spark, tables_dir).order_lines)


def delayed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current order with its month and whether it shipped after the required date."""
    orders = flag_delayed(current_orders(Tables(spark, tables_dir).store_orders, columns=DELAY_COLUMNS))
    return orders.select("order_id", month_end("order_date").alias("month"), "is_delayed")


def lost_customer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and month: order count and whether every order was rejected."""
    feed = Tables(spark, tables_dir).store_orders
    return _lost_customer_months(current_orders(feed, columns=["customer_id", "order_status", "order_date"]))


# --------------------------------------------------------------------------- monthly figures


def amounts_by_status_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly completed, pending (pending or processing) and lost (rejected) amounts."""
    return _monthly(spark, tables_dir).select("month", "completed_amount", "pending_amount", "lost_amount")


def amounts_by_status_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same amounts, each order repeated once per earlier completed order of its customer.

    Reproduces the original report's retention join, which inflates revenue; kept
    so its figures can be reconciled with this library's.
    """
    return _monthly(spark, tables_dir, as_written=True).select(
        "month", "completed_amount", "pending_amount", "lost_amount")


def completed_order_size_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, smallest and largest completed order amount per month."""
    return _monthly(spark, tables_dir).select(
        "month", F.col("avg_order_amount").alias("avg_amount"),
        F.col("min_order_amount").alias("min_amount"), F.col("max_order_amount").alias("max_amount"))


def monthly_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly completed, rejected and late orders, buying and lost customers."""
    return _monthly(spark, tables_dir).select(
        "month", "completed_orders", "lost_orders", "delayed_orders", "buying_customers", "lost_customers")


def retained_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ordering in a month who completed an order in some earlier month."""
    return _monthly(spark, tables_dir).select("month", F.col("retained_customers").alias("retained"))


def lost_sales_ratio_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected sales as a fraction of completed plus pending sales, per month."""
    return lost_sales_ratio(_monthly(spark, tables_dir)).select("month", "lost_ratio")


def trailing_average_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales over the mean of the three preceding report months."""
    return vs_trailing_average(_monthly(spark, tables_dir)).select("month", "trailing_ratio")


def year_to_date_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running completed sales through each month, restarting every calendar year."""
    return year_to_date(_monthly(spark, tables_dir)).select("month", "completed_amount", "ytd_amount")


def year_over_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's completed and year-to-date sales against the same month a year earlier."""
    return year_over_year(year_to_date(_monthly(spark, tables_dir))).select(
        "month", "prior_year_amount", "yoy_ratio", "prior_ytd_amount", "ytd_ratio")


# --------------------------------------------------------------------------- labelled sales


def completed_labelled_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per month, manager, store (state) and product (brand)."""
    return _labelled(spark, tables_dir)


def manager_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff ranked by completed revenue within each month; ties share a rank."""
    return rank_managers(_labelled(spark, tables_dir))


def store_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores (with state) ranked by completed revenue within each month."""
    return rank_stores(_labelled(spark, tables_dir))


def product_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products (with brand) ranked by completed revenue within each month."""
    return rank_products(_labelled(spark, tables_dir))


def _leaders(spark: SparkSession, tables_dir: str, ties: str) -> DataFrame:
    labelled = _labelled(spark, tables_dir)
    months = current_orders(Tables(spark, tables_dir).store_orders, columns=["order_date"]) \
        .select(month_end("order_date").alias("month")).distinct()
    return attach_leaders(months, labelled, ties=ties)


def monthly_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top manager, product and store per month; tied leaders multiply rows."""
    return _leaders(spark, tables_dir, "all")


def monthly_leaders_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top manager, product and store per month, ties broken by the smallest label."""
    return _leaders(spark, tables_dir, "first")


# --------------------------------------------------------------------------- the report


def monthly_sales_report(spark: SparkSession, tables_dir: str, as_written: bool = False,
                         ties: str = "all", through: str | None = None) -> DataFrame:
    """The monthly sales report, 23 columns, one row per month (per tied leader combination).

    Amounts by status, lost-sales ratio, trailing three-month comparison,
    year-to-date and year-over-year figures, completed order sizes, order and
    customer counts, and the month's top manager, product and store.
    ``through`` (inclusive, ``yyyy-mm-dd``) cuts months after the windows are
    computed, so trends still see earlier months.  ``as_written=True`` keeps the
    original retention join (see :func:`shopfloor.operators.sales.customer_months`).
    """
    t = Tables(spark, tables_dir)
    # One current-order aggregate and one line aggregate feed both halves of the report.
    current = current_orders(t.store_orders)
    sums = order_product_sums(t.order_lines)
    valued = valued_current_orders(t.store_orders, current=current, product_sums=sums)
    monthly = monthly_figures(customer_months(valued, as_written=as_written))
    trended = year_over_year(year_to_date(vs_trailing_average(lost_sales_ratio(monthly))))
    labelled = labelled_sales(current, None, t.products, t.brands, t.staffs, t.stores, product_sums=sums)
    report = attach_leaders(trended, labelled, ties=ties)
    if through is not None:
        report = report.where(F.col("month") <= F.lit(through).cast("date"))
    # A final report: one row per month (per tied leader combination), in month order.
    return report.select(*REPORT_COLUMNS).orderBy("month", "top_manager", "top_product", "top_store")


def monthly_sales_report_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly sales report with the original retention join and its order-3 exclusion."""
    return monthly_sales_report(spark, tables_dir, as_written=True)


# --------------------------------------------------------------------------- scorecards


def store_month_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store id and month: completed revenue, rejected and late orders, revenue rank."""
    t = Tables(spark, tables_dir)
    valued = valued_current_orders(t.store_orders, t.order_lines, columns=["store_id", *VALUED_COLUMNS[1:]])
    per_store = valued.groupBy("store_id", "month").agg(
        F.sum(F.when(F.col("order_status") == COMPLETED, F.col("amount"))).alias("completed_amount"),
        F.count(F.when(F.col("order_status") == REJECTED, 1)).alias("rejected_orders"),
        F.count(F.when(F.col("is_delayed"), 1)).alias("delayed_orders"),
    )
    w = Window.partitionBy("month").orderBy(F.col("completed_amount").desc_nulls_last())
    return per_store.withColumn("rank", F.rank().over(w).cast("bigint"))


def brand_monthly_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per brand and month, ranked within the month."""
    t = Tables(spark, tables_dir)
    completed = current_orders(t.store_orders, columns=["order_status", "order_date"]) \
        .where(F.col("order_status") == COMPLETED) \
        .select("order_id", month_end("order_date").alias("month"))
    per_product = (
        completed.join(order_product_sums(t.order_lines), "order_id")
        .groupBy("month", "product_id").agg(F.sum("line_sum").alias("line_sum"))
    )
    per_brand = (
        per_product.join(t.products.select("product_id", "brand_id"), "product_id", "left")
        .groupBy("month", "brand_id").agg(round_whole(F.sum("line_sum")).alias("amount"))
        .join(t.brands.select("brand_id", "brand_name"), "brand_id", "left")
    )
    w = Window.partitionBy("month").orderBy(F.col("amount").desc_nulls_last())
    return per_brand.select("month", "brand_id", "brand_name", "amount",
                            F.rank().over(w).cast("bigint").alias("rank"))


def staff_delay_rate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staff member and month: shipped orders, late orders and the late share."""
    orders = flag_delayed(current_orders(Tables(spark, tables_dir).store_orders,
                                         columns=["staff_id", *DELAY_COLUMNS]))
    agg = (
        orders.where(F.col("staff_id").isNotNull())
        .groupBy("staff_id", month_end("order_date").alias("month"))
        .agg(F.count("shipped_date").alias("shipped_orders"),
             F.count(F.when(F.col("is_delayed"), 1)).alias("delayed_orders"))
    )
    return agg.withColumn("delay_ratio", F.when(F.col("shipped_orders") > 0,
                                                ratio2(F.col("delayed_orders"), F.col("shipped_orders"))))


def state_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue and completed order count per store state and month."""
    t = Tables(spark, tables_dir)
    completed = valued_current_orders(t.store_orders, t.order_lines,
                                      columns=["store_id", "order_status", "order_date"]) \
        .where(F.col("order_status") == COMPLETED)
    per_store = completed.groupBy("store_id", "month").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("orders"))
    return (
        per_store.join(t.stores.select("store_id", "state"), "store_id", "left")
        .groupBy("state", "month")
        .agg(F.sum("amount").alias("amount"), F.sum("orders").cast("bigint").alias("orders"))
    )


# --------------------------------------------------------------------------- teams, past reports, baskets


def staff_hierarchy_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per month of every staff member and of everyone who reports up to them."""
    t = Tables(spark, tables_dir)
    sold = valued_current_orders(t.store_orders, t.order_lines, columns=["order_status", "order_date", "staff_id"]) \
        .where(F.col("order_status") == COMPLETED)
    own = materialize(sold.groupBy("staff_id", month_end("order_date").alias("month")).agg(F.sum("amount").alias("amount")))
    teams = team_totals(own, t.staffs, ["month"]).withColumnRenamed("amount", "team_amount")
    return teams.join(own.withColumnRenamed("amount", "own_amount"), ["staff_id", "month"], "left").select(
        "staff_id", "month", "own_amount", "team_amount")


def monthly_amounts_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the monthly report said about each month at every later month end.

    Shows how much late arrivals and changes of status have moved a month's figures.
    """
    t = Tables(spark, tables_dir)
    return amounts_as_reported(t.store_orders, order_amounts(t.order_lines))


def products_bought_together(spark: SparkSession, tables_dir: str, one_in: int = 50_000) -> DataFrame:
    """Pairs of products in at least one of ``one_in`` completed orders, and how far beyond chance."""
    t = Tables(spark, tables_dir)
    completed = current_orders(t.store_orders, columns=["order_status"]).where(F.col("order_status") == COMPLETED)
    bought = t.order_lines.select("order_id", "product_id").where("product_id is not null").distinct()
    return product_pairs(bought.join(completed.select("order_id"), "order_id"), one_in)
