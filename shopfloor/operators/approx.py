"""Approximate monthly statistics for very large order volumes.

Distinct buyers use HyperLogLog++ (``approx_count_distinct``) and order-size
quantiles the Greenwald-Khanna sketch behind ``percentile_approx``: both merge
partial sketches map-side, so no exact distinct set or sorted amount list is
ever shuffled.  Product shares need no sketch at all: a grouped count per
``(month, product)`` is already a small, partially-aggregated result, so they
are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.orders import COMPLETED

BUYERS_RSD = 0.01          # relative standard deviation of the HyperLogLog++ estimate
QUANTILE_ACCURACY = 10000  # percentile_approx accuracy: rank error at most n / accuracy


def approx_buying_customers(orders: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """``(month, buyers_estimate)``: estimated distinct customers with a completed order.

    One row per month with any order; 0 when no order of the month completed.
    """
    completed_customer = F.when(F.col("order_status") == COMPLETED, F.col("customer_id"))
    return orders.groupBy("month").agg(
        F.approx_count_distinct(completed_customer, rsd).cast("bigint").alias("buyers_estimate"))


def approx_amount_quantiles(valued: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(month, p50, p90, p99)``: approximate quantiles of completed order amounts.

    Each reported value is one of the month's amounts.
    """
    completed = valued.where((F.col("order_status") == COMPLETED) & F.col("amount").isNotNull())
    est = completed.groupBy("month").agg(
        F.percentile_approx("amount", list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return est.select("month", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def top_product_shares(completed_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``(month, product_id, share)`` for products on at least ``min_share`` of the month's lines.

    Lines with an unknown product count in the month's total but are never reported.
    """
    per_product = completed_lines.groupBy("month", "product_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("month"))
    shares = per_product.withColumn("share", F.col("n") / total)
    return shares.where(F.col("product_id").isNotNull() & (F.col("share") >= min_share)) \
        .select("month", "product_id", "share")
