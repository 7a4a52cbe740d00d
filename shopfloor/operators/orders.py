"""Order facts: the current state of each order and the value of its lines.

The order feed is append-only: an order arrives as pending, then again as
completed or rejected, and a row may be re-delivered.  Every report reads
orders at their *current* state, the row with the latest ``ingested_at``.

Plan shape: ``current_orders`` is one aggregate keyed by ``order_id`` (partial
``max_by`` per task first, so re-delivered copies collapse before the shuffle).
Lines are de-duplicated on ``(order_id, item_id)`` and summed per order with
partial aggregation, so the per-order values arrive hash-partitioned by
``order_id`` and the join to current orders adds no exchange.  A large table of
lines is first dealt out by order, so that no task holds more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import line_amount, round_whole
from shopfloor.operators.tasks import deal_out
from shopfloor.sources.tables import ORDER_COLUMNS

COMPLETED, PENDING, PROCESSING, REJECTED = 4, 1, 2, 3
VALID_STATUSES = (PENDING, PROCESSING, REJECTED, COMPLETED)


def current_orders(feed: DataFrame, keep_ingested_at: bool = False,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``order_id``: its version with the latest ``ingested_at``.

    Rows sharing ``order_id`` and ``ingested_at`` are identical copies, so the
    choice among them does not matter.  Implemented as ``max_by`` in a single
    grouped aggregate (no window sort over the whole feed).  ``columns`` limits
    the carried columns, so the parquet scan reads only those.
    """
    cols = list(columns) if columns is not None else list(ORDER_COLUMNS)
    if keep_ingested_at and "ingested_at" not in cols:
        cols.append("ingested_at")
    others = [c for c in cols if c != "order_id"]
    payload = F.struct(*[F.col(c) for c in others])
    return (
        feed.groupBy("order_id")
        .agg(F.max_by(payload, F.col("ingested_at")).alias("v"))
        .select("order_id", *[F.col(f"v.{c}").alias(c) for c in others])
    )


LINE_KEY = ["order_id", "item_id"]


def distinct_lines(lines: DataFrame, dealt: bool = False) -> DataFrame:
    """Order lines with re-delivered copies removed: one row per ``(order_id, item_id)``.

    In a small table a partial aggregate drops copies before the shuffle.  In a
    large one that aggregate would hold nearly every line of a scan split, so the
    lines are dealt out by order first and each task drops its own copies.
    ``dealt`` says that they already are.
    """
    return (lines if dealt else deal_out(lines, "order_id")).dropDuplicates(LINE_KEY)


def lines_by_order(lines: DataFrame) -> DataFrame:
    """Distinct order lines with all lines of an order in one task."""
    dealt = deal_out(lines, "order_id")
    distinct = dealt.dropDuplicates(LINE_KEY)
    return distinct.repartition("order_id") if dealt is lines else distinct


def with_line_amount(lines: DataFrame) -> DataFrame:
    """Adds the exact net ``line_amount`` (decimal, NULL when a factor is NULL)."""
    return lines.withColumn("line_amount", line_amount())


def order_totals(lines: DataFrame) -> DataFrame:
    """Value every order from its lines: ``(order_id, amount, product_count)``.

    ``amount`` is the exact sum of net line amounts rounded half away from zero,
    NULL when no line has all factors; ``product_count`` counts distinct non-null
    products.  Re-delivered lines count once.
    """
    return (
        with_line_amount(lines_by_order(lines))
        .groupBy("order_id")
        .agg(
            round_whole(F.sum("line_amount")).alias("amount"),
            F.count_distinct("product_id").alias("product_count"),
        )
    )


def order_product_sums(lines: DataFrame) -> DataFrame:
    """``(order_id, product_id, line_sum)``: exact net amounts per order and product.

    Both order values and product-level revenue are derived from it, so a plan
    that needs both scans and shuffles the lines once.
    """
    return (
        with_line_amount(lines_by_order(lines))
        .groupBy("order_id", "product_id")
        .agg(F.sum("line_amount").alias("line_sum"))
    )


def order_amounts(lines: DataFrame | None = None, product_sums: DataFrame | None = None) -> DataFrame:
    """``(order_id, amount)``: the whole-unit value of each order with lines."""
    sums = product_sums if product_sums is not None else order_product_sums(lines)
    return sums.groupBy("order_id").agg(round_whole(F.sum("line_sum")).alias("amount"))
