"""Ingestion: validate raw feeds, quarantine bad rows with a reason, write clean tables.

Raw files are read with their declared schema (see :mod:`shopfloor.sources.tables`).
Each job returns ``(clean, quarantine)`` DataFrames; the plan layer writes them.
Validation is a set of column predicates evaluated in one pass: every failed
check contributes its reason, so a row can carry several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import is_valid_time, line_amount, time_hour, time_minute
from shopfloor.operators.orders import LINE_KEY, VALID_STATUSES, current_orders
from shopfloor.operators.tasks import deal_out, task_count

LINE_AMOUNT_TYPE = "decimal(27,4)"


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Comma-separated names of the failed checks; empty text when the row is valid."""
    return F.concat_ws(",", *[F.when(F.coalesce(bad, F.lit(True)), F.lit(name)) for name, bad in checks])


def split_valid(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, bad rows + reason)``; a check is a ``(name, is_bad)`` pair."""
    tagged = df.withColumn("reason", _reasons(checks))
    return tagged.where(F.col("reason") == "").drop("reason"), tagged.where(F.col("reason") != "")


def validate_order_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current state of every order; orders whose current row has a bad status go to quarantine.

    Identical copies count once; the current row is the latest ``ingested_at`` of
    the order, so a valid older row never rescues an invalid current one.
    """
    latest = current_orders(feed, keep_ingested_at=True)
    checks = [
        ("status_missing", F.col("order_status").isNull()),
        ("status_invalid", ~F.col("order_status").isin(*VALID_STATUSES)),
    ]
    return split_valid(latest, checks)


def validate_order_lines(lines: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean order lines with ``line_amount``; bad lines go to quarantine.

    A line is bad when ``product_id``, ``list_price`` or ``discount`` is NULL,
    ``quantity`` is not positive, ``discount`` lies outside [0, 1], or its order id
    appears nowhere in the order feed.  Re-delivered copies count once.

    Large tables are dealt out so that no task holds more than its share.  Their
    lines pass by a hash table of the task's orders instead of being sorted, so an
    order with very many lines takes no more memory than others.
    """
    unique, known_orders = deal_out(lines, *LINE_KEY).dropDuplicates(LINE_KEY), feed.select("order_id")
    tasks = max(task_count(lines) or 0, task_count(feed) or 0)
    if tasks:
        unique, known_orders = unique.repartition(tasks, "order_id"), known_orders.repartition(tasks, "order_id")
    known_orders = known_orders.distinct().withColumn("_known", F.lit(True))
    with_known = unique.join(known_orders.hint("shuffle_hash") if tasks else known_orders, "order_id", "left")
    checks = [
        ("product_missing", F.col("product_id").isNull()),
        ("price_missing", F.col("list_price").isNull()),
        ("discount_missing", F.col("discount").isNull()),
        ("quantity_not_positive", F.col("quantity") <= 0),
        ("discount_out_of_range", (F.col("discount") < 0) | (F.col("discount") > 1)),
        ("unknown_order", F.col("_known").isNull()),
    ]
    clean, bad = split_valid(with_known, checks)
    clean = clean.drop("_known").withColumn("line_amount", line_amount().cast(LINE_AMOUNT_TYPE))
    return clean, bad.drop("_known")


def validate_clock_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean swipes with parsed ``hour`` and ``minute``; rows with missing fields or junk times
    go to quarantine.  Text is kept exactly as recorded; a double swipe stays two rows."""
    checks = [
        ("date_missing", F.col("entry_date").isNull()),
        ("time_missing", F.col("entry_time").isNull()),
        ("person_missing", F.col("person_id").isNull()),
        ("time_malformed", F.col("entry_time").isNotNull() & ~is_valid_time("entry_time")),
    ]
    clean, bad = split_valid(raw, checks)
    return clean.select("entry_date", "entry_time", "person_id",
                        time_hour("entry_time").alias("hour"),
                        time_minute("entry_time").alias("minute")), bad
