"""What a monthly report showed at earlier month ends, before later rows arrived.

Orders have two dates: the day they were placed and the moments at which news of
them arrived.  An order's version adds its amount at the month end at which the
report first sees it, and takes it back at the month end at which a newer version
has replaced it.  Running sums over those changes give every past report, so no
order is copied to all month ends at which it was known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import month_end
from shopfloor.operators.orders import COMPLETED, PENDING, PROCESSING, REJECTED

BUCKETS = {"completed_amount": [COMPLETED], "pending_amount": [PENDING, PROCESSING], "lost_amount": [REJECTED]}


def month_end_changes(feed: DataFrame) -> DataFrame:
    """``(order_id, month, order_status, as_of, change)``: +1 where a report first shows a version, -1 where no longer.

    Versions replaced before the first month end after their arrival never show.
    A report covers its own month at the earliest, so earlier arrivals count from there.
    """
    state = F.struct("order_status", month_end("order_date").alias("month"))
    shown = (
        feed.groupBy("order_id", F.last_day(F.to_date("ingested_at")).alias("seen"))
        .agg(F.max_by(state, "ingested_at").alias("state"))
        .withColumn("replaced", F.lead("seen").over(Window.partitionBy("order_id").orderBy("seen")))
    )
    steps = F.array(F.struct(F.col("seen").alias("as_of"), F.lit(1).alias("change")),
                    F.struct(F.col("replaced").alias("as_of"), F.lit(-1).alias("change")))
    return (
        shown.select("order_id", "state.month", "state.order_status", F.explode(steps).alias("step"))
        .where("step.as_of is not null")
        .select("order_id", "month", "order_status", F.greatest("month", "step.as_of").alias("as_of"), "step.change")
    )


def amounts_as_reported(feed: DataFrame, amounts: DataFrame) -> DataFrame:
    """``(month, as_of, completed_amount, pending_amount, lost_amount)`` for every past report.

    ``amounts`` holds ``(order_id, amount)``.  One row per month and later month
    end at which an order of that month was known, up to the latest arrival.
    """
    changes = month_end_changes(feed).join(amounts, "order_id", "left")
    sums = [F.sum("change").alias("orders")]
    for name, statuses in BUCKETS.items():
        change = F.when(F.col("order_status").isin(statuses) & F.col("amount").isNotNull(), F.col("change"))
        sums += [F.sum(change * F.col("amount")).alias(name), F.sum(change).alias(f"{name}_orders")]
    per_step = changes.groupBy("month", "as_of").agg(*sums)  # at most one row for each two months of the calendar

    last = feed.agg(F.last_day(F.max(F.to_date("ingested_at")))).first()[0]
    first_seen = per_step.groupBy("month").agg(F.min("as_of").alias("from"))
    ends = F.transform(F.sequence(F.trunc("from", "month"), F.lit(last).cast("date"), F.expr("interval 1 month")), F.last_day)
    grid = first_seen.where(F.col("from") <= F.lit(last).cast("date")).select("month", F.explode(ends).alias("as_of"))

    so_far = Window.partitionBy("month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    running = grid.join(per_step, ["month", "as_of"], "left").select(
        "month", "as_of", *[F.sum(c).over(so_far).alias(c) for c in per_step.columns[2:]])
    return running.where("orders > 0").select(
        "month", "as_of", *[F.when(F.col(f"{name}_orders") > 0, F.col(name)).alias(name) for name in BUCKETS])
