"""Which customers come back: retention by cohort, and each customer's chance to return."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import month_end
from shopfloor.operators.orders import COMPLETED, REJECTED, current_orders
from shopfloor.sources.sinks import materialize


def cohort_retention(orders: DataFrame) -> DataFrame:
    """``(cohort, month, customers, returned, return_rate)`` for every cohort and later month with orders.

    A customer's cohort is the month of their first completed order; ``returned``
    counts those of them with any order in the later month, 0 included.
    ``orders`` must be current orders.  Customers are reduced to one row a month
    first; the full grid holds at most one row for each two months.
    """
    dated = orders.select("customer_id", "order_status", month_end("order_date").alias("month"))
    first_bought = F.min(F.when(F.col("order_status") == COMPLETED, F.col("month")))
    cohorts = (dated.where("customer_id is not null").groupBy("customer_id").agg(first_bought.alias("cohort"))
               .where("cohort is not null"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("customers"))
    returned = (
        dated.select("customer_id", "month").distinct().join(cohorts, "customer_id").where("month > cohort")
        .groupBy("cohort", "month").agg(F.count("*").alias("returned"))
    )
    months = dated.select("month").distinct()
    last = F.lit(months.agg(F.max("month")).first()[0]).cast("date")
    later = F.transform(F.sequence(F.date_add("cohort", 1), last, F.expr("interval 1 month")), F.last_day)
    grid = (sizes.where(F.col("cohort") < last).select("cohort", "customers", F.explode(later).alias("month"))
            .join(months, "month", "left_semi"))
    count = F.coalesce("returned", F.lit(0))
    return grid.join(returned, ["cohort", "month"], "left").select(
        "cohort", "month", "customers", count.alias("returned"), (count / F.col("customers")).alias("return_rate"))


# --------------------------------------------------------------------------- chance to return

RECENT_DAYS = (30, 90, 180, 365)
RETURN_FEATURES = ["log_orders", "log_completed", "rejected_share", "log_since_last", "log_since_first", "log_pace",
                   *[f"log_last_{days}" for days in RECENT_DAYS]]


def known_before(feed: DataFrame, cut_off: Column) -> DataFrame:
    """Each order as it was known before ``cut_off``: later arrivals don't exist yet."""
    return current_orders(feed.where(F.col("ingested_at") < cut_off.cast("timestamp")),
                          columns=["customer_id", "order_status", "order_date"])


def buying_habits(feed: DataFrame, cut_off: Column) -> DataFrame:
    """``customer_id`` and ``RETURN_FEATURES`` of everyone known to have bought before ``cut_off``."""
    past = known_before(feed, cut_off).where((F.col("order_date") < cut_off) & F.col("customer_id").isNotNull())
    age = F.datediff(cut_off, F.col("order_date"))
    habits = past.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.count(F.when(F.col("order_status") == COMPLETED, 1)).alias("completed"),
        F.count(F.when(F.col("order_status") == REJECTED, 1)).alias("rejected"),
        F.min(age).alias("since_last"), F.max(age).alias("since_first"),
        *[F.count(F.when(age <= days, 1)).alias(f"last_{days}") for days in RECENT_DAYS])
    return (
        habits.where("completed > 0")
        .withColumn("pace", F.col("since_first") / F.col("orders"))
        .select("customer_id", (F.col("rejected") / F.col("orders")).alias("rejected_share"),
                *[F.log1p(f[4:]).alias(f) for f in RETURN_FEATURES if f.startswith("log_")])
    )


def returning(orders: DataFrame, cut_off: Column, days: int) -> DataFrame:
    """Customers with an order dated in the ``days`` days from ``cut_off`` on."""
    since = F.datediff("order_date", cut_off)
    return orders.where((since >= 0) & (since < days)).select("customer_id").distinct()


def return_scores(feed: DataFrame, cut_off: str, days: int = 90, lessons: int = 3) -> DataFrame:
    """``(customer_id, score)``: each past buyer's chance to order again within ``days`` days of ``cut_off``.

    Learned from the ``lessons`` periods of ``days`` days before the cut-off: who
    came back in each, given what was known when it began.  Rows that arrive at
    or after the cut-off change nothing.  Where the past holds no example of both
    outcomes, every score is the share that came back, or one half if nobody was there.
    """
    now = F.lit(cut_off).cast("date")
    known = known_before(feed, now)
    examples = None
    for lesson in range(1, lessons + 1):
        start = F.date_sub(now, lesson * days)
        back = returning(known, start, days).withColumn("label", F.lit(1.0))
        found = buying_habits(feed, start).join(back, "customer_id", "left").fillna(0.0, ["label"])
        examples = found if examples is None else examples.unionByName(found)
    examples = materialize(examples.drop("customer_id"))  # read once for each step of the fit
    habits = buying_habits(feed, now)
    share, outcomes = examples.agg(F.avg("label"), F.count_distinct("label")).first()
    if outcomes < 2:
        return habits.select("customer_id", F.lit(0.5 if share is None else share).alias("score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=RETURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]).fit(examples)
    return model.transform(habits).select("customer_id", vector_to_array("probability")[1].alias("score"))
