"""Learned forecasts: order rejection risk and store month-end sales.

Features are built with DataFrame aggregates and windows over small per-customer
or per-store-day rows; training and scoring run as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import month_index
from shopfloor.operators.orders import COMPLETED, PENDING, PROCESSING, REJECTED

REJECTION_FEATURES = [
    "log_amount", "line_count", "product_count", "lead_days", "prior_orders", "prior_rejected_share",
    "month_of_year", "weekday",
]

LEARNED_AUC = 0.55  # ranking held-back orders better than this counts as having learned something


def rejection_features(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Per current order: value, size, promised lead time and the customer's earlier record.

    ``prior_orders`` and ``prior_rejected_share`` describe the customer's decided
    orders in strictly earlier months; they are computed on one row per customer
    and month, so a customer with very many orders never lands in one task.
    """
    decided = F.col("order_status").isin(COMPLETED, REJECTED)
    per_month = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_index("order_date").alias("m"))
        .agg(F.count(F.when(decided, 1)).alias("d"),
             F.count(F.when(F.col("order_status") == REJECTED, 1)).alias("r"))
    )
    earlier = Window.partitionBy("customer_id").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    history = per_month.select(
        "customer_id", "m",
        F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("prior_orders"),
        F.coalesce(F.sum("r").over(earlier), F.lit(0)).alias("prior_rejected"),
    )
    return (
        orders.withColumn("m", month_index("order_date"))
        .join(history, ["customer_id", "m"], "left")
        .join(totals, "order_id", "left")
        .select(
            "order_id", "customer_id", "store_id", "staff_id", "order_date", "order_status",
            F.log1p(F.greatest(F.coalesce("amount", F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
            F.coalesce("line_count", F.lit(0)).cast("double").alias("line_count"),
            F.coalesce("product_count", F.lit(0)).cast("double").alias("product_count"),
            F.coalesce(F.datediff("required_date", "order_date"), F.lit(0)).cast("double").alias("lead_days"),
            F.coalesce("prior_orders", F.lit(0)).cast("double").alias("prior_orders"),
            F.coalesce(F.try_divide(F.col("prior_rejected"), F.col("prior_orders")), F.lit(0.0)).alias("prior_rejected_share"),
            F.month("order_date").cast("double").alias("month_of_year"),
            F.dayofweek("order_date").cast("double").alias("weekday"),
            F.coalesce(F.col("store_id").cast("string"), F.lit("unknown")).alias("store_key"),
        )
    )


def _rejection_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="store_key", outputCol="store_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["store_idx"], outputCols=["store_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=REJECTION_FEATURES + ["store_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_rejection_model(features: DataFrame):
    """Fit on decided orders (completed or rejected); the label is 1 for rejected."""
    decided = features.where(F.col("order_status").isin(COMPLETED, REJECTED)) \
        .withColumn("label", (F.col("order_status") == REJECTED).cast("double"))
    return _rejection_pipeline().fit(decided)


def rejection_auc(features: DataFrame, seed: int = 17, test_fraction: float = 0.25) -> float:
    """Area under the ROC curve on a held-out split of the decided orders."""
    decided = features.where(F.col("order_status").isin(COMPLETED, REJECTED)) \
        .withColumn("label", (F.col("order_status") == REJECTED).cast("double"))
    train, test = decided.randomSplit([1 - test_fraction, test_fraction], seed)
    model = _rejection_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def rejection_risks(features: DataFrame) -> DataFrame:
    """``(order_id, customer_id, store_id, order_date, order_status, rejection_risk, learned)`` for open orders.

    The model is first tried on decided orders held back from it.  Where it ranks
    them no better than chance would, nothing was learned: every open order gets
    the share of decided orders that were rejected, and ``learned`` is false.
    """
    open_orders = features.where(F.col("order_status").isin(PENDING, PROCESSING))
    decided = features.where(F.col("order_status").isin(COMPLETED, REJECTED))
    rejected = F.col("order_status") == REJECTED
    share, outcomes = decided.agg(F.avg(rejected.cast("double")), F.count_distinct(rejected)).first()
    learned = outcomes == 2 and rejection_auc(features) >= LEARNED_AUC
    if learned:
        scored = train_rejection_model(features).transform(open_orders) \
            .withColumn("rejection_risk", vector_to_array("probability")[1])
    else:
        scored = open_orders.withColumn("rejection_risk", F.lit(share).cast("double"))
    return scored.select("order_id", "customer_id", "store_id", "order_date", "order_status", "rejection_risk",
                         F.lit(learned).alias("learned"))


# How much the month before may count, as shares of a store's usual month; 0 is the plain run rate.
TRUST_IN_PAST = (0.0, 0.003, 0.01, 0.03, 0.1, 0.3)


def month_end_training_rows(backtest_rows: DataFrame) -> DataFrame:
    """Store-days with the plain run-rate forecast and the store's daily rate in the month before.

    ``past_rate`` is sales a working day in the store's last earlier month with
    orders, ``usual`` the mean total of those months over all stores.
    """
    days = F.col("month_elapsed") + F.col("month_remaining")
    months = (
        backtest_rows.groupBy("store", month_index("date").alias("m"))
        .agg(F.first("month_total").alias("total"), F.first(days).alias("days"))
    )
    earlier = Window.partitionBy("store").orderBy("m")
    past = months.select("store", "m", F.lag(F.try_divide("total", "days")).over(earlier).alias("past_rate"),
                         F.lag("total").over(earlier).alias("past_total"))
    per_month = past.groupBy("m").agg(F.avg("past_total").alias("usual"))
    return (
        backtest_rows.withColumn("m", month_index("date"))
        .join(past.drop("past_total"), ["store", "m"], "left")
        .join(per_month, "m", "left")
        .withColumn("run_rate_forecast", month_end_estimate(0.0))
    )


def month_end_estimate(trust: float) -> Column:
    """Month-to-date plus the working days left at a rate between this month's and the last one's.

    This month's rate counts by what has been sold, the last one's by ``trust``
    times a usual month, so it fades as the month goes on and in large stores.
    """
    sold = F.greatest(F.coalesce("mtd", F.lit(0)), F.lit(0)).cast("double")
    own = F.coalesce(F.try_divide(F.coalesce("mtd", F.lit(0)), F.col("month_elapsed")), F.lit(0.0))
    past = F.coalesce("past_rate", own)
    weight = F.lit(trust) * F.coalesce("usual", F.lit(0.0))
    rate = F.coalesce(F.try_divide(own * sold + past * weight, sold + weight), own)
    return F.coalesce("mtd", F.lit(0)) + rate * F.coalesce("month_remaining", F.lit(0))


def train_month_end_model(rows: DataFrame) -> float:
    """How much to trust the month before: the choice that does best in the quarter that suits it least.

    The plain run rate is among the choices, so another one is only taken if it
    was better in every quarter seen.
    """
    errors = (
        rows.where("month_total is not null and month_elapsed > 0")
        .groupBy(F.floor(F.col("m") / 3).alias("quarter"))
        .agg(*[F.sum(F.abs(month_end_estimate(trust) - F.col("month_total"))).alias(str(i))
               for i, trust in enumerate(TRUST_IN_PAST)])
    ).drop("quarter").collect()  # one row a quarter
    worst = [max((row[i] / row[0] for row in errors if row[0]), default=1.0) for i in range(len(TRUST_IN_PAST))]
    return TRUST_IN_PAST[worst.index(min(worst))]


def predict_month_end(trust: float, rows: DataFrame) -> DataFrame:
    """Adds ``prediction``, the expected month total, to every row."""
    return rows.withColumn("prediction", month_end_estimate(trust))


def month_end_mae(trust: float, rows: DataFrame, column: str = "prediction") -> float:
    """Mean absolute error of ``column`` (the model, or ``run_rate_forecast``) against the totals."""
    known = predict_month_end(trust, rows.where("month_total is not null"))
    return known.agg(F.avg(F.abs(F.col(column) - F.col("month_total")))).first()[0]
