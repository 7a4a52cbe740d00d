"""Approximate statistics against exact answers; learned models against held-out data."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import duck
from shopfloor.operators import forecast as fc
from shopfloor.operators import models
from shopfloor.operators.orders import current_orders
from shopfloor.plans import calendar_jobs, model_jobs
from shopfloor.sources.tables import Tables

EXACT = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM store_orders) WHERE rn = 1),
lines AS (SELECT DISTINCT ON (order_id, item_id) * FROM order_lines),
amt AS (SELECT order_id, round(sum(list_price * quantity * (1 - discount)), 0)::BIGINT AS amount
        FROM lines GROUP BY order_id)
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_buyers_within_five_percent(spark, folder):
    _, exact = duck(EXACT + """
        SELECT last_day(order_date), count(DISTINCT CASE WHEN order_status = 4 THEN customer_id END)
        FROM cur GROUP BY 1""", folder)
    got = {r["month"]: r["buyers_estimate"] for r in model_jobs.approx_buying_customers_monthly(spark, folder).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_quantiles_within_rank_error(spark, folder):
    _, rows = duck(EXACT + """
        SELECT last_day(order_date), list(amount ORDER BY amount)
        FROM cur JOIN amt USING (order_id) WHERE order_status = 4 AND amount IS NOT NULL GROUP BY 1""", folder)
    got = {r["month"]: r for r in model_jobs.approx_order_amount_quantiles(spark, folder).collect()}
    assert set(got) == {m for m, _ in rows}
    for month, amounts in rows:
        n = len(amounts)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = max(1, math.floor(q * n - 0.01 * n)), min(n, math.ceil(q * n + 0.01 * n))
            assert got[month][col] in amounts[lo - 1:hi], (month, col)


def test_top_products_shares(spark, folder):
    _, rows = duck(EXACT + """
        , cl AS (SELECT last_day(c.order_date) AS month, l.product_id
                 FROM cur c JOIN lines l USING (order_id) WHERE c.order_status = 4)
        SELECT month, product_id, count(*) / sum(count(*)) OVER (PARTITION BY month)
        FROM cl GROUP BY month, product_id""", folder)
    true = {(m, p): s for m, p, s in rows if p is not None}
    got = {(r["month"], r["product_id"]): r["share"] for r in model_jobs.approx_top_products_monthly(spark, folder).collect()}
    for key, share in true.items():
        if share >= 0.01:
            assert key in got
    for key, share in got.items():
        assert true[key] >= 0.005 and abs(true[key] - share) <= 0.002


def test_rejection_model_learns_a_planted_signal(spark):
    # Made-up orders for the test: long promised lead times are usually rejected.
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        lead = rng.randint(1, 60)
        rejected = rng.random() < (0.85 if lead > 40 else 0.1)
        rows.append((i, i % 300, 3 if rejected else 4, lead, float(rng.randint(1, 9))))
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_status int, lead int, amount double")
    features = df.select(
        "order_id", "customer_id", F.lit(1).cast("bigint").alias("store_id"), F.lit(1).cast("bigint").alias("staff_id"),
        F.lit("2017-01-02").cast("date").alias("order_date"), "order_status",
        F.log1p("amount").alias("log_amount"), F.lit(1.0).alias("line_count"), F.lit(1.0).alias("product_count"),
        F.col("lead").cast("double").alias("lead_days"), F.lit(0.0).alias("prior_orders"),
        F.lit(0.0).alias("prior_rejected_share"), F.lit(1.0).alias("month_of_year"), F.lit(2.0).alias("weekday"),
        F.lit("1").alias("store_key"))
    assert models.rejection_auc(features) > 0.8


def test_rejection_scores_every_open_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scored = model_jobs.order_rejection_model(spark, folder)
    open_orders = current_orders(Tables(spark, folder).store_orders).where(F.col("order_status").isin(1, 2))
    assert scored.count() == open_orders.count()
    assert scored.where("rejection_risk is null or rejection_risk not between 0 and 1").count() == 0


def test_rejection_scores_admit_that_nothing_was_learned(spark, data_root):
    # Rejections are random in these tables, so no model can rank them.
    scored = model_jobs.order_rejection_model(spark, os.path.join(data_root, "sf0.01"))
    assert [r.learned for r in scored.select("learned").distinct().collect()] == [False]
    assert scored.select("rejection_risk").distinct().count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_month_end_model_beats_the_run_rate_on_held_out_months(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    daily = fc.daily_store_sales(current_orders(t.store_orders), t.order_lines, t.stores)
    rows = models.month_end_training_rows(fc.backtest_rows(daily, t.holidays)).where("month_elapsed > 0").cache()
    for start in ("2017-03-01", "2017-06-01"):
        trust = models.train_month_end_model(rows.where(F.col("date") < start))
        later = rows.where(F.col("date") >= start)
        assert models.month_end_mae(trust, later) < models.month_end_mae(trust, later, "run_rate_forecast")


def test_forecast_ranges_hold_four_times_in_five(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ranges = calendar_jobs.run_rate_forecast_ranges(spark, folder)
    actual = calendar_jobs.run_rate_backtest(spark, folder).where("store is not null and date >= '2018-01-01'")
    pairs = ranges.join(actual.withColumnRenamed("month_forecast", "expected"), ["store", "date"]).collect()
    assert len(pairs) == actual.count() == ranges.count()
    assert all(r.month_forecast == r.expected and (r.low is None) == (r.month_forecast is None) for r in pairs)
    known = [r for r in pairs if r.low is not None]
    held = sum(r.low <= r.month_total <= r.high for r in known) / len(known)
    assert len(known) > 900 and 0.75 <= held <= 0.85
    assert sum(r.high - r.low for r in known) <= 0.6 * sum(r.month_total for r in known)


def test_later_orders_leave_forecast_ranges_alone(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    daily = fc.daily_store_sales(current_orders(t.store_orders), t.order_lines, t.stores).where("store is not null").cache()
    end = F.lit("2018-03-15").cast("date")
    whole = fc.forecast_ranges(daily, t.holidays, "2018-01-01").where(F.col("date") <= end)
    then = fc.forecast_ranges(daily.where(F.col("date") <= end), t.holidays, "2018-01-01")
    assert sorted(then.collect()) == sorted(whole.collect())
