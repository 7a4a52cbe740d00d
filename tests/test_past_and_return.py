"""Past reports and returning customers: later rows must not change what was known before."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from shopfloor.operators import retention
from shopfloor.operators.orders import current_orders, order_amounts
from shopfloor.operators.revisions import amounts_as_reported
from shopfloor.plans import sales_jobs
from shopfloor.sources.tables import Tables

CUT_OFF = "2017-05-15"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_an_order_moves_between_buckets_and_months(spark):
    # Made-up versions: pending in January, completed in March, moved to February in April, then rejected.
    feed = spark.createDataFrame(
        [(1, 1, "2017-01-10", "2017-01-11 09:00:00"), (1, 4, "2017-01-10", "2017-03-31 23:59:59"),
         (1, 4, "2017-02-01", "2017-04-02 00:00:00"), (1, 3, "2017-02-01", "2017-05-01 00:00:00"),
         (1, 4, "2017-01-10", "2017-03-31 23:59:59"), (2, 9, "2017-04-05", "2017-03-01 00:00:00")],
        "order_id bigint, order_status int, order_date string, ingested_at string",
    ).withColumns({"order_date": F.col("order_date").cast("date"), "ingested_at": F.col("ingested_at").cast("timestamp")})
    amounts = spark.createDataFrame([(1, 100)], "order_id bigint, amount bigint")
    got = {(str(r.month)[:7], str(r.as_of)[:7]): r[2:] for r in amounts_as_reported(feed, amounts).collect()}
    assert got == {
        ("2017-01", "2017-01"): (None, 100, None), ("2017-01", "2017-02"): (None, 100, None),
        ("2017-01", "2017-03"): (100, None, None), ("2017-02", "2017-04"): (100, None, None),
        ("2017-02", "2017-05"): (None, None, 100),
        ("2017-04", "2017-04"): (None, None, None), ("2017-04", "2017-05"): (None, None, None),
    }


def test_later_arrivals_leave_earlier_reports_alone(spark, tables):
    amounts, end = order_amounts(tables.order_lines), dt.date(2017, 6, 30)
    whole = amounts_as_reported(tables.store_orders, amounts).collect()
    early = tables.store_orders.where(F.to_date("ingested_at") <= F.lit(end))
    then = amounts_as_reported(early.union(early), amounts).collect()
    assert sorted(then) == sorted(r for r in whole if r.as_of <= end)
    last = max(r.as_of for r in whole)
    now = sales_jobs.amounts_by_status_monthly(spark, tables.tables_dir).where(F.col("month") <= F.lit(last)).collect()
    assert sorted(map(tuple, now)) == sorted((r.month, *r[2:]) for r in whole if r.as_of == last)


def test_returned_customers_add_up_to_the_retained_ones(spark, tables):
    orders = current_orders(tables.store_orders)
    per_month = retention.cohort_retention(orders).groupBy("month").agg(F.sum("returned")).collect()
    retained = dict(map(tuple, sales_jobs.retained_customers_monthly(spark, tables.tables_dir).collect()))
    assert per_month and all(retained[r[0]] == r[1] for r in per_month)


def test_return_scores_rank_customers_and_ignore_later_rows(spark, tables):
    feed = tables.store_orders
    scores = {r.customer_id: r.score for r in retention.return_scores(feed, CUT_OFF).collect()}
    known = feed.where(F.col("ingested_at") < F.lit(CUT_OFF).cast("timestamp"))
    again = {r.customer_id: r.score for r in retention.return_scores(known, CUT_OFF).collect()}
    assert scores.keys() == again.keys() and all(abs(scores[c] - again[c]) < 1e-6 for c in scores)

    _, rows = duck("""
        SELECT DISTINCT customer_id FROM store_orders s
        WHERE ingested_at = (SELECT max(ingested_at) FROM store_orders o WHERE o.order_id = s.order_id)
          AND order_date BETWEEN DATE '2017-05-15' AND DATE '2017-05-15' + 89""", tables.tables_dir)
    back = {r[0] for r in rows}
    came, stayed = ([s for c, s in scores.items() if (c in back) == kind] for kind in (True, False))
    assert len(scores) >= 1000 and all(0 <= s <= 1 for s in scores.values())
    won = sum((a > b) + 0.5 * (a == b) for a in came for b in stayed)
    assert won >= 0.58 * len(came) * len(stayed)


def test_return_scores_without_a_past(spark, tables):
    start = tables.store_orders.agg(F.min("order_date")).first()[0]
    assert retention.return_scores(tables.store_orders, str(start)).count() == 0
    first = retention.return_scores(tables.store_orders, str(start + dt.timedelta(days=60)), days=90)
    assert first.select("score").distinct().count() == 1
