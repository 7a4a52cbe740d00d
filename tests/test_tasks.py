"""Large tables get more tasks, not larger ones, and give the same rows."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

import pytest

from shopfloor.operators import orders, quality, tasks
from shopfloor.sources import ingest
from shopfloor.sources.tables import SCHEMAS


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    monkeypatch.setattr(tasks, "FEW_TASKS", 2)


def _lines(spark, n=40):
    """Two lines for each order, and a second copy of every first line."""
    rows = [(o, i, o % 7 + i, 2, Decimal("10.00"), Decimal("0.10")) for o in range(n) for i in (1, 2, 1)]
    return spark.createDataFrame(rows, SCHEMAS["order_lines"])


def _shuffles(df):
    """Number of partitions of each shuffle in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\), ", plan)]


def test_order_totals_deal_out_many_lines(spark, small_tasks):
    totals = orders.order_totals(_lines(spark))
    assert _shuffles(totals) == [12]
    assert sorted(map(tuple, totals.collect())) == [(o, 36, 2) for o in range(40)]


def test_late_versions_deal_out_many_versions(spark, small_tasks):
    seen = dt.datetime(2018, 5, 2)
    versions = [(o, dt.date(2018, 5, 1), seen + dt.timedelta(days=d)) for o in range(30) for d in (0, 0, 40)]
    feed = spark.createDataFrame(versions, "order_id bigint, order_date date, ingested_at timestamp")
    monthly = quality.late_versions_monthly(feed, orders.order_amounts(_lines(spark)))
    assert {9, 12} <= set(_shuffles(monthly))
    assert [tuple(r) for r in monthly.collect()] == [(dt.date(2018, 5, 31), 60, 30, 30, 30 * 36)]


def _ingested(spark):
    """Clean and bad lines: orders 0 to 29 are known, one line has no order and one no product."""
    price = (Decimal("10.00"), Decimal("0.10"))
    odd = spark.createDataFrame([(None, 1, 1, 2, *price), (3, 9, None, 2, *price)] * 2, SCHEMAS["order_lines"])
    feed = spark.range(30).selectExpr("id order_id").union(spark.sql("select cast(null as bigint) from range(2)"))
    return ingest.validate_order_lines(_lines(spark).union(odd), feed)


def test_ingestion_deals_out_many_lines_and_sorts_none(spark, monkeypatch):
    few = [sorted(map(str, rows.collect())) for rows in _ingested(spark)]
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    monkeypatch.setattr(tasks, "FEW_TASKS", 2)
    clean, bad = _ingested(spark)
    assert set(_shuffles(clean)) == {13}
    assert "Sort" not in clean._jdf.queryExecution().executedPlan().toString()
    assert [sorted(map(str, rows.collect())) for rows in (clean, bad)] == few
    assert clean.count() == 60
    assert sorted((r["order_id"] or -1, r["reason"]) for r in bad.collect()) == [
        (-1, "unknown_order"), (3, "product_missing"), *[(o, "unknown_order") for o in range(30, 40) for _ in (1, 2)]]
