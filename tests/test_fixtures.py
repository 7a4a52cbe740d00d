"""Small hand-built cases with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import calendar as cal
from shopfloor.operators import forecast as fc
from shopfloor.operators import quality as q
from shopfloor.plans import sales_jobs
from shopfloor.sources.tables import SCHEMAS

D = dt.date.fromisoformat
TS = dt.datetime(2020, 1, 1)


def _write(spark, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="shopfloor-fixture-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1) \
            .write.parquet(f"{folder}/{name}.parquet")
    return folder


# --------------------------------------------------------------------------- sales

# Made-up orders, people and shops for the test.
SALES_ORDERS = [  # order, customer, status, date, staff, price
    (1, 1, 4, "2016-01-05", 1, 100), (2, 1, 4, "2016-01-20", 2, 100),
    (3, 1, 4, "2016-02-10", 1, 50), (4, 2, 3, "2016-02-11", 1, 30),
    (5, 1, 4, "2016-03-08", 1, 200), (6, 1, 3, "2016-03-09", 1, 57),
    (7, 3, 4, "2016-05-02", 1, 300), (8, 3, 1, "2016-05-03", 1, 40),
    (9, 3, 4, "2017-01-10", 1, 500),
]


@pytest.fixture(scope="module")
def sales_dir(spark):
    orders, lines = [], []
    for oid, cust, status, day, staff, price in SALES_ORDERS:
        d = D(day)
        shipped = d + dt.timedelta(days=20 if oid == 2 else 1)
        orders.append((oid, cust, status, d, d + dt.timedelta(days=10), shipped, 1, staff, TS))
        lines.append((oid, 1, 1, 1, price, 0))
    return _write(spark, {
        "store_orders": orders,
        "order_lines": [(o, i, p, qn, Decimal(pr), Decimal(dc)) for o, i, p, qn, pr, dc in lines],
        "products": [(1, "Bike", 1, 1, 2016, Decimal(100))],
        "brands": [(1, "Brand")],
        "staffs": [(1, "Ann", "Lee", "a@x.invalid", None, True, 1, None),
                   (2, "Bob", "Ray", "b@x.invalid", None, True, 1, 1)],
        "stores": [(1, "Shop", None, None, None, None, "CA", None)],
    })


# month: (completed, pending, lost, lost_ratio, trailing, ytd, yoy, lost_customers, retained)
EXPECTED = {
    "2016-01-31": (200, None, None, None, None, 200, None, 0, 0),
    "2016-02-29": (50, None, 30, 0.60, None, 250, None, 1, 1),
    "2016-03-31": (200, None, 57, 0.29, None, 450, None, 0, 1),
    "2016-05-31": (300, 40, None, None, 2.00, 750, None, 0, 0),
    "2017-01-31": (500, None, None, None, 2.73, 500, 2.50, 0, 1),
}
AS_WRITTEN = {
    "2016-02-29": {"retained_customers": 0},
    "2016-03-31": {"completed_amount": 600, "lost_amount": 171, "ytd_amount": 850},
    "2016-05-31": {"trailing_ratio": 1.06, "ytd_amount": 1150},
    "2017-01-31": {"trailing_ratio": 1.58},
}
FIELDS = ["completed_amount", "pending_amount", "lost_amount", "lost_ratio", "trailing_ratio",
          "ytd_amount", "yoy_ratio", "lost_customers", "retained_customers"]


@pytest.mark.parametrize("as_written", [False, True])
def test_monthly_sales_report(spark, sales_dir, as_written):
    rows = sales_jobs.monthly_sales_report(spark, sales_dir, as_written=as_written).collect()
    by_month: dict[str, list] = {}
    for r in rows:
        by_month.setdefault(str(r["month"]), []).append(r)
    assert set(by_month) == set(EXPECTED)
    # January's two managers tie at 100, so January appears once per tied leader.
    assert len(by_month["2016-01-31"]) == 2
    assert {r["top_manager"] for r in by_month["2016-01-31"]} == {"Ann Lee", "Bob Ray"}
    assert by_month["2016-01-31"][0]["delayed_orders"] == 1
    for month, values in EXPECTED.items():
        want = dict(zip(FIELDS, values))
        if as_written:
            want.update(AS_WRITTEN.get(month, {}))
        got = by_month[month][0]
        for field, value in want.items():
            assert got[field] == value, (month, field, got[field], value)


def test_leaders_first_keeps_one_row_per_month(spark, sales_dir):
    rows = sales_jobs.monthly_leaders_first(spark, sales_dir).collect()
    assert len(rows) == 5
    jan = [r for r in rows if str(r["month"]) == "2016-01-31"][0]
    assert jan["top_manager"] == "Ann Lee"
    assert jan["top_store"] == "Shop (CA)" and jan["top_product"] == "Bike (Brand)"


# --------------------------------------------------------------------------- integrity


@pytest.mark.parametrize("child,parent,default,as_written", [
    ([1, 2], [1, 2], 0, 0),
    ([1, 2, 2, None], [1], 1, 1),
    ([1, 2, 2, None], [1, None], 1, 0),
    ([1, 2, 2, None], [], 2, 2),
])
def test_orphan_key_count(spark, child, parent, default, as_written):
    c = spark.createDataFrame([(k,) for k in child], "k bigint")
    p = spark.createDataFrame([(k,) for k in parent], "k bigint")
    assert q.orphan_key_count(c, p, "k").first()["violations"] == default
    assert q.orphan_key_count(c, p, "k", null_aware=True).first()["violations"] == as_written


def test_gate_raises_and_reports(spark):
    report = spark.createDataFrame([("customer", 0, True), ("staff", 2, False)],
                                   "rule string, violations bigint, passed boolean")
    with pytest.raises(q.IntegrityGateFailed):
        q.integrity_gate(report, on_fail="raise")
    assert q.integrity_gate(report, on_fail="report").first()["total_violations"] == 2
    alerts = q.integrity_alerts(report).collect()
    assert [a["rule"] for a in alerts] == ["staff"]
    assert "staff" in alerts[0]["body"] and "2" in alerts[0]["body"]
    clean = spark.createDataFrame([("customer", 0, True)], "rule string, violations bigint, passed boolean")
    assert q.integrity_gate(clean, on_fail="raise").first()["passed"]


# --------------------------------------------------------------------------- calendar and forecast

# The twelve store holidays of the original 2016-2017 business calendar.
HOLIDAYS = ["2016-01-01", "2016-05-30", "2016-07-04", "2016-09-05", "2016-11-24", "2016-12-25",
            "2017-01-02", "2017-05-29", "2017-07-04", "2017-09-04", "2017-11-23", "2017-12-25"]


@pytest.fixture(scope="module")
def holidays(spark):
    return spark.createDataFrame([(D(h), "holiday") for h in HOLIDAYS], SCHEMAS["holidays"])


def test_calendar_sizes_and_progress(spark, holidays):
    calendar = cal.business_calendar(holidays, "2016-01-01", "2017-12-31")
    per_year = {r["y"]: (r["days"], r["working"]) for r in calendar.groupBy(F.year("date").alias("y")).agg(
        F.count(F.lit(1)).alias("days"), F.sum(F.col("is_working").cast("int")).alias("working")).collect()}
    assert per_year == {2016: (366, 256), 2017: (365, 254)}
    day = cal.working_day_progress(calendar).where(F.col("date") == "2017-05-12").first()
    assert (day["month_elapsed"], day["month_remaining"], day["year_elapsed"], day["year_remaining"]) \
        == (10, 12, 94, 160)
    assert calendar.where(F.col("date") == "2016-01-04").first()["weekday_name"] == "Monday"


def test_calendar_rejects_reversed_range(holidays):
    with pytest.raises(ValueError):
        cal.business_calendar(holidays, "2017-01-01", "2016-01-01")


def test_run_rate_forecast(spark, holidays):
    orders = [  # order, status, date, store
        (1, 4, "2017-01-03", 1, 8400), (2, 4, "2017-05-02", 1, 400), (3, 4, "2017-05-12", 1, 600),
        (4, 4, "2017-05-15", 1, 999), (5, 4, "2017-04-03", 2, 940), (6, 1, "2017-05-12", 2, 70),
    ]
    feed = spark.createDataFrame(
        [(o, 1, s, D(d), None, None, st, 1) for o, s, d, st, _ in orders],
        "order_id bigint, customer_id bigint, order_status int, order_date date, required_date date, "
        "shipped_date date, store_id bigint, staff_id bigint")
    lines = spark.createDataFrame([(o, 1, 1, 1, Decimal(p), Decimal(0)) for o, _, _, _, p in orders],
                                  SCHEMAS["order_lines"])
    stores = spark.createDataFrame([(1, "A", None, None, None, None, "CA", None),
                                    (2, "B", None, None, None, None, "CA", None)], SCHEMAS["stores"])
    daily = fc.daily_store_sales(feed, lines, stores)
    got = {r["store"]: r for r in fc.run_rate_forecast(daily, holidays, "2017-05-15").collect()}
    a, b = got["A"], got["B"]
    assert str(a["as_of_date"]) == "2017-05-12" and str(b["as_of_date"]) == "2017-05-12"
    assert (a["month_actual"], a["month_run_rate"], a["month_forecast"]) == (1000, 1200, 2200)
    assert (a["year_actual"], a["year_run_rate"], a["year_forecast"]) == (9400, 16000, 25400)
    assert (b["month_actual"], b["month_run_rate"], b["month_forecast"]) == (None, None, None)
    assert (b["year_actual"], b["year_run_rate"], b["year_forecast"]) == (940, 1600, 2540)


# --------------------------------------------------------------------------- clock

# Made-up swipes of four people for the test.
CLOCK_CASES = [  # person, days, times, expected group number (None: not reported)
    ("anna", ["05-03", "05-11", "05-19"], ["06:45", "12:10", "18:30"], 1),
    ("anna", ["05-04"], ["06:45", "12:10"], None),            # only the start of the other days
    ("boris", ["05-05", "05-06"], ["07:20", "16:05"], None),  # too few days
    ("boris", ["06-01", "06-02", "06-03", "06-04"], ["22:00"], 1),
    ("chloe", ["05-10", "05-12", "05-14"], ["05:55"], 1),
    ("chloe", ["05-20", "05-24", "05-27"], ["13:15", "21:40"], 2),
    ("deniz", ["05-31", "06-30"], ["09:00", "17:00"], None),  # equal, but in two months
]


@pytest.fixture(scope="module")
def clock(spark):
    rows = [(D(f"2021-{d}"), t, p) for p, days, times, _ in CLOCK_CASES for d in days for t in times]
    # Shuffled on purpose: results must not depend on input order.
    rows = rows[::-1]
    return spark.createDataFrame(rows, SCHEMAS["clock_entries"])


def test_gate_stops_the_dependent_job(spark, data_root):
    import os

    from shopfloor.plans import quality_jobs

    folder = os.path.join(data_root, "sf0.001")
    started = []

    def dependent(spark_, folder_):
        started.append(folder_)
        return sales_jobs.monthly_sales_report(spark_, folder_)

    # The small tables have orders without lines, so the gate fails.
    with pytest.raises(q.IntegrityGateFailed):
        quality_jobs.run_gated(spark, folder, dependent)
    assert started == []
    assert quality_jobs.run_gated(spark, folder, dependent, report_only=True).count() > 0
    assert started == [folder]
