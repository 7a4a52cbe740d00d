"""Properties checked on small random inputs against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopfloor.operators import calendar as cal
from shopfloor.operators.sales import customer_months, valued_current_orders
from shopfloor.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
START = dt.date(2016, 1, 1)
day_offsets = st.integers(min_value=0, max_value=90)


@SETTINGS
@given(st.sets(st.integers(min_value=0, max_value=730), max_size=20))
def test_elapsed_plus_remaining_is_constant(spark, holiday_offsets):
    holidays = spark.createDataFrame(
        [(START + dt.timedelta(days=h), "h") for h in holiday_offsets], SCHEMAS["holidays"])
    progress = cal.working_day_progress(cal.business_calendar(holidays, "2016-01-01", "2017-12-31"))
    month_totals = progress.groupBy(F.trunc("date", "month")).agg(
        F.countDistinct(F.col("month_elapsed") + F.col("month_remaining")).alias("n"))
    year_totals = progress.groupBy(F.year("date")).agg(
        F.countDistinct(F.col("year_elapsed") + F.col("year_remaining")).alias("n"))
    assert month_totals.where("n != 1").count() == 0
    assert year_totals.where("n != 1").count() == 0


TIMES = ["08:00", "8:00", "09:15", "12:30", "17:45", "17:45:10"]


def _brute_force_groups(rows, min_days=3):
    days = defaultdict(list)
    for date, time, person in rows:
        h, m = int(time.split(":")[0]), int(time.split(":")[1])
        days[(person, date)].append((h, m, time))
    groups = defaultdict(list)
    for (person, date), entries in days.items():
        signature = tuple(t.replace(":", "") for _, _, t in sorted(entries))
        groups[(person, date.year, date.month, signature)].append(date)
    kept = set()
    for key, dates in groups.items():
        if len(dates) >= min_days:
            person = key[0]
            kept.update((person, d) for d in dates)
    return kept


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from([1, 2, 3, 4]), st.integers(0, 150),
                          st.integers(1, 50)), min_size=1, max_size=25))
def test_as_written_weights_equal_the_literal_join(spark, raw):
    orders = [(i + 1, c, s, START + dt.timedelta(days=d), None, None, 1, 1, dt.datetime(2020, 1, 1))
              for i, (c, s, d, _) in enumerate(raw)]
    lines = [(i + 1, 1, 1, 1, Decimal(price), Decimal(0)) for i, (_, _, _, price) in enumerate(raw)]
    feed = spark.createDataFrame(orders, SCHEMAS["store_orders"])
    line_df = spark.createDataFrame(lines, SCHEMAS["order_lines"])
    rows = customer_months(valued_current_orders(feed, line_df), as_written=True).collect()
    got = defaultdict(int)
    for r in rows:
        if r["completed_sum"] is not None:
            got[r["month"]] += r["completed_sum"] * r["weight"]
    # The literal join: each completed order repeated once per earlier-month completed
    # order of its customer (order 3 never joined), at least once.
    want = defaultdict(int)
    for oid, cust, status, date, *_ in orders:
        if status != 4:
            continue
        month_key = date.year * 12 + date.month
        k = 0 if oid == 3 else sum(
            1 for o2, c2, s2, d2, *_ in orders
            if c2 == cust and s2 == 4 and d2.year * 12 + d2.month < month_key)
        month_end = (date.replace(day=28) + dt.timedelta(days=4))
        month_end = month_end - dt.timedelta(days=month_end.day)
        want[month_end] += raw[oid - 1][3] * max(1, k)
    assert dict(got) == dict(want)



def _brute_force_signature_groups(rows, min_days=1):
    """Every entry's (person, date, time, position, day_rank, group_size, group_no)."""
    days = defaultdict(list)
    for date, time, person in rows:
        h, m = int(time.split(":")[0]), int(time.split(":")[1])
        days[(person, date)].append((h, m, time))
    lists = {k: tuple(t.replace(":", "") for _, _, t in sorted(v)) for k, v in days.items()}
    months = defaultdict(lambda: defaultdict(list))
    for (person, date), signature in lists.items():
        months[(person, date.year, date.month)][signature].append(date)
    out = []
    for (person, _, _), groups in months.items():
        kept = sorted(s for s, dates in groups.items() if len(dates) >= min_days)
        for group_no, signature in enumerate(kept, 1):
            dates = sorted(groups[signature])
            for day_rank, date in enumerate(dates, 1):
                for position, (_, _, time) in enumerate(sorted(days[(person, date)]), 1):
                    out.append((person, date, time, position, day_rank, len(dates), group_no))
    return sorted(out)


# Lists built from runs of repeated times, so days differ by a run's length or by
# being a prefix of another, the cases where list order is easy to get wrong.
RUN_TIMES = ["08:00", "8:00", "09:15", "9:15", "12:30"]
day_lists = st.lists(st.lists(st.sampled_from(RUN_TIMES), min_size=1, max_size=5), min_size=1, max_size=4)
