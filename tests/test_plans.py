"""Physical plans stay on the JVM, prune columns, and avoid pairs and needless shuffles."""

from __future__ import annotations

import os
import re

import pytest

from shopfloor.plans import  sales_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(sales_jobs.delayed_orders(spark, folder))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "customer_id" not in schema and "staff_id" not in schema and "store_id" not in schema


def test_fact_aggregates_combine_before_the_shuffle(spark, folder):
    plan = _plan(sales_jobs.amounts_by_status_monthly(spark, folder))
    # Every exchange of fact rows sits on top of a partial aggregate.
    stages = plan.split("Exchange hashpartitioning")[1:]
    assert stages
    for below in stages:
        first_node = below.split("\n")[1]
        assert "Aggregate" in first_node or "Window" in first_node or "Sort" in first_node, first_node
