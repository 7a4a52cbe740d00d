"""Jobs over tables stored as folders of part files, in deliveries, and run again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import calendar_jobs, ingest_jobs, quality_jobs
from shopfloor.sources.sinks import read_current, table_location
from shopfloor.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each written as a folder of three part files."""
    target = str(tmp_path_factory.mktemp("tables"))
    for name in SCHEMAS:
        read_table(spark, os.path.join(data_root, "sf0.001"), name).repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


def _rows(df, columns=None):
    return sorted(map(str, df.select(*(columns or sorted(df.columns))).collect()))


@pytest.mark.parametrize("morning_first", [True, False])
def test_merge_takes_one_day_in_two_deliveries(spark, data_root, tmp_path, morning_first):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "store_orders")
    morning = F.hour("ingested_at") < 12
    for part in ((morning, ~morning) if morning_first else (~morning, morning)):
        feed.where(part).write.mode("append").parquet(f"{tmp_path}/store_orders.parquet")
        merged = ingest_jobs.merge_order_changes(spark, str(tmp_path))
    latest = feed.groupBy("order_id").agg(F.max("ingested_at").alias("ingested_at"))
    assert _rows(merged, ["order_id", "ingested_at"]) == _rows(latest, ["order_id", "ingested_at"])


def test_results_outlive_a_second_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = calendar_jobs.build_business_calendar(spark, folder)
    second = calendar_jobs.build_business_calendar(spark, folder)
    assert _rows(first) == _rows(second)
    assert _rows(read_current(spark, table_location(spark, folder, "calendar"))) == _rows(second)


def test_integrity_gate_runs_on_folders(spark, folders):
    assert quality_jobs.integrity_gate_run(spark, folders).count() == 4
