"""Appending to partitioned tables."""

from __future__ import annotations

from shopfloor.sources.sinks import append_rows


def test_append_to_a_table_without_rows(spark, tmp_path):
    path = str(tmp_path / "alerts")
    rows = spark.createDataFrame([("a", "run-1"), ("b", "run-2")], "rule string, run_id string")
    assert append_rows(rows.limit(0), path, by="run_id").count() == 0
    got = append_rows(rows, path, by="run_id").where("run_id = 'run-2'")
    assert [tuple(r) for r in got.select("rule", "run_id").collect()] == [("b", "run-2")]
