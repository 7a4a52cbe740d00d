"""The keyed-table merge: batch order, re-offered batches, crashed runs and snapshots."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from shopfloor.sources import versioned

SCHEMA = "k bigint, v timestamp, payload string, batch string"


def _rows(seed: int) -> list[tuple]:
    """Made-up versions of 40 keys over 6 batches, with identical copies and late older rows."""
    rnd = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for k in range(40):
        for _ in range(rnd.randint(1, 5)):
            v = base + dt.timedelta(hours=rnd.randint(0, 200))
            rows.append((k, v, f"{k}@{v.isoformat()}", f"b{rnd.randint(0, 5)}"))
    rows += rows[:7]  # identical copies, possibly in the same batch
    rows += [(r[0], r[1], r[2], "b5") for r in rows[:5]]  # an older copy arriving in a later batch
    return rows


def _brute(rows: list[tuple]) -> set[tuple]:
    best = {}
    for k, v, p, _ in rows:
        if k not in best or v > best[k][0]:
            best[k] = (v, p)
    return {(k, v, p) for k, (v, p) in best.items()}


def _got(df) -> set[tuple]:
    return {(r["k"], r["v"], r["payload"]) for r in df.select("k", "v", "payload").collect()}


def _apply(spark, rows, path):
    return versioned.apply_batches(spark.createDataFrame(rows, SCHEMA), path, keys=["k"], version="v")


def test_one_run_equals_latest_per_key(spark, tmp_path):
    rows = _rows(1)
    assert _got(_apply(spark, rows, str(tmp_path / "t"))) == _brute(rows)


@pytest.mark.parametrize("seed", [2, 3])
def test_batch_order_and_split_do_not_matter(spark, tmp_path, seed):
    rows = _rows(seed)
    labels = sorted({r[3] for r in rows})
    random.Random(seed).shuffle(labels)
    path = str(tmp_path / "t")
    for label in labels:  # one run per batch, in shuffled order
        got = _apply(spark, [r for r in rows if r[3] == label], path)
    assert _got(got) == _brute(rows)
    assert _got(got) == _got(_apply(spark, rows, str(tmp_path / "whole")))


def test_reoffered_batches_make_no_new_run(spark, tmp_path):
    rows = _rows(4)
    path = str(tmp_path / "t")
    first = _got(_apply(spark, rows, path))
    again = _got(_apply(spark, rows, path))
    assert first == again == _brute(rows)
    runs = spark.read.parquet(os.path.join(path, "_commits")).select("run").distinct().count()
    assert runs == 1


def test_uncommitted_run_is_ignored_then_rewritten(spark, tmp_path):
    rows = _rows(5)
    early = [r for r in rows if r[3] in ("b0", "b1", "b2")]
    late = [r for r in rows if r[3] not in ("b0", "b1", "b2")]
    path = str(tmp_path / "t")
    _apply(spark, early, path)
    # A crashed second run: its folder is written but it was never committed.
    junk = spark.createDataFrame([(999, dt.datetime(2030, 1, 1), "junk")], "k bigint, v timestamp, payload string")
    junk.write.parquet(os.path.join(path, "runs", "run=2"))
    assert _got(versioned.read_keyed(spark, path, ["k"], "v")) == _brute(early)
    assert _got(_apply(spark, late, path)) == _brute(rows)


def test_snapshots_bound_the_runs_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "SNAPSHOT_EVERY", 2)
    rows = _rows(6)
    path = str(tmp_path / "t")
    for label in sorted({r[3] for r in rows}):
        got = _apply(spark, [r for r in rows if r[3] == label], path)
    assert _got(got) == _brute(rows)
    snaps = sorted(r[0] for r in spark.read.parquet(os.path.join(path, "_snapshots")).collect())
    assert snaps == [2, 4, 6]
    # The newest snapshot is read alone, without any run folder.
    files = versioned.read_keyed(spark, path, ["k"], "v").inputFiles()
    assert files and all("snapshots/upto=6" in f for f in files)


def test_empty_input_gives_empty_table(spark, tmp_path):
    got = _apply(spark, [], str(tmp_path / "t"))
    assert got.count() == 0
    assert set(got.columns) == {"k", "v", "payload"}
