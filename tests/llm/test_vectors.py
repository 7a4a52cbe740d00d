"""Near-duplicate and whitened vectors against full comparisons, on made-up vectors with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import jobs, vector_graphs, whitening

# Extra columns named like inner ones.
SCHEMA = "vec_id bigint, embedding array<float>, node string, shard string, x string"
ODD = [(5, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [2.0, 4.0, 0.0]), (7, None), (8, [0.0, 0.0]), (9, [float("inf")]),
       (None, [1.0, 2.0]), (10, []), (11, [1.0, None])]


def _table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", None) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def crowds(spark):
    """Three crowds of near-duplicates, each a third of all rows, and odd rows."""
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(3, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 3] + draw.normal(size=8) * 0.12]) for i in range(20, 320)]
    return [*rows, (3, rows[7][1]), *ODD]


def _linked_by_comparing_all(rows, least):
    usable = [i for i, (key, v) in enumerate(rows)
              if key is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.zeros((len(usable), 8))
    for at, i in enumerate(usable):
        x[at, :len(rows[i][1])] = rows[i][1]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    reach = near.copy()
    while not np.array_equal(reach, wider := reach @ reach):
        reach = wider
    out = {i: (0, key) for i, (key, _) in enumerate(rows)}
    for at, i in enumerate(usable):
        out[i] = (int(near[at].sum()) - 1, min(rows[usable[j]][0] for j in np.flatnonzero(reach[at])))
    return sorted(((key, *out[i]) for i, (key, _) in enumerate(rows)), key=str)


def test_links_equal_a_full_comparison(spark, crowds):
    found = vector_graphs.near_duplicate_vectors(_table(spark, crowds), least=0.95).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=str) == _linked_by_comparing_all(crowds, 0.95)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_tables_without_usable_vectors(spark):
    assert vector_graphs.near_duplicate_vectors(_table(spark, [])).count() == 0
    only = vector_graphs.near_duplicate_vectors(_table(spark, [(7, None)])).collect()
    assert [tuple(r) for r in only] == [(7, 0, 7, True)]
    assert whitening.whiten(_table(spark, [])).count() == 0
    assert whitening.whiten(_table(spark, [(1, [1.0, 2.0])] * 2)).count() == 0  # no variance


def test_graph_finds_planted_partners():
    draw = np.random.default_rng(2)
    v = vector_graphs._unit(draw.normal(size=(4000, 48)))
    q = vector_graphs._unit(v[:1000] + 0.02 * draw.normal(size=(1000, 48)))
    levels = vector_graphs.build_graph(v.astype(np.float32))
    beam = vector_graphs.audited_beam(levels, v, 0.95)
    rows, hits = vector_graphs.links_within(levels, v, q, 0.95, beam)
    assert len(levels) == 3 and beam * vector_graphs.DEGREE < len(v)
    assert (rows == hits).sum() >= 0.99 * len(q)


def test_search_keeps_the_best_and_sorts_only_what_enters_the_beam(monkeypatch):
    draw = np.random.default_rng(3)
    v = vector_graphs._unit(draw.normal(size=(3000, 24))).astype(np.float32)
    graph = np.argsort(-(v @ v.T), axis=1)[:, 1:vector_graphs.DEGREE + 1]
    widths, sort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda x, **how: widths.append(x.shape[1]) or sort(x, **how))
    ids, near = vector_graphs._look_up(graph, v, v[:200], np.zeros((200, 1), int), 32)
    assert np.allclose(near, (v[ids] * v[:200, None]).sum(axis=2), atol=1e-5) and (np.diff(near, axis=1) <= 0).all()
    assert all(len({*row}) == 32 for row in ids.tolist())
    assert np.mean(widths) < 32 + 4 * vector_graphs.DEGREE / 2  # a step meets four vectors' neighbours

    few = vector_graphs._look_up(np.array([[1, -1], [0, 2], [1, -1]]), v[:3], v[:1], np.zeros((1, 1), int), 5)
    assert sorted(few[0][0].tolist()) == [-1, -1, 0, 1, 2] and (few[1][0, 3:] == -np.inf).all()


def test_whitening_equals_an_eigen_decomposition(spark):
    draw = np.random.default_rng(1)
    v = np.round(draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)), 2)
    v = np.c_[v, v[:, 0], np.ones(400)]  # one dimension repeated, one constant
    rows = [(i, list(map(float, x))) for i, x in enumerate(v)] + [(7, list(map(float, v[7]))), (500, None), (501, [None])]
    got = whitening.whiten(_table(spark, rows), components=16).toPandas()

    x = np.floor(64 * v.astype(np.float32).astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    variance, axes = variance[::-1][:6], axes[:, ::-1][:, :6]
    assert len(got) == 401 * 6 and set(got["n"]) == {n}  # six dimensions vary independently
    assert got["identity_error"].max() < 1e-10
    assert np.allclose(got.groupby("component")["explained"].first(), variance / variance.sum(), rtol=1e-9)
    one = got[got["vec_id"] != 7].sort_values(["vec_id", "component"])
    keep = np.arange(400) != 7
    assert one[one["component"] == 1]["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1)[keep].tolist()
    want = ((x - sums / n) @ axes / np.sqrt(variance))[keep]
    assert np.allclose(np.abs(one["whitened"].to_numpy().reshape(-1, 6)), np.abs(want), atol=1e-8)


def test_nearly_dependent_dimensions_stay_accurate():
    draw = np.random.default_rng(4)
    y = draw.normal(size=(500, 5)) * [1e9, 1e6, 1e3, 1, 1e-2]  # their squares span more digits than a double has
    factors = []
    for _ in range(4):
        q = y
        for factor in factors:
            q = whitening.solve_triangular(q, factor)
        factors.append(whitening.cholesky(q.T @ q, len(y), shifted=not factors))
    r = np.eye(5)
    for factor in factors:
        r = factor @ r
    assert np.allclose(np.linalg.svd(r)[1], np.linalg.svd(y)[1], rtol=1e-6)


def test_vector_jobs_cover_every_row(spark, data_root):
    tables = f"{data_root}/sf0.001"
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    near = jobs.near_duplicate_vectors(spark, tables)
    assert near.columns == ["vec_id", "n_links", "component_id", "kept"] and near.count() == vectors.count()
    white = jobs.whitened_vectors(spark, tables).groupBy("component").agg(
        F.count("*").alias("rows"), F.avg("whitened").alias("mean"), F.var_pop("whitened").alias("spread")).collect()
    assert len(white) == 16
    assert all(r.rows == vectors.count() and abs(r.mean) < 1e-9 and abs(r.spread - 1) < 1e-9 for r in white)
