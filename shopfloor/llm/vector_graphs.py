"""Near-duplicate vectors through hierarchical navigable small-world graphs.

Vectors are dealt into shards, and each shard gets a graph that links every
vector to similar ones, with ever fewer vectors on the levels above.  A search
walks down the levels towards the query and keeps a beam of the most similar
vectors seen.  Every vector is looked up in every shard.

A shard audits its graph before use: it looks up blurred copies of its own
vectors and widens the beam until nearly all links are found that a full
comparison finds.  A query whose beam holds nothing but near-duplicates gets a
wider one, up to the whole shard.  Each link is verified in double precision.

Equal vectors are one node with a number of copies.  A pair of shards reports
how many links each vector has and the groups that they form, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import finite_vector, map_batches, matrix, stored
from shopfloor.llm.components import connected_components, merge_labels

LEAST_SHARDS, SHARD = 4, 1 << 15   # shards, and vectors in one of them
DEGREE = 24                        # links a vector keeps on each level
THINNING = 16                      # vectors of a level for each one of the level above
BUILD_BEAM, FIRST_BEAM = 48, 32
TOGETHER = 256                     # vectors inserted or looked up in step
PROBES, RECALL = 512, 0.995        # blurred copies in an audit, and the share of links to be found


def _look_up(graph: np.ndarray, v: np.ndarray, q: np.ndarray, entry: np.ndarray,
             beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` most similar vectors met on a walk from ``entry``, for all queries in step.

    ``graph`` lists each vector's neighbours, missing ones as -1.  So does the result, most similar first.
    """
    seen = np.zeros((len(q), len(graph) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    ids, near = np.full((len(q), beam), -1), np.full((len(q), beam), -np.inf, np.float32)
    unread, active, new = np.zeros((len(q), beam), bool), np.arange(len(q)), entry
    while len(active):
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        score = np.matmul(v.take(new, axis=0), q[active, :, None])[:, :, 0]
        score[new < 0] = -np.inf
        # Few of them are better than the beam's last vector; only those are sorted in.
        better = score > near[active, -1:]
        row, at = np.nonzero(better)
        place = np.cumsum(better, axis=1)[row, at] - 1
        entering = np.full((len(active), place.max(initial=-1) + 1), -1)
        entering_score = np.full(entering.shape, -np.inf, np.float32)
        entering[row, place], entering_score[row, place] = new[row, at], score[row, at]
        score, new = np.c_[near[active], entering_score], np.c_[ids[active], entering]
        order = np.argsort(-score, axis=1)[:, :beam]
        near[active], ids[active] = (np.take_along_axis(x, order, 1) for x in (score, new))
        fresh = np.take_along_axis(np.c_[unread[active], np.ones((len(active), new.shape[1] - beam), bool)], order, 1)
        fresh &= near[active] > -np.inf
        read = fresh & (np.cumsum(fresh, axis=1) <= max(4, beam // 16))
        unread[active] = fresh & ~read
        going = read.any(axis=1)
        step = np.where(read, ids[active], -1)[going]
        step = -np.sort(-step, axis=1)[:, :max(4, beam // 16)]
        active = active[going]
        new = np.where(step[:, :, None] < 0, -1, graph[step]).reshape(len(active), step.shape[1] * graph.shape[1])
    return ids, near


def _enter(above: list[np.ndarray], v: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Where to start on the level below ``above``: vectors met on the way down."""
    entry = np.zeros((len(q), 1), int)
    for graph in above:
        entry = _look_up(graph, v, q, entry, 4)[0]
    return entry


def _varied(v: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each row's candidates the ``DEGREE`` to link to, most similar first.

    A candidate closer to one already taken than to the vector itself comes
    last, so that a crowd of near-duplicates doesn't use up all links.
    """
    order = np.argsort(-near, axis=1)
    ids, near = (np.take_along_axis(x, order, 1) for x in (ids, near))
    x = v.take(ids, axis=0)
    between = x @ x.transpose(0, 2, 1)
    behind, again = np.zeros(ids.shape, bool), near == -np.inf
    for c in range(ids.shape[1]):
        taken, later = ~(behind[:, c] | again[:, c])[:, None], slice(c + 1, None)
        behind[:, later] |= taken & (between[:, c, later] > near[:, later])
        again[:, later] |= ids[:, c:c + 1] == ids[:, later]
    order = np.argsort(behind + 2 * again, axis=1, kind="stable")[:, :DEGREE]
    return np.where(np.take_along_axis(again, order, 1), -1, np.take_along_axis(ids, order, 1))


def _insert(graph: np.ndarray, above: list[np.ndarray], v: np.ndarray, first: int, stop: int) -> None:
    """Link the vectors from ``first`` to ``stop`` to those before them and to each other."""
    q = v[first:stop]
    near = q @ q.T
    np.fill_diagonal(near, -np.inf)
    ids = np.tile(np.arange(first, stop), (len(q), 1))
    if len(q) > BUILD_BEAM:
        ids = np.argpartition(-near, BUILD_BEAM, axis=1)[:, :BUILD_BEAM]
        near, ids = np.take_along_axis(near, ids, 1), ids + first
    if first:
        old = _look_up(graph[:first], v, q, np.minimum(_enter(above, v, q), first - 1), BUILD_BEAM)
        ids, near = np.c_[old[0], ids], np.c_[old[1], near]
    links = _varied(v, ids, near)
    graph[first:stop, :links.shape[1]] = links
    # The way back: each vector linked to chooses anew among its links and the most similar newcomers.
    source, target = np.repeat(np.arange(first, stop), links.shape[1]), links.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-(v[source] * v[target]).sum(axis=1), target))
    source, target = source[order], target[order]
    chosen, start, size = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(start, size)
    offered = np.full((len(chosen), DEGREE), -1)
    offered[np.repeat(np.arange(len(chosen)), size)[place < DEGREE], place[place < DEGREE]] = source[place < DEGREE]
    for part in range(0, len(chosen), TOGETHER):
        at, ids = chosen[part:part + TOGETHER], np.c_[graph[chosen], offered][part:part + TOGETHER]
        near = np.where(ids < 0, -np.inf, np.matmul(v[ids], v[at, :, None])[:, :, 0])
        graph[at] = _varied(v, ids, near)


def build_graph(v: np.ndarray) -> list[np.ndarray]:
    """Levels of links, the smallest first; each covers the first rows of ``v``, which are in random order."""
    sizes = [len(v)]
    while sizes[-1] > 2 * THINNING:
        sizes.append(sizes[-1] // THINNING)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        graph, first = np.full((size, DEGREE), -1, np.int32), 0
        while first < size:
            stop = min(size, first + min(max(first, 2 * THINNING), TOGETHER))
            _insert(graph, levels, v, first, stop)
            first = stop
        levels.append(graph)
    return levels


def links_within(levels: list[np.ndarray], v: np.ndarray, q: np.ndarray, least: float,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``q`` and a row of ``v`` with a cosine of at least ``least``.

    Both hold vectors of length one.  Where a beam comes back full of links the search is repeated with a wider one.
    """
    coarse, found, todo = v.astype(np.float32), [], np.arange(len(q))
    while len(todo):
        wider, whole = [], beam * DEGREE >= len(v)  # such a beam would meet every vector
        for part in np.split(todo, range(TOGETHER, len(todo), TOGETHER)):
            if whole:
                row, hit = np.nonzero(q[part] @ v.T >= least)
            else:
                asked = q[part].astype(np.float32)
                ids, near = _look_up(levels[-1], coarse, asked, _enter(levels[:-1], coarse, asked), beam)
                full = near[:, -1] >= least - 1e-5
                wider.append(part[full])
                row, at = np.nonzero((near >= least - 1e-5) & ~full[:, None])
                hit = ids[row, at]
                sure = np.einsum("ij,ij->i", q[part[row]], v[hit]) >= least
                row, hit = row[sure], hit[sure]
            found.append((part[row], hit))
        todo, beam = np.concatenate([np.zeros(0, int), *wider]), beam * 4
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2


def audited_beam(levels: list[np.ndarray], v: np.ndarray, least: float) -> int:
    """The narrowest beam that finds nearly all links of blurred copies of the shard's own vectors."""
    draw = np.random.default_rng(0)
    some = v[draw.permutation(len(v))[:PROBES]]
    noise = draw.normal(size=some.shape)
    noise -= (noise * some).sum(axis=1, keepdims=True) * some
    blur = min(1.0, least + 1e-3)  # as far away as links reach
    probes = blur * some + np.sqrt(1 - blur * blur) * _unit(noise)
    real, beam = (probes @ v.T >= least).sum(), FIRST_BEAM
    while beam * DEGREE < len(v) and len(links_within(levels, v, probes, least, beam)[0]) < RECALL * real:
        beam *= 2
    return beam


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-300)


def _build(width: int, least: float):
    """One row for each shard: its nodes, their copies and unit vectors, the graph and its beam."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.random.default_rng(0).permutation(np.argsort(rows.column("node").to_numpy())))
        v = _unit(matrix(rows.column("embedding").combine_chunks(), width).astype(float))
        levels = build_graph(v.astype(np.float32))
        return pa.table({"shard": rows.column("shard")[:1], "nodes": [rows.column("node").to_numpy().tobytes()],
                         "copies": [rows.column("copies").to_numpy().tobytes()], "vectors": [v.tobytes()],
                         "levels": [[g.tobytes() for g in levels]], "beam": [audited_beam(levels, v, least)]})
    return run


def _meet(width: int, least: float):
    """Look up one shard's vectors in another's graph: ``node``, ``root`` of its group here, ``n`` links."""
    def run(batch: pa.RecordBatch) -> list:
        out = []
        for row in batch.to_pylist():
            asking, nodes, copies = (np.frombuffer(row[c], np.int64) for c in ("asking", "nodes", "copies"))
            q, v = (np.frombuffer(row[c]).reshape(-1, width) for c in ("queries", "vectors"))
            levels = [np.frombuffer(g, np.int32).reshape(-1, DEGREE) for g in row["levels"]]
            a, b = links_within(levels, v, q, least, row["beam"])
            other = asking[a] != nodes[b]
            a, b = a[other], b[other]
            known, at = np.unique(np.r_[asking[a], nodes[b]], return_inverse=True)
            root = merge_labels(np.arange(len(known)), at[:len(a)], at[len(a):])
            n = np.zeros(len(known), np.int64)
            np.add.at(n, at[:len(a)], copies[b])
            out.append((known, known[root], n))
        return [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*out)] if out else [[], [], []]

    return lambda: run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if the cosine of their vectors is at least ``least``.
    ``component_id`` is the smallest ``vec_id`` reachable over links; the row
    that has it is ``kept``.  Rows without an id, and vectors that are missing,
    zero or hold a missing or non-finite number, link with nothing.  Shorter
    vectors count as filled up with zeros.  Repeated rows are copies of each
    other and come out repeated; extra columns are ignored.
    """
    plain = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite_vector() & F.exists("embedding", lambda c: c != 0),
                        F.lit(False))
    classes = stored(plain.where(usable).groupBy("embedding")
                     .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()))
    total, width = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return plain.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    shards = max(LEAST_SHARDS, -(-total // SHARD))
    built = stored(classes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards))).groupBy("shard").applyInArrow(
        _build(width, least), "shard bigint, nodes binary, copies binary, vectors binary, levels array<binary>, beam bigint"))
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))
    asking = built.select(F.col("nodes").alias("asking"), F.col("vectors").alias("queries"),
                          F.col("shard").alias("asker"), F.explode(every).alias("shard"))
    asked = built.withColumn("asker", F.explode(every))  # each two shards meet in a row, and so in a task, of their own
    met = stored(map_batches(asking.join(asked, ["asker", "shard"]).drop("asker", "shard"),
                             "node bigint, root bigint, n bigint", _meet(width, least), rows=1))
    links = met.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connected_components(met.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = (classes.join(links, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    found = grouped.join(named, "root").select(
        "embedding", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = plain.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                        F.col("vec_id").alias("component_id"))
    both = plain.where(usable).join(found, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone)
    return both.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
