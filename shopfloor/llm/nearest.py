"""Exact nearest vectors by integer inner product: a join over Voronoi cells.

All vectors are grouped by their nearest pivot.  A summary per cell (count,
radius, longest vector) bounds the scores between a cell's queries and a cell's
data from both sides.  The lower bounds tell which score a query's k-th
neighbour has at least; only cells whose upper bound reaches it are sent to
meet the queries, and each meeting is solved by matrix products in blocks.

Queries are the smaller side, so it is they that are copied to the cells they
need.  A cell is cut into blocks of bounded size, so a large one is shared out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import finite_vector, map_batches
from shopfloor.sources.sinks import materialize

PIVOTS = 32
BLOCK = 2048       # vectors in one block, on either side
TOGETHER = 16      # blocks of a cell that share a key
SCALE = 1024


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``row`` and ``v``: components times 1024, rounded down; ``row`` tells repeated ids apart.

    Vectors that are missing, empty or hold a missing or non-finite component are
    left out.  Shorter ones are filled up with zeros, which add nothing to a product.
    """
    x = F.col("embedding")
    usable = vectors.where(finite_vector() & (F.size(x) > 0) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.transform(x, lambda c: F.floor(c.cast("double") * SCALE)).alias("v"))
    width = usable.agg(F.max(F.size("v"))).first()[0] or 0
    return usable.select("vec_id", F.monotonically_increasing_id().alias("row"), F.concat(
        "v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("v"))).alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _in_cells(vectors: DataFrame, pivots: np.ndarray, is_query: Column) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def make():
        p = shared.value.astype(float)

        def run(batch):
            x = _matrix(batch.column(2)).astype(float)
            away = np.maximum((x * x).sum(1)[:, None] - 2 * x @ p.T + (p * p).sum(1), 0)
            cell = away.argmin(axis=1)
            far = np.sqrt(((x - p[cell]) ** 2).sum(axis=1))
            return [*batch.columns, cell, far]
        return run

    return map_batches(vectors.select("vec_id", "row", "v", is_query.alias("query")),
                       "vec_id bigint, row bigint, v array<bigint>, query boolean, cell int, far double", make)


def needed_cells(pivots: np.ndarray, queries: dict, data: dict, k: int) -> list[tuple[int, int]]:
    """Pairs of query cell and data cell that can hold one of a query's ``k`` best.

    ``queries`` maps a cell to its radius, ``data`` to its count and radius.
    """
    p, out = pivots.astype(float), []
    length = np.sqrt((p * p).sum(axis=1))
    for q, reach in queries.items():
        slack = {c: reach * length[c] + length[q] * r + reach * r for c, (_, r) in data.items()}
        centre = {c: float(p[q] @ p[c]) for c in data}
        sure, found = -np.inf, 0
        for c in sorted(data, key=lambda c: slack[c] - centre[c]):
            found += data[c][0]
            if found > k:  # one of them may be the query itself
                sure = centre[c] - slack[c]
                break
        out += [(q, c) for c in data if centre[c] + slack[c] >= sure - 1e-6 * abs(sure) - 1]
    return out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _solve(k: int):
    """Top ``k`` of a data block for each query of a query block."""
    def run(batch):
        out = [[], [], [], []]
        for i in range(batch.num_rows):
            q_ids, q_rows, q, d_ids, d_rows, d = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in range(6))
            q, d = q.reshape(len(q_ids), -1), d.reshape(len(d_ids), -1)
            # Sums of whole numbers this small are exact in floating point.
            exact = np.abs(q).max() * float(np.abs(d).max()) * q.shape[1] < 2 ** 53
            scores = (q.astype(float) @ d.T.astype(float)).astype(np.int64) if exact else q @ d.T
            floor = -np.partition(-scores, min(k, len(d_ids) - 1), axis=1)[:, min(k, len(d_ids) - 1)]
            for j, me in enumerate(q_rows):
                near = np.flatnonzero((scores[j] >= floor[j]) & (d_rows != me))
                ids, best = _best(d_ids[near], scores[j][near], k)
                out[0] += [int(q_ids[j])] * len(ids)
                out[1] += [int(me)] * len(ids)
                out[2] += ids.tolist()
                out[3] += best.tolist()
        return out

    return lambda: run


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows of each cell in blocks of about ``BLOCK``: ids, row numbers and vectors as bytes."""
    counts = rows.groupBy("cell").count().select("cell", F.ceil(F.col("count") / BLOCK).alias("parts"))
    dealt = rows.join(F.broadcast(counts), "cell").select(  # a row per cell
        "cell", F.pmod(F.xxhash64("row"), F.col("parts")).alias("part"), "vec_id", "row", "v")
    names = ["cell", f"{name}_part", f"{name}_ids", f"{name}_rows", f"{name}_vectors"]

    def pack(table: pa.Table) -> pa.Table:
        ids, numbers = (table.column(c).to_numpy() for c in ("vec_id", "row"))
        vectors = np.ascontiguousarray(_matrix(table.column("v").combine_chunks()))
        return pa.table([table.column("cell")[:1], table.column("part")[:1],
                         *[pa.array([x.tobytes()]) for x in (ids, numbers, vectors)]], names=names)

    return dealt.groupBy("cell", "part").applyInArrow(
        pack, ", ".join(f"{n} {kind}" for n, kind in zip(names, ("int", "bigint", "binary", "binary", "binary"))))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's ``k`` best others: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    All if there are fewer; ties go to the smaller ``vec_id``.  Every row but the
    query's own is a candidate, so repeated rows find each other, and a repeated
    query has as many results as rows.  Extra columns are ignored.
    """
    spark = vectors.sparkSession
    whole = materialize(whole_vectors(vectors))
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["v"] for r in sample])
    if not len(pivots):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    rows = materialize(_in_cells(whole, pivots, is_query))
    summary = rows.groupBy("cell").agg(F.count("*"), F.max("far"), F.max(F.when(F.col("query"), F.col("far")))).collect()
    data = {r[0]: (r[1], r[2]) for r in summary}
    # A large cell's blocks are spread over several keys, and the queries copied to each.
    pairs = [(q, c, spread) for q, c in needed_cells(pivots, {r[0]: r[3] for r in summary if r[3] is not None}, data, k)
             for spread in range(-(-data[c][0] // (BLOCK * TOGETHER)))]
    if not pairs:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    meet = spark.createDataFrame(pairs, "query_cell int, cell int, spread bigint")
    queries = _blocks(rows.where("query"), "q").withColumnRenamed("cell", "query_cell").join(meet, "query_cell")
    blocks = _blocks(rows, "d").withColumn("spread", F.floor(F.col("d_part") / TOGETHER))
    met = queries.join(blocks, ["cell", "spread"]).select("q_ids", "q_rows", "q_vectors", "d_ids", "d_rows", "d_vectors")
    found = map_batches(met, "query_id bigint, query_row bigint, vec_id bigint, score bigint", _solve(k))
    # Each task drops all but its k best of a query before they are sent on.
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
