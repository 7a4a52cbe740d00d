"""Whitening of embeddings through repeated, shifted Cholesky factorisations.

Whitened vectors have uncorrelated components of variance one.  Squaring the
data into a covariance matrix loses half the digits; factorising it doesn't.
Each pass over the centred rows sums up their Gram matrix, whose Cholesky factor
R orthogonalises them by a triangular solve.  The first pass adds a small shift
to the diagonal, so that nearly dependent dimensions factorise as well, and
later passes repair what the shift and rounding left.  The product of all
factors is the R of the data, and its singular vectors are the components.

A pass reads the rows where they lie and sends one small matrix per task.
Entries are whole numbers around a large offset, so they are summed exactly and
centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import finite_vector, map_batches, matrix, stored

SCALE, OFFSET = 64, 1_000_000
ROUND_OFF = 2.0 ** -53
ORTHOGONAL = 1e-8   # how far from orthogonal the rows may stay; the last Gram matrix makes up for it
PASSES = 8
RANK = 1e-12        # singular values below this share of the largest are rounding errors

SCHEMA = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector's entries as whole numbers in binary form.

    Shorter vectors are filled up with zeros to the length of the longest.
    """
    usable = vectors.where(finite_vector()).select("vec_id", "embedding")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0

    def make():
        def run(batch):
            x = np.floor(SCALE * matrix(batch.column(1), width).astype(float)).astype(np.int64) + OFFSET
            return [batch.column(0), [row.tobytes() for row in x]]
        return run

    return map_batches(usable.withColumn("vec_id", F.col("vec_id").cast("bigint")), "vec_id bigint, x binary", make)


def _read(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all rows, which gives one array of a fixed size for any number of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_read(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            flat = np.ravel(total)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(flat), dtype=np.int32), "value": flat})

    cells = rows.select("x").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, cells.collect()))])  # a matrix of the vectors' width


def solve_triangular(y: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``q`` with ``q @ r = y`` for an upper triangular ``r``, column by column."""
    q = np.empty_like(y)
    for j in range(len(r)):
        q[:, j] = (y[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def cholesky(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """The upper triangular factor of a Gram matrix, shifted if asked for or if it has none otherwise."""
    width = len(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    shift = 11 * (rows * width + width * (width + 1)) * ROUND_OFF * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def fit(x: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, float]:
    """Count, sums per dimension, components, their variances, and the total variance of distinct rows ``x``.

    Components are columns in falling order of variance; those without any are left out.
    """
    sums = _summed(x, lambda rows: np.r_[len(rows), rows.sum(axis=0)], "bigint")
    if not len(sums):
        return 0, sums, np.zeros((0, 0)), np.zeros(0), 0.0
    n, sums = int(sums[0]), sums[1:]
    width, factors = len(sums), []
    while True:
        gram = _summed(x, lambda rows: _gram(rows, n, sums, factors), "double").reshape(width, width)
        if not factors:
            total = float(np.trace(gram)) / n
        if not total or len(factors) == PASSES or factors and np.abs(gram @ gram - gram).max() < ORTHOGONAL:
            break
        factors.append(cholesky(gram, n, shifted=not factors))
    r = np.eye(width)
    for factor in factors:
        r = factor @ r
    # With full rank the last Gram matrix is the identity but for rounding, else a projection.
    spread, axes = np.linalg.eigh(gram)
    _, size, components = np.linalg.svd((axes * np.sqrt(np.maximum(spread, 0))) @ axes.T @ r)
    found = (size > RANK * size[:1].sum()) & (total > 0)
    return n, sums, components[found].T, size[found] ** 2 / n, total


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``rows - sums / n``, with the whole part subtracted exactly."""
    whole = sums // n
    return (rows - whole).astype(float) - (sums - whole * n) / n


def _gram(rows: np.ndarray, n: int, sums: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    q = centred(rows, n, sums)
    for factor in factors:
        q = solve_triangular(q, factor)
    return q.T @ q


def _deviation(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of squares of ``n * rows - sums``; null beyond what a long can hold."""
    far = rows * n - sums
    fits = (far.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
    return [int(v) if ok else None for v, ok in zip((far * far).sum(axis=1), fits)]


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each vector's whitened coordinates, one row for each of up to ``components`` components.

    Columns: ``vec_id``, ``component`` from 1, ``n`` distinct vectors fitted,
    ``deviation`` (squared distance from their mean, times ``n`` squared),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest error of the whitened covariance).

    Vectors that are missing or hold a missing or non-finite number are left
    out.  Repeated rows come out repeated, but are fitted once.  Components
    without variance can't be scaled to one and are left out, so equal vectors
    alone, or an empty table, give no rows.  Extra columns are ignored.
    """
    rows = stored(whole_numbers(vectors))
    distinct = stored(rows.select("x").distinct())
    n, sums, axes, variance, total = fit(distinct)
    k = min(components, len(variance))
    if not k:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    scaled = axes[:, :k] / np.sqrt(variance[:k])

    def covariance(x: np.ndarray) -> np.ndarray:
        z = centred(x, n, sums) @ scaled
        return z.T @ z / n

    error = float(np.abs(_summed(distinct, covariance, "double").reshape(k, k) - np.eye(k)).max())

    def run(batch):
        x, each = _read(batch.column(1)), np.repeat(np.arange(batch.num_rows), k)
        return [batch.column(0).take(pa.array(each)), np.tile(np.arange(1, k + 1), len(x)), np.full(len(each), n),
                pa.array(_deviation(x, n, sums)).take(pa.array(each)), (centred(x, n, sums) @ scaled).ravel(),
                np.tile(variance[:k] / total, len(x)), np.full(len(each), error)]

    return map_batches(rows, SCHEMA, lambda: run)
