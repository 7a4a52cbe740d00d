"""Shards of nearly equal size by a k-d tree over document metadata.

A node of the tree is split along its widest metadata dimension at the weighted
median, so that each side gets bytes in proportion to the shards it will hold,
until every leaf is one shard.  Documents that are alike in length, source and
language so come to lie together.

Medians are found without sorting: the bytes are summed per node and histogram
cell, and the cell that holds the median is cut finer until the two sides are
right to about a millionth of the range.  Ties in a dimension are spread by text
and then by document, so that a large source or a large group of copies can be
split.  Everything is DataFrame expressions; the driver sees only histograms of
bounded size.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.sinks import materialize

ROW_BYTES = 8          # counted for each document besides its text
CELLS = 1024           # histogram cells per node and step
STEPS = 3              # histograms per split, each within one cell of the one before
SLOT_ROWS = 100_000    # rows numbered together, on average
DIMENSIONS = ("length", "origin", "language")


def _place(column: str) -> Column:
    """A text value as a number from 0 to 1: equal values are equal, the order is that of a hash."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) / 2.0 ** 32, F.lit(0.0))


def coordinates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and one number from 0 to 1 per metadata dimension.

    The number's leading part is the metadata value, the rest spreads ties.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + ROW_BYTES).cast("bigint")
    # Copies stay side by side unless a split falls among them.
    spread = (F.col("text_crc32") + F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 << 16)) / 2.0 ** 16) / 2.0 ** 32
    return (
        docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                    _place("source").alias("s"), _place("lang").alias("l"))
        .select("doc_id", "size", "text_crc32",
                (F.log2(F.col("size") + spread) / 40).alias("length"),
                ((F.floor(F.col("s") * 4096) + spread) / 4097).alias("origin"),
                ((F.floor(F.col("l") * 4096) + spread) / 4097).alias("language"))
    )


def _by_node(values: dict[int, float | str], node: str = "node") -> Column:
    pairs = [F.when(F.col(node) == n, F.lit(v)) for n, v in values.items()]
    return F.coalesce(*pairs, F.lit(None))


def _chosen(axes: dict[int, str]) -> Column:
    return F.coalesce(*[F.when(F.col("node") == n, F.col(axis)) for n, axis in axes.items()], F.lit(None).cast("double"))


def _widest(rows: DataFrame, nodes: list[int]) -> dict[int, tuple[str, float, float]]:
    """Per node the dimension with the largest spread, and its range."""
    stats = rows.where(F.col("node").isin(nodes)).groupBy("node").agg(*[
        f(d).alias(f"{d}_{n}") for d in DIMENSIONS for n, f in (("low", F.min), ("high", F.max), ("wide", F.stddev_pop))])
    chosen = {}
    for r in stats.collect():
        axis = max(DIMENSIONS, key=lambda d: r[f"{d}_wide"])
        chosen[r["node"]] = (axis, r[f"{axis}_low"], r[f"{axis}_high"])
    return chosen


def _medians(rows: DataFrame, axes: dict[int, tuple[str, float, float]], shares: dict[int, float]) -> dict[int, float]:
    """Per node the value below which ``shares`` of its bytes lie."""
    at = rows.where(F.col("node").isin(list(axes))).select(
        "node", "size", _chosen({n: a[0] for n, a in axes.items()}).alias("x"))
    low, high = ({n: a[i] for n, a in axes.items()} for i in (1, 2))
    below, wanted, last = dict.fromkeys(axes, 0.0), {}, dict.fromkeys(axes, 0.0)
    for _ in range(STEPS):
        start, width = _by_node(low), _by_node({n: max((high[n] - low[n]) / CELLS, 1e-300) for n in axes})
        cell = F.least(F.floor((F.col("x") - start) / width), F.lit(CELLS - 1)).cast("int")
        inside = at.where((F.col("x") >= start) & (F.col("x") <= _by_node(high)))
        cells: dict[int, dict[int, int]] = {}
        for n, c, total in inside.groupBy("node", cell.alias("cell")).agg(F.sum("size")).collect():
            cells.setdefault(n, {})[c] = total
        for n, found in cells.items():
            wanted.setdefault(n, shares[n] * sum(found.values()))
            step = (high[n] - low[n]) / CELLS
            for c in sorted(found):
                last[n] = found[c]
                if below[n] + found[c] >= wanted[n]:
                    low[n], high[n] = low[n] + c * step, low[n] + (c + 1) * step
                    break
                below[n] += found[c]
    # The last cell goes to the side that it makes more even.
    return {n: high[n] if 2 * (wanted[n] - below[n]) > last[n] else math.nextafter(low[n], -1.0) for n in axes}


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``shard`` (0 to ``shards - 1``) of every document row.

    A missing text has no bytes, missing metadata counts as one value.
    """
    rows = materialize(coordinates(docs)).withColumn("node", F.lit(0))
    # A node is named after its first shard.
    leaves = {0: shards}
    while wide := {n: k for n, k in leaves.items() if k > 1}:
        axes = _widest(rows, list(wide))
        if not axes:
            break
        cuts = _medians(rows, axes, {n: (k // 2) / k for n, k in wide.items()})
        above = reduce(lambda a, b: a | b, [(F.col("node") == n) & (F.col(axes[n][0]) > cut) for n, cut in cuts.items()])
        rows = materialize(rows.withColumn("node", F.when(above, F.col("node") + _by_node(
            {n: wide[n] // 2 for n in cuts})).otherwise(F.col("node"))))
        leaves = {n: k for n, k in leaves.items() if k == 1} | {
            m: size for n, k in wide.items() for m, size in ((n, k // 2), (n + k // 2, k - k // 2))}
    return rows.select("doc_id", "size", "text_crc32", F.col("node").cast("int").alias("shard"))


def with_slots(placed: DataFrame) -> DataFrame:
    """``placed`` with ``slot``: a gapless number from 0 within each shard.

    Rows are numbered in many parts per shard; each part starts where the parts
    before it end.
    """
    parts = -(-placed.count() // SLOT_ROWS) or 1
    parted = materialize(placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", F.monotonically_increasing_id()),
                                                          F.lit(parts))))
    ends = F.expr("sum(n) over (partition by shard order by part rows between unbounded preceding and current row)")
    offsets = (parted.groupBy("shard", "part").agg(F.count("*").alias("n"))
               .select("shard", "part", (ends - F.col("n")).alias("offset")))
    number = F.expr("row_number() over (partition by shard, part order by doc_id, text_crc32)")
    return (parted.withColumn("number", number).join(offsets, ["shard", "part"])
            .withColumn("slot", F.col("offset") + F.col("number") - 1).drop("part", "number", "offset"))
