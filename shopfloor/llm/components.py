"""Connected components of a link table by alternating star contractions.

Each round turns neighbourhoods into stars around their smallest node (first
over larger neighbours, then over smaller ones), until nothing changes.  Only
grouped minima and equi-joins are used, so a node with very many links is
pre-aggregated on the map side and its join partition can be split.  Rounds
are cut off from their history through the shared checkpoint folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.sinks import materialize


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b`` within one task; a group's label is its first row."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(label, up := label[label]):
            label = up
    return label


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("n"), F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, F.col("a") == F.col("n"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = (down.join(least.withColumnRenamed("a", "n"), F.col("a") == F.col("n"))
             .where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``) but the roots themselves.

    ``root`` is the smallest node of the component.  Links from a node to itself
    say nothing and are ignored; no links give an empty result.
    """
    edges = materialize(links.select("a", "b").where("a <> b").distinct())
    before = _signature(edges)
    while before[0]:
        edges = materialize(_small_star(_large_star(edges)))
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
