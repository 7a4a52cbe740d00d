"""Near-duplicate documents by SimHash fingerprints linked through BK-trees.

A document's fingerprint has a bit for each bit position that is set in over
half of its word shingles' hashes.  Documents whose fingerprints differ in few
bits are linked, and linked documents form a group.

Linking all fingerprints is split into shards that can hold a link: the 64 bits
are cut into blocks, and two fingerprints within the allowed distance agree on
some pair of blocks.  Every shard (one pair of blocks and their value) gets a
BK-tree, whose children are keyed by their Hamming distance to the parent, and
each fingerprint of the shard follows only the edges within the radius.  The
set of all trees grows with the collection, so trees are not broadcast: a shard
and its queries meet in one task.  A shard with more than ``SHARD`` fingerprints
is cut into parts and every two parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import map_batches, only, text_bytes, text_key, without
from shopfloor.llm.components import connected_components, merge_labels
from shopfloor.sources.sinks import materialize

SEED = 42
SHARD = 4096        # fingerprints in one part of a shard
FRONTIER = 1 << 18  # query and node pairs looked at together


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    words = text.lower().split()  # on bytes both touch ASCII only
    if not words:
        return []
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return [digest(joined, SEED)]
    return [digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[size:])]


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    hashes = np.array(_shingle_hashes(text, size), dtype="<u8")
    if not len(hashes):
        return 0
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fp`` of every document row."""
    def make():
        return lambda b: [b.column(0), b.column(1),
                          [fingerprint(t.as_py(), shingle_words) for t in b.column(2)]]

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), text_key().alias("text_key"), text_bytes()),
                       "doc_id bigint, text_key bigint, fp bigint", make)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Unsigned, as numpy counts the bits of a negative number's absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def grow_trees(shard: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One BK-tree per shard, all grown together, level by level.

    Rows are ordered by shard; the first row of a shard is its root.  Returns
    each row's root, and the edges as sorted ``parent * 65 + distance`` keys with
    the child at each.
    """
    first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    root = np.repeat(first, np.diff(np.r_[first, len(shard)]))
    rest = np.setdiff1d(np.arange(len(fp)), first, assume_unique=True)
    at, keys, children = root[rest], [], []
    while len(rest):
        edge, head, same = np.unique(at * 65 + _distance(fp[rest], fp[at]),
                                     return_index=True, return_inverse=True)
        keys.append(edge)
        children.append(rest[head])
        at, below = rest[head][same], np.ones(len(rest), bool)
        below[head] = False
        rest, at = rest[below], at[below]
    edges = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    order = np.argsort(edges)
    return root, edges[order], (np.concatenate(children) if children else edges)[order]


def link_shards(shard: np.ndarray, fp: np.ndarray, radius: int) -> np.ndarray:
    """Per row the first row of its shard that it reaches over links of at most ``radius`` bits."""
    root, edges, children = grow_trees(shard, fp)
    label, todo = np.arange(len(fp)), [(np.arange(len(fp)), root)]
    while todo:
        query, node = todo.pop()
        if len(query) > FRONTIER:
            half = len(query) // 2
            todo += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        far = _distance(fp[query], fp[node])
        near = (far <= radius) & (query != node)
        label = merge_labels(label, query[near], node[near])
        low = np.searchsorted(edges, node * 65 + np.maximum(far - radius, 0))
        n = np.searchsorted(edges, node * 65 + np.minimum(far + radius, 64), "right") - low
        if n.sum():
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            todo.append((np.repeat(query, n), children[np.repeat(low, n) + step]))
    return label


def _stars(radius: int):
    """Links of whole shards, as one link per fingerprint to the first it reaches."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def solve(held: list[np.ndarray]) -> pa.RecordBatch:
        band, key, part, fp = (np.concatenate(x) for x in zip(*held))
        change = (np.diff(band) != 0) | (np.diff(key) != 0) | (np.diff(part) != 0)
        shard = np.r_[0, np.cumsum(change)]
        shared = np.bincount(shard)[shard] > 1
        fp = fp[shared]
        label = link_shards(shard[shared], fp, radius) if len(fp) else np.zeros(0, np.int64)
        linked = label != np.arange(len(fp))
        return pa.RecordBatch.from_arrays([pa.array(fp[linked]), pa.array(fp[label[linked]])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # from the start of the last shard seen, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            cols = [np.concatenate(x) for x in zip(*held)]
            last = reduce(np.logical_and, (c == c[-1] for c in cols[:3]))
            cut = int(np.argmax(last))
            if cut:
                yield solve([[c[:cut] for c in cols]])
            held = [[c[cut:] for c in cols]]
        if held:
            yield solve(held)

    return run


def link_fingerprints(fps: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``radius`` bits into their groups.

    ``fps`` holds distinct ``fp`` values.  With ``blocks`` blocks of bits (two
    more than ``radius`` by default) two linked fingerprints agree on at least
    ``blocks - radius`` of them.
    """
    blocks = blocks or radius + 2
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    banded = fps.select("fp", F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("band", "key"))
    large = (banded.groupBy("band", "key").count().where(F.col("count") > SHARD)
             .select("band", "key", F.ceil(F.col("count") / SHARD).alias("parts")))
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda j: j != own),
        lambda j: F.least(own, j) * F.col("parts") + F.greatest(own, j))
    dealt = (banded.join(large, ["band", "key"], "left")
             .select("band", "key", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("bigint")))
                                              .otherwise(pairs)).alias("part"), "fp"))
    return (dealt.repartition("band", "key", "part").sortWithinPartitions("band", "key", "part")
            .mapInArrow(_stars(radius), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``text_key``, ``fp`` and ``component_id`` of every document row.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the document's own included; it is null where no
    document of the group has an id.  Missing and empty texts have fingerprint 0
    and are linked like any other.  Repeated rows come out repeated; extra
    columns are ignored; an empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, shingle_words))
    by_fp = rows.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_fingerprints(by_fp.select("fp"), max_bits))
    rooted = (by_fp.join(roots, F.col("fp") == F.col("node"), "left")
              .select("fp", "least", F.coalesce("root", "fp").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "root", "component_id")
    return rows.join(named, "fp").select("doc_id", "text_key", "fp", "root", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: that with the smallest ``doc_id``.

    Rows without an id go before those with one.  All columns are kept.
    """
    rows = materialize(near_duplicates(docs, shingle_words, max_bits)
                       .groupBy("doc_id", "text_key", "root").agg(F.count("*").alias("copies")))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))
    best = rows.groupBy("root").agg(F.min(order).alias("best")).withColumnRenamed("root", "_root")
    ranked = materialize(rows.join(best, F.col("root") == F.col("_root")).select(
        "doc_id", "text_key", "copies", (order == F.col("best")).alias("stays")))
    kept = without(docs, ranked.where("not stays or copies > 1"))
    repeated = ranked.where("stays and copies > 1")
    if repeated.isEmpty():
        return kept
    key = "_".join(["key", *docs.columns])  # no column of the table has this name
    again = only(docs, repeated).withColumn(key, text_key()).dropDuplicates(["doc_id", key])
    return kept.union(again.drop(key))
