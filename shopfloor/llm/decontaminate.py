"""Benchmark passages in training documents, found with a hash set of normalised n-grams.

A window is a run of ``window`` consecutive words of a benchmark item; an item
with fewer words is one window as a whole.  A document word inside any
occurrence of a window counts as hit.

Every occurrence of a window of L words covers a whole block of (L + 1) // 2
words among the document's consecutive, non-overlapping blocks of that length.
So the documents are scanned once, block by block, against the hashes of all
blocks that the windows hold; only blocks found there are compared word by
word with the windows.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import text_key, whole_text, without
from shopfloor.sources.sinks import materialize

# Everything between words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Block rows up to which the benchmark's table is broadcast (about 200 bytes each).
BROADCAST_BLOCKS = 500_000


def benchmark_blocks(items: DataFrame, window: int) -> DataFrame:
    """Every block of every window: ``length`` and ``block_hash``, its ``offset`` in the window
    (from 0), the window's text and the ids of the items that hold it.

    Items without words give nothing; rows with the same ``item_id`` are one
    item.  An item without an id has windows too, but no id to list.
    """
    words = F.filter(F.split(F.translate(whole_text(), UPPER, LOWER), SEPARATORS), lambda w: w != "")
    length = F.least(F.size("words"), F.lit(window))
    windows = (
        items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", length)
        .withColumn("passage", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
            lambda i: F.array_join(F.slice("words", i, F.col("length")), " "))))
        .groupBy("length", "passage").agg(F.collect_set("item_id").alias("item_ids"))
    )
    block = ((F.col("length") + 1) / 2).cast("int")
    return (
        windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - block)))
        .select("length", "offset", "passage", "item_ids", F.xxhash64(F.lower(F.array_join(
            F.slice(F.split("passage", " "), F.col("offset") + 1, block), " "))).alias("block_hash"))
    )


def _blocks(words: Column, length: int) -> Column:
    """The document's blocks for windows of ``length`` words; the last one may be shorter.

    ``get`` reads one word in constant time, where ``slice`` would copy all
    words for every block.
    """
    block = (length + 1) // 2
    return F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(block)),
                       lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(block)]))


def _with_neighbours(blocks: Column, length: int) -> Column:
    """Each block with the ones beside it, which hold every window around it."""
    return F.transform(blocks, lambda text, i: F.struct(
        F.lit(length).alias("length"), i.alias("at"), F.get(blocks, i - 1).alias("before"), text.alias("text"),
        F.get(blocks, i + 1).alias("after")))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document row ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and ``item_ids``.

    ``n_hit`` counts the words inside window occurrences, ``item_ids`` lists (as
    sorted strings) the items whose windows occur.  A missing or empty text has
    no words.  Repeated rows come out repeated, a missing ``doc_id`` stays
    missing, extra columns are ignored.  Without any benchmark words nothing is hit.
    """
    blocks = materialize(benchmark_blocks(items, window))
    lengths = sorted(r[0] for r in blocks.select("length").distinct().collect())  # at most ``window`` values
    known = blocks.select(*[F.col(c).alias(f"b_{c}") for c in blocks.columns])
    known = F.broadcast(known) if blocks.count() <= BROADCAST_BLOCKS else known

    words = F.col("words")
    edges = ((F.element_at(words, 1) == "").cast("int")
             + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int"))
    texts = [f"blocks_{n}" for n in lengths]
    split = docs.select("doc_id", text_key().alias("text_key"), F.split(whole_text(), SEPARATORS).alias("words"))
    cut = split.select("doc_id", "text_key", (F.size(words) - edges).cast("bigint").alias("n_words"),
                       *[_blocks(words, n).alias(c) for n, c in zip(lengths, texts)])
    row = F.array(F.struct(*[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("length", "int"), ("at", "int"), ("before", "string"), ("text", "string"), ("after", "string"))]))
    # Outer, or a filter on the array's size would be pushed below and split the text once per block.
    scanned = cut.select("doc_id", "text_key", "n_words", F.explode_outer(
        reduce(F.concat, [_with_neighbours(F.col(c), n) for n, c in zip(lengths, texts)], row)).alias("block"))
    scanned = scanned.select("doc_id", "text_key", "n_words", "block.*").withColumn(
        "block_hash", F.xxhash64(F.lower("text")))
    found = scanned.join(known, (F.col("length") == F.col("b_length"))
                         & (F.col("block_hash") == F.col("b_block_hash")), "left")
    block = ((F.col("length") + 1) / 2).cast("int")
    start = F.col("at") * block - F.col("b_offset")
    near = F.split(F.concat_ws(" ", "before", "text", "after"), " ")
    in_near = F.when(F.col("at") > 0, block).otherwise(0) - F.col("b_offset") + 1
    occurs = (start >= 0) & (F.translate(
        F.array_join(F.slice(near, F.greatest(in_near, F.lit(1)), F.col("length")), " "), UPPER, LOWER)
        == F.col("b_passage"))
    is_row = F.col("at").isNull()
    hit = F.when(~is_row, F.struct(start.alias("start"), (start + F.col("length") - 1).alias("stop")))
    per_row = (
        found.where(is_row | (F.col("b_passage").isNotNull() & occurs))
        .groupBy("doc_id", "text_key", "n_words")
        .agg(F.count(F.when(is_row, 1)).cast("int").alias("copies"), F.collect_set(hit).alias("hits"),
             F.collect_set("b_item_ids").alias("ids"))
    )
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["stop"]))))
    return (
        per_row.select("doc_id", "text_key", "n_words", F.size(covered).cast("bigint").alias("n_hit"),
                       F.array_sort(F.array_distinct(F.flatten("ids"))).alias("item_ids"), "copies")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy", "copies")
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; all columns are kept."""
    hits = benchmark_hits(docs, items, window).where("n_hit > 0")
    return without(docs, materialize(hits.select("doc_id", "text_key").distinct()))
