"""Best-fit packing of documents into training sequences, with conflicts.

Documents longer than a sequence are cut into pieces.  Pieces are placed from
the longest to the shortest, each into the bin with the least room that still
takes it and holds neither a piece of the same source nor one of the same group
of duplicates.  Bins are ordered by their room; where the tightest one is in
conflict, the search goes on to its successors until a compatible bin is found,
and only then opens a new one.

Packing is done per shard: pieces are dealt to shards of a bounded size by a
hash, so that each shard sees the same mix of lengths and sources.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import TEXTS_AT_ONCE, map_batches, text_bytes

WORD = re.compile(rb"\S+")
CAPACITY = 1024        # words and document ends in one sequence
SHARD_PIECES = 20_000  # pieces packed together, on average
LETTERS = 6            # characters per word, to foresee how many pieces there are


class Bins:
    """Open bins by room; each carries a bitmap of its sources and one of its duplicate groups."""

    def __init__(self, capacity: int):
        self.capacity, self.count, self.rooms = capacity, 0, 0
        # For each room left: source bitmap to the bins that have it, as (bin, group bitmap).
        self.open: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(dict)

    def _keep(self, room: int, sources: int, groups: int, number: int) -> None:
        if room:
            self.open[room].setdefault(sources, []).append((number, groups))
            self.rooms |= 1 << room

    def _take(self, size: int, source: int, group: int) -> tuple[int, int, int, int] | None:
        ahead = self.rooms >> size << size  # a bit for each room that is large enough and in use
        while ahead:
            room = (ahead & -ahead).bit_length() - 1
            level = self.open[room]
            for sources, bins in level.items():
                if sources & source:
                    continue
                for i in range(len(bins) - 1, -1, -1):
                    number, groups = bins[i]
                    if not groups & group:
                        del bins[i]
                        if not bins:
                            del level[sources]
                            if not level:
                                self.rooms &= ~(1 << room)
                        return number, room, sources, groups
            ahead &= ahead - 1
        return None

    def place(self, size: int, source: int, group: int) -> tuple[int, int]:
        """Put a piece into its bin; returns the bin and where in it the piece starts."""
        found = self._take(size, source, group)
        if found is None:
            self.count += 1
            found = self.count - 1, self.capacity, 0, 0
        number, room, sources, groups = found
        self._keep(room - size, sources | source, groups | group, number)
        return number, self.capacity - room


def pack_shard(sizes: list[int], sources: list, groups: list, capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece.  ``None`` as source or group is in conflict with nothing."""
    source_bits, group_bits = ({v: 1 << i for i, v in enumerate(dict.fromkeys(x for x in column if x is not None))}
                               for column in (sources, _repeated(groups)))
    bins, places = Bins(capacity), [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        places[i] = bins.place(sizes[i], source_bits.get(sources[i], 0), group_bits.get(groups[i], 0))
    return [p[0] for p in places], [p[1] for p in places]


def _repeated(values: list) -> list:
    """The values that occur more than once; others can't be in conflict and need no bit."""
    seen, again = set(), []
    for v in values:
        (again.append if v in seen else seen.add)(v)
    return again


def _solve(capacity: int, width: int):
    """Packs whole shards out of rows ordered by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def solved() -> Iterator[pa.RecordBatch]:
            bins, starts = pack_shard(*([v for b in held for v in b.column(c).to_pylist()]
                                        for c in ("n_tokens", "_source", "_group")), capacity)
            first = 0
            while held:  # as they came, so that no text is copied
                rows = held.pop(0)
                end = first + rows.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:width], pa.array(bins[first:end], pa.int64()), pa.array(starts[first:end], pa.int64())],
                    names=[*rows.schema.names[:width], "bin", "start"])
                first = end

        for batch in batches:
            while batch.num_rows:
                shards = batch.column("shard").to_numpy()
                if held and held[-1].column("shard")[0].as_py() != shards[0]:
                    yield from solved()
                end = int(shards.searchsorted(shards[0], "right"))
                held.append(batch.slice(0, end))
                batch = batch.slice(end)
        if held:
            yield from solved()
        pa.default_memory_pool().release_unused()

    return run


def pieces(docs: DataFrame, capacity: int, group: Column, keep: list[str], with_text: bool) -> DataFrame:
    """Documents cut into pieces of at most ``capacity`` words, the last one with the document's end.

    ``first_word`` is the piece's place in the document, from 0.  A text without
    words is one piece that holds only the end.  The texts of a document's pieces,
    joined in order, are its text: what stands between two pieces ends the first.
    """
    kinds = dict(docs.dtypes)

    def make():
        def cut(batch):
            columns = [[] for _ in range(5 if with_text else 4)]
            for row, text in enumerate(batch.column(len(keep) + 2)):
                text = text.as_py()
                places = [*(m.start() for m in WORD.finditer(text)), len(text)]  # of the words and the end
                cuts = [0, *places[capacity::capacity], len(text)]
                for piece, first in enumerate(range(0, len(places), capacity)):
                    values = [row, piece, first, min(capacity, len(places) - first)]
                    if with_text:
                        values.append(text[cuts[piece]:cuts[piece + 1]].decode())
                    for column, value in zip(columns, values):
                        column.append(value)
            rows = pa.array(columns[0], pa.int64())  # a document's row for each of its pieces, without its text
            return [*(c.take(rows) for c in batch.columns[:len(keep) + 2]), *columns[1:]]
        return cut

    schema = ("".join(f"`{c}` {kinds[c]}, " for c in keep) + "_source string, _group bigint, "
              "piece bigint, first_word bigint, n_tokens bigint" + ", piece_text string" * with_text)
    return map_batches(docs.select(*keep, F.col("source").cast("string").alias("_source"), group.alias("_group"),
                                   text_bytes().alias("_text")), schema, make, TEXTS_AT_ONCE)


def pack(docs: DataFrame, capacity: int = CAPACITY, group: Column | None = None, with_text: bool = False) -> DataFrame:
    """Each piece's sequence (``shard``, ``bin``) and its ``start`` there.

    Columns: ``doc_id``, ``piece``, ``first_word``, ``n_tokens``, ``shard``,
    ``bin``, ``start``, and ``piece_text`` on request.  ``group`` names
    duplicates (equal texts by default).  Every piece of every row is placed,
    repeated rows too; a missing text is empty, a missing source is in conflict
    with nothing.  An empty table gives an empty result.
    """
    alike = F.when(F.length("text") > 0, F.xxhash64("text")) if group is None else group
    letters = docs.agg(F.count("*"), F.sum(F.length("text"))).first()
    expected = letters[0] + (letters[1] or 0) / (LETTERS * capacity)
    shards = int(expected // SHARD_PIECES) + 1
    cut = pieces(docs, capacity, alike, ["doc_id"], with_text)
    dealt = cut.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "_group"), F.lit(shards)))
    columns = ["doc_id", "piece", "first_word", "n_tokens", "shard", *["piece_text"] * with_text]
    kinds = dict(dealt.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", bin bigint, start bigint"
    return (dealt.select(*columns, "_source", "_group").repartition(shards, "shard").sortWithinPartitions("shard")
            .mapInArrow(_solve(capacity, len(columns)), schema))
