"""Alignment of two tokenizers' tokens over the same texts.

A byte-level and a piece vocabulary cut a text at different byte offsets.  Both
lists of token ends are sorted, so merging them finds every pair of tokens that
overlap, and every offset where both end: there the text splits into groups of
tokens that stand for the same bytes.

The merge is cut along its path.  A binary search on each diagonal of the grid
of both lists finds how far each list has come after so many steps, so that all
pieces hold equally many ends, whatever mix of short and very long texts they
come from.  A piece needs no other piece's result.  It emits its own overlaps; a
token or a shared end that lies across a boundary is settled by looking at the
neighbouring end, and group borders are stitched together afterwards.

How many documents hold a pair of tokens linked is counted over the collection.
Documents get those counts back by blocks: a block asks once for each pair that
its documents hold, so a pair that nearly every document holds costs one row a
block.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.common import map_batches, stored, text_bytes

PIECE = 1 << 16        # token ends of both lists in one piece of the merge
TEXTS = 500            # documents tokenized together
BLOCK_BITS = 11        # documents that ask for counts together, as a power of two
ID_BITS = 26           # a vocabulary may hold so many ids, as a power of two
# How the byte-level vocabulary splits a text before merging: its published pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space beyond this length exhausts the stack of the fast encoder's pattern search.
LONG_BLANK = re.compile(r"\s{10000}")

SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
          "pairs array<bigint>, times array<int>")


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, without its special tokens.

    Such files write each byte as a printable character: visible Latin-1
    characters stand for themselves, the other bytes for U+0100 onwards.
    """
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in seen}
    byte |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(seen)))}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    ranks = {bytes(map(byte.__getitem__, token)): number for token, number in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for: its text with U+2581 as a blank, or one byte."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)]


def diagonal_cuts(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of ``a`` are among the first ``steps`` of the merge of ``a`` and ``b``.

    Equal values come from ``a`` first.  All diagonals are searched together.
    """
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(steps), bool)
        taken[open_] = a[middle[open_]] <= b[(steps - middle)[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def merge_piece(a: np.ndarray, b: np.ndarray, i: slice, j: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlaps that end within one piece, as positions in ``a`` and ``b``, and which of them end a group.

    Every end closes one overlap: that of the token ending there and the token
    of the other list that covers this place.  Where both end, ``a`` speaks for both.
    """
    mine, theirs = a[i], b[j]
    over = j.start + np.searchsorted(theirs, mine)  # may be the first of the next piece
    shared = b[over] == mine
    after = np.searchsorted(mine, theirs, "right") + i.start
    alone = (a[np.maximum(after, 1) - 1] != theirs) | (after == 0)  # the last of the piece before counts too
    return (np.r_[np.arange(i.start, i.stop), after[alone]], np.r_[over, np.arange(j.start, j.stop)[alone]],
            np.r_[shared, np.zeros(alone.sum(), bool)])


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of two lists of ends that reach equally far, piece by piece."""
    steps = np.r_[np.arange(0, len(a) + len(b), piece), len(a) + len(b)]
    i = diagonal_cuts(a, b, steps)
    j = steps - i
    found = [merge_piece(a, b, slice(i[k], i[k + 1]), slice(j[k], j[k + 1])) for k in range(len(steps) - 1)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2 + (np.zeros(0, bool),)


def _group_codes(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """Ids of both lists in the order of their groups, as ``id * 3`` plus the separator that follows."""
    codes = np.empty(len(a) + len(b), np.int64)
    at_a, at_b = np.arange(len(a)), np.arange(len(b))
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 2
    codes[at_a + np.r_[0, last_b + 1][np.searchsorted(last_a, at_a)]] = a * 3 + mark_a
    codes[at_b + (last_a + 1)[np.searchsorted(last_b, at_b)]] = b * 3 + mark_b
    return codes


def _aligner(tokenizer_json: str, piece_model: bytes):
    """A function from ids and texts to the columns of ``SCHEMA``."""
    bytewise = byte_level_encoding(tokenizer_json)
    patient = Tokenizer.from_str(tokenizer_json)  # gives the same ids, five times slower
    patient.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    bytes_b = piece_bytes(pieces)
    length_a = np.zeros(bytewise.max_token_value + 1, np.int64)
    for token in bytewise.token_byte_values():
        length_a[bytewise.encode_single_token(token)] = len(token)
    length_b = np.array([len(x) for x in bytes_b])
    names = [f"{number}{mark}" for number in range(max(len(length_a), len(length_b))) for mark in ",|;"]

    def tokens(text: bytes) -> tuple[list[int], list[int]]:
        """Ids of both vocabularies; none if either changes the text."""
        readable = text.decode("utf-8", "replace")
        spaced, b = " " + readable, pieces.encode(readable)
        a = (patient.encode(spaced, add_special_tokens=False).ids if LONG_BLANK.search(spaced)
             else bytewise.encode_ordinary(spaced))
        whole = b" " + text
        same = text and bytewise.decode_bytes(a) == whole and b"".join(map(bytes_b.__getitem__, b)) == whole
        return (a, b) if same else ([], [])

    def align(batch: pa.RecordBatch) -> list:
        both = [tokens(text.as_py()) for text in batch.column(1)]
        n_a, n_b = (np.array([len(x[side]) for x in both], np.int64) for side in (0, 1))
        a, b = (np.fromiter((t for x in both for t in x[side]), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
        at_a, at_b, shared = overlaps(np.cumsum(length_a[a]), np.cumsum(length_b[b]))
        owner = np.repeat(np.arange(len(both)), n_a)[at_a]
        pair, times = np.unique((owner << 2 * ID_BITS) | (a[at_a] << ID_BITS) | b[at_b], return_counts=True)
        cuts = np.searchsorted(pair >> 2 * ID_BITS, np.arange(len(both) + 1)).astype(np.int32)
        codes, stops = _group_codes(a, b, at_a[shared], at_b[shared]).tolist(), np.cumsum(n_a + n_b).tolist()
        groups = ["".join(map(names.__getitem__, codes[start:stop]))[:-1] for start, stop in zip([0, *stops], stops)]
        listed = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x))
                  for x in (pair & ((1 << 2 * ID_BITS) - 1), times.astype(np.int32))]
        return [batch.column(0), n_a, n_b, np.bincount(owner[shared], minlength=len(both)),
                np.bincount(owner, minlength=len(both)), groups, *listed]

    return align


def align(docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Per document row: token counts, groups, and which tokens of both vocabularies overlap.

    ``groups`` lists the ids of each group, as ``a1,a2|b1;a3|b2,b3``.  ``pairs``
    holds each pair of overlapping ids once, packed as ``a << 26 | b``, and
    ``times`` how often.  The files default to those in the folder that the
    environment variable ``TOKENIZER_DIR`` names; the session's driver reads them.

    A missing or empty text, and one that a vocabulary can't give back byte for
    byte, has no tokens: zeros, no groups, no pairs.  Repeated rows come out
    repeated; extra columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    files = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))  # a few MB at every size
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), text_bytes()), SCHEMA,
                       lambda: _aligner(*files.value), rows=TEXTS)


def _add_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Totals over each document's pairs, from the counts that its block asked for."""
    known, order = np.unique(counts.column("pair").to_numpy(), return_index=True)
    held, best = (counts.column(c).to_numpy()[order] for c in ("held", "best"))
    pairs, times = (docs.column(c).combine_chunks() for c in ("pairs", "times"))
    owner = np.repeat(np.arange(len(docs)), pairs.value_lengths().to_numpy())
    at, often = np.searchsorted(known, pairs.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
    n_best, count_sum = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    if len(owner):
        np.add.at(n_best, owner, often * best[at])
        np.add.at(count_sum, owner, often * held[at])
    return (docs.drop_columns(["block", "pairs", "times"])
            .append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum)))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    A pair's count is the number of document rows that hold it linked.
    ``count_sum`` adds it up over all links of a document; ``n_best`` counts the
    links whose pair no other pair of the same first id exceeds.
    """
    rows = stored(aligned.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)))
    asked = rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    counts = asked.groupBy("pair").agg(F.sum("n").alias("held"))
    same_a = Window.partitionBy(F.shiftright("pair", ID_BITS))  # at most one row for each id of the other vocabulary
    ranked = counts.withColumn("best", (F.col("held") == F.max("held").over(same_a)).cast("bigint"))
    answers = asked.join(ranked, "pair").select(F.col("block").alias("asked_by"), "pair", "held", "best")
    kept = [f for f in rows.schema if f.name not in ("block", "pairs", "times")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best bigint, count_sum bigint"
    return rows.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(_add_counts, schema)
