"""Helpers shared by the text operators: table access, Arrow batches, row keys, row removal."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources.sinks import shared_dir
from shopfloor.sources.tables import table_path

# Rows a broadcast list of (doc_id, text_key) pairs may hold: about 64 MB in memory.
BROADCAST_KEYS = 1_000_000
TEXTS_AT_ONCE = 1_000  # rows whose texts a task holds as Python strings


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the text collection, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, a missing text as no bytes."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def whole_text(column: str = "text") -> Column:
    """The text, a missing text as the empty one."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def bucket(column: str, modulus: int) -> Column:
    """A fixed pseudo-random bucket of an id: ``crc32(id as text) mod modulus``."""
    return F.crc32(F.col(column).cast("string")) % modulus


def map_batches(df: DataFrame, schema: str,
                make: Callable[[], Callable[[pa.RecordBatch], list]], rows: int | None = None) -> DataFrame:
    """Run a batch function over ``df`` in its own partitions.

    ``make`` is called once per task and returns a function from a record batch
    to the output columns, in the order of ``schema``.  ``rows`` bounds how many
    rows it gets at once, for functions that hold all their texts together.
    """
    target = T._parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, work = to_arrow_schema(target), None
        for batch in batches:
            for first in range(0, batch.num_rows, rows or batch.num_rows or 1):
                work = work or make()
                columns = [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                           for c, f in zip(work(batch.slice(first, rows)), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)],
                                                 schema=arrow)
                del columns
            del batch
            # Workers are used again, and would keep the memory of their largest batch.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as compressed columns to the shared folder and read back, its lineage cut.

    For results too large for a checkpoint, which keeps rows uncompressed.
    """
    path = f"{shared_dir(df.sparkSession)}/text-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def finite_vector(column: str = "embedding") -> Column:
    """Whether a vector is there and holds only finite numbers."""
    x = F.col(column)
    return x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers; shorter lists are filled up with zeros."""
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def text_key() -> Column:
    """With ``doc_id`` this identifies a document row; repeated rows share it."""
    return F.xxhash64(F.col("text"))


def _match(docs: DataFrame, keys: DataFrame, how: str, small: bool) -> DataFrame:
    keys = keys.select(F.col("doc_id").alias("_rid"), F.col("text_key").alias("_rkey"))
    keys = F.broadcast(keys) if small else keys.hint("shuffle_hash")
    on = docs["doc_id"].eqNullSafe(keys["_rid"]) & text_key().eqNullSafe(keys["_rkey"])
    return docs.join(keys, on, how)


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows listed in ``keys`` (``doc_id``, ``text_key``).

    ``keys`` should be materialized: it is counted first.  Up to
    ``BROADCAST_KEYS`` rows it is sent to the documents; a longer list is
    joined by shuffling both sides.
    """
    return _match(docs, keys, "left_anti", keys.count() <= BROADCAST_KEYS)


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` listed in ``keys``; sized like :func:`without`."""
    return _match(docs, keys, "left_semi", keys.count() <= BROADCAST_KEYS)


def sample_limit(rows: int, limit: int) -> int:
    """Hashes from 0 to ``2 ** 62`` below which about ``limit`` of ``rows`` rows lie, and at least one."""
    return max(1, (limit << 62) // max(rows, limit, 1))


def bounded_sample(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """About ``limit`` of ``rows`` at most, picked by a hash of ``column``; all rows if there are fewer.

    For fitting classifiers only.  The same ids are picked on every run.
    """
    spread = F.shiftrightunsigned(F.xxhash64(F.col(column)), 2)
    return rows.where(spread < sample_limit(rows.count(), limit))
