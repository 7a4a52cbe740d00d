"""Keyed tables kept as committed runs of changes plus periodic snapshots.

Without a transactional table format, an upsert run writes its changes (already
reduced to the latest row per key) to a folder of its own, and readers keep,
per key, the row with the greatest version.  A run becomes visible only once it
is recorded in a small commit table, written after the data, together with the
batch labels it applied; a run that crashed before its commit is rewritten in
place by the next attempt, so re-applying a batch neither loses nor duplicates
rows.

Every ``SNAPSHOT_EVERY`` runs the resolved table is written as a snapshot, so a
read costs the current state plus at most that many runs of changes, however
long the table has been maintained.  Readers resolve with one grouped aggregate
on the key (``max_by`` on the version), which partial-aggregates per key before
the shuffle.

Layout under a table's path::

    runs/run=<n>/         changes of run n, one row per key
    _commits/             (run, batch) for every committed run
    snapshots/upto=<n>/   the resolved table after run n
    _snapshots/           (upto) for every complete snapshot

Old runs and snapshots stay on disk; retention is left to the storage policy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.sinks import materialize

SNAPSHOT_EVERY = 10  # committed runs between snapshots of a keyed table


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _newest(spark: SparkSession, path: str, column: str, at_most: int | None = None) -> int | None:
    log = _read(spark, path)
    if log is None:
        return None
    if at_most is not None:
        log = log.where(F.col(column) <= at_most)
    value = log.agg(F.max(column)).first()[0]
    return None if value is None else int(value)


def resolve_latest(changes: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Per key, the change row with the greatest ``version``."""
    others = [c for c in changes.columns if c not in keys]
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.col(version)).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])
    )


def applied_batches(spark: SparkSession, path: str) -> DataFrame:
    """Batch labels recorded as applied by a committed run of the table at ``path``."""
    done = _read(spark, f"{path}/_commits")
    if done is None:
        return spark.createDataFrame([], "batch string")
    return done.select(F.col("batch").cast("string")).distinct()


def read_keyed(spark: SparkSession, path: str, keys: list[str], version: str) -> DataFrame | None:
    """The committed table at ``path``: its newest snapshot plus the runs committed after it.

    Only the run folders after the snapshot are listed, so the cost of a read
    does not grow with the number of runs ever made.  Returns ``None`` for a
    table with no committed run.
    """
    last = _newest(spark, f"{path}/_commits", "run")
    if last is None:
        return None
    snap = _newest(spark, f"{path}/_snapshots", "upto", at_most=last)
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(f"{path}/snapshots/upto={snap}"))
    first_run = 1 if snap is None else snap + 1
    if first_run <= last:
        folders = [f"{path}/runs/run={n}" for n in range(first_run, last + 1)]
        parts.append(spark.read.option("basePath", f"{path}/runs").parquet(*folders).drop("run"))
    rows = reduce(DataFrame.unionByName, parts)
    # A snapshot alone, or a single run alone, already holds one row per key.
    if (snap is None and first_run == last) or snap == last:
        return rows
    return resolve_latest(rows, keys, version)


def apply_batches(rows: DataFrame, path: str, keys: list[str], version: str,
                  batch: str = "batch") -> DataFrame:
    """Merge ``rows`` (carrying a ``batch`` label) into the keyed table at ``path``.

    Batches already committed are skipped; the others form one run: reduced to
    their latest row per key, written to the run's folder, then committed with
    their labels.  Returns the committed table: per key the row with the
    greatest ``version`` over all batches, so the result does not depend on how
    rows were split into batches, in which order they arrived, or how many
    times a batch was offered.
    """
    spark = rows.sparkSession
    labelled = rows.withColumn(batch, F.col(batch).cast("string"))
    done = applied_batches(spark, path).withColumnRenamed("batch", batch)
    pending = labelled.join(done, batch, "left_anti")
    if not pending.isEmpty():
        run = (_newest(spark, f"{path}/_commits", "run") or 0) + 1
        # The labels are read before the commit that makes them count as applied.
        labels = materialize(pending.select(F.lit(run).cast("bigint").alias("run"), F.col(batch).alias("batch")).distinct())
        resolve_latest(pending.drop(batch), keys, version).write.mode("overwrite").parquet(f"{path}/runs/run={run}")
        labels.coalesce(1).write.mode("append").parquet(f"{path}/_commits")
        snap = _newest(spark, f"{path}/_snapshots", "upto") or 0
        if run - snap >= SNAPSHOT_EVERY:
            read_keyed(spark, path, keys, version).write.mode("overwrite") \
                .parquet(f"{path}/snapshots/upto={run}")
            spark.createDataFrame([(run,)], "upto bigint").coalesce(1) \
                .write.mode("append").parquet(f"{path}/_snapshots")
    table = read_keyed(spark, path, keys, version)
    if table is None:
        return spark.createDataFrame([], rows.drop(batch).schema)
    return table
