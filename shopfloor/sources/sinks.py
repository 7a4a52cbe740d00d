"""Where jobs write their tables, and how.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never a machine-local temporary folder), in a
sub-folder per input folder so results of different inputs stay apart.  Writes
replace the job's previous table once they are complete, or append to it; the
returned DataFrame reads the written table back, which also cuts the lineage of
long plans.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT = "shopfloor"
# Bumped whenever the layout of written tables or stream state changes, so state
# written by an older layout is never resumed by newer code.
LAYOUT_VERSION = "v5"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    Only a single-machine ``local`` session without one gets a fresh folder of its
    own; a cluster session without one is an error, since a machine-local folder
    would not be seen by the executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopfloor-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def source_tag(tables_dir: str) -> str:
    """A short stable name for an input folder."""
    norm = os.path.normpath(tables_dir) if "://" not in tables_dir else tables_dir.rstrip("/")
    return hashlib.sha1(norm.encode()).hexdigest()[:12]


def table_location(spark: SparkSession, tables_dir: str, table: str) -> str:
    """Location of a job-written table derived from the folder ``tables_dir``."""
    return f"{shared_dir(spark)}/{ROOT}/{LAYOUT_VERSION}/{source_tag(tables_dir)}/{table}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new content of the table at ``path`` and read it back.

    Every run writes a folder of its own and is recorded as current only once it
    is complete: a crash leaves the previous content in place, and results read
    from earlier runs stay readable.  Old runs are left to the storage policy.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/runs/{run}")
    (spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("written_at"))
     .write.mode("append").parquet(f"{path}/current"))
    return spark.read.parquet(f"{path}/runs/{run}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The content that :func:`replace_table` last completed at ``path``."""
    run = spark.read.parquet(f"{path}/current").agg(F.max_by("run", "written_at")).first()[0]
    return spark.read.parquet(f"{path}/runs/{run}")


def append_rows(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Append ``df`` to the parquet table at ``path``, partitioned by the column ``by``; returns the whole table."""
    df.write.mode("append").partitionBy(*[by] if by else []).parquet(path)
    # A partitioned table without rows has no file to take the schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    For results a plan reads more than once (the alternative is recomputing an
    expensive aggregate per read); a lost executor then re-reads the checkpoint
    instead of recomputing from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
