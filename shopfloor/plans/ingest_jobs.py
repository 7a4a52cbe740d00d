"""Ingestion and merge jobs: raw feeds in, validated tables and quarantines out.

Each job writes its clean table (replacing the previous run) and its quarantine
under the shared folder of the session, and returns the clean table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources import ingest
from shopfloor.sources.sinks import replace_table, table_location
from shopfloor.sources.tables import Tables
from shopfloor.sources.versioned import apply_batches


def _write(spark: SparkSession, tables_dir: str, name: str, clean: DataFrame, bad: DataFrame) -> DataFrame:
    replace_table(bad, table_location(spark, tables_dir, f"{name}_quarantine"))
    return replace_table(clean, table_location(spark, tables_dir, name))


def ingest_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every valid order; orders with a bad current status are quarantined."""
    clean, bad = ingest.validate_order_feed(Tables(spark, tables_dir).store_orders)
    return _write(spark, tables_dir, "orders_curated", clean, bad)


def ingest_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid order lines with their exact net amount; bad lines are quarantined."""
    t = Tables(spark, tables_dir)
    clean, bad = ingest.validate_order_lines(t.order_lines, t.store_orders)
    return _write(spark, tables_dir, "order_lines_clean", clean, bad)


def ingest_clock_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid time-clock swipes with parsed hour and minute; junk rows are quarantined."""
    clean, bad = ingest.validate_clock_entries(Tables(spark, tables_dir).clock_entries)
    return _write(spark, tables_dir, "clock_entries_clean", clean, bad)


def merge_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the order feed, one batch per delivered file, into the persistent orders table.

    Each order keeps its row with the latest ``ingested_at``.  A file already
    applied is skipped until it is written anew, so rerunning or restarting the
    job changes nothing, and rows that arrive later are merged whatever their dates.
    """
    feed = Tables(spark, tables_dir).store_orders.withColumn("batch", F.concat_ws(
        "@", "_metadata.file_path", F.col("_metadata.file_modification_time").cast("string")))
    return apply_batches(feed, table_location(spark, tables_dir, "orders_merged"),
                         keys=["order_id"], version="ingested_at")
