"""How many tasks a large table is dealt to.

An aggregate or a sort holds the distinct keys of its task in memory.  Scan splits
and merged shuffle partitions are sized by compressed bytes, so a task over narrow
rows may get many millions of them.  Tables of more than a few tasks are therefore
dealt out by row count: more rows then make more tasks, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 500_000  # rows of one task, on average
FEW_TASKS = 8  # up to this many, the number of tasks is left to Spark


def task_count(rows: DataFrame) -> int | None:
    """Number of tasks for the rows of a large table; None for a small one.

    Counting a table that is read as it is takes its files' footers only.
    """
    tasks = -(-rows.count() // TASK_ROWS)
    return tasks if tasks > FEW_TASKS else None


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """A large table with all rows of a key in one of its many tasks; a small one as it is."""
    tasks = task_count(rows)
    return rows.repartition(tasks, *keys) if tasks else rows
