"""Referential-integrity checks, alerts and a gate that stops dependent jobs.

A check counts distinct child keys that have no parent row.  Each count is an
anti join of distinct non-NULL child keys against the distinct parent keys; Spark picks
broadcast or sort-merge by the parent's measured size, so a large customer table
is shuffled rather than broadcast.  The four checks run as one job that
returns four rows; only the gate's one summary row ever reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.tasks import deal_out

DEFAULT_RECIPIENTS = "data-team@example.invalid"
ALERT_SUBJECT = "Data Inconsistencies Found"


class IntegrityGateFailed(RuntimeError):
    """Raised by :func:`integrity_gate` when any check has violations."""


@dataclass(frozen=True)
class Rule:
    """Child keys ``child[child_key]`` must appear in ``parent[parent_key]``."""

    name: str
    child: DataFrame
    child_key: str
    parent: DataFrame
    parent_key: str


def orphan_key_count(child: DataFrame, parent: DataFrame, child_key: str,
                     parent_key: str | None = None, null_aware: bool = False) -> DataFrame:
    """One row, ``violations``: distinct non-NULL child keys missing from the parent.

    ``null_aware=True`` gives SQL ``NOT IN`` semantics: a single NULL parent key
    makes every ``k NOT IN (...)`` unknown, so the count is 0.
    """
    parent_key = parent_key or child_key
    keys = child.select(F.col(child_key).alias("k")).where(F.col("k").isNotNull()).distinct()
    # Distinct on both sides: copies of a hot key (all lines of one huge order)
    # collapse map-side instead of filling one join partition.
    parents = parent.select(F.col(parent_key).alias("k")).distinct()
    missing = keys.join(parents, "k", "left_anti").select(
        F.lit(1).alias("missing"), F.lit(0).alias("parent_nulls"))
    if not null_aware:
        return missing.agg(F.count(F.lit(1)).alias("violations"))
    # One aggregate over missing keys and parent NULL markers, no cross join.
    nulls = parents.where(F.col("k").isNull()).select(
        F.lit(0).alias("missing"), F.lit(1).alias("parent_nulls"))
    both = missing.unionByName(nulls).agg(
        F.coalesce(F.sum("missing"), F.lit(0)).alias("m"),
        F.coalesce(F.sum("parent_nulls"), F.lit(0)).alias("n"))
    return both.select(F.when(F.col("n") > 0, F.lit(0)).otherwise(F.col("m")).cast("bigint").alias("violations"))


def childless_parent_count(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: distinct parent keys with no child row (orders without lines)."""
    return orphan_key_count(parent, child, key)


def integrity_report(rules: list[Rule], null_aware: bool = False) -> DataFrame:
    """``(rule, violations, passed)``: one row per rule, computed in one job."""
    parts = [
        orphan_key_count(r.child, r.parent, r.child_key, r.parent_key, null_aware)
        .select(F.lit(r.name).alias("rule"), F.col("violations").cast("bigint"))
        for r in rules
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("violations") == 0)


def order_rules(orders: DataFrame, customers: DataFrame, staffs: DataFrame, stores: DataFrame,
                lines: DataFrame) -> list[Rule]:
    """The four checks on the order feed: customer, staff, store keys and orders without lines."""
    return [
        Rule("customer", orders, "customer_id", customers, "customer_id"),
        Rule("staff", orders, "staff_id", staffs, "staff_id"),
        Rule("store", orders, "store_id", stores, "store_id"),
        Rule("order_lines", orders, "order_id", lines, "order_id"),
    ]


def integrity_alerts(report: DataFrame, recipients: str = DEFAULT_RECIPIENTS) -> DataFrame:
    """One alert message per failed rule: ``(rule, violations, recipients, subject, body)``."""
    return report.where(F.col("violations") > 0).select(
        "rule", "violations",
        F.lit(recipients).alias("recipients"),
        F.lit(ALERT_SUBJECT).alias("subject"),
        F.format_string("Integrity rule '%s' failed with %d violations.",
                        F.col("rule"), F.col("violations")).alias("body"),
    )


def integrity_gate(report: DataFrame, on_fail: str = "raise") -> DataFrame:
    """``(total_violations, passed)``; with ``on_fail='raise'`` raises when violations exist.

    ``on_fail='report'`` returns the summary row without stopping anything.
    """
    summary = report.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("total_violations")) \
        .withColumn("passed", F.col("total_violations") == 0)
    if on_fail == "report":
        return summary
    if on_fail != "raise":
        raise ValueError(f"on_fail must be 'raise' or 'report', not {on_fail!r}")
    row = summary.first()
    if row is not None and row["total_violations"] > 0:
        raise IntegrityGateFailed(f"{row['total_violations']} referential violations found")
    return summary


# --------------------------------------------------------------------------- feed and dimension hygiene


def late_versions_monthly(feed: DataFrame, amounts: DataFrame, late_days: int = 30) -> DataFrame:
    """Per order month: order versions, those that arrived over ``late_days`` late, and what they move.

    A version is one ``(order_id, ingested_at)`` (re-delivered copies count once);
    its delay is the days from its ``order_date`` to its arrival.  ``late_amount``
    is the current whole-unit value (from ``amounts``) of the orders with a late
    version that month: the revenue a report of that month saw revised.  A small
    feed's copies collapse in a partial aggregate before any shuffle; a large feed
    is dealt out by order first.
    """
    versions = (
        deal_out(feed.select("order_id", "ingested_at", "order_date"), "order_id")
        .dropDuplicates(["order_id", "ingested_at"])
        .withColumn("is_late", F.datediff(F.to_date("ingested_at"), F.col("order_date")) > late_days)
    )
    per_order = versions.groupBy("order_id", F.last_day("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("versions"), F.count(F.when(F.col("is_late"), 1)).alias("late_versions"))
    valued = per_order.join(amounts, "order_id", "left")
    late = F.col("late_versions") > 0
    return valued.groupBy("month").agg(
        F.sum("versions").cast("bigint").alias("versions"),
        F.sum("late_versions").cast("bigint").alias("late_versions"),
        F.count(F.when(late, 1)).alias("late_orders"),
        F.sum(F.when(late, F.col("amount"))).cast("bigint").alias("late_amount"),
    )


def label_collisions(rows: DataFrame, dimension: str, key: str, label: Column, parts: list[str]) -> DataFrame:
    """Report labels that become equal once blanks are trimmed and case is folded.

    ``label`` is built from the columns ``parts`` of ``rows``; blanks are trimmed
    around each part.  One row per raw label of a colliding group:
    ``normalized``, ``label``, ``ids`` (distinct ``key`` values) carrying it and the
    group's ``variants`` (distinct raw labels) — namesakes the reports merge, or
    near-namesakes they split.  Rows without a label are left out.
    """
    raw = rows.select(F.col(key).alias("id"), *parts, label.alias("label")).where("label is not null")
    keyed = raw.withColumns({p: F.trim(p) for p in parts}).select(
        "id", "label", F.lower(F.trim(label)).alias("normalized"))
    per_label = keyed.groupBy("normalized", "label").agg(F.count_distinct("id").alias("ids"))
    groups = per_label.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("ids").alias("group_ids"))
    return (
        per_label.join(groups.where(F.col("group_ids") > 1), "normalized")
        .select(F.lit(dimension).alias("dimension"), "normalized", "label", "ids",
                F.col("variants").cast("bigint").alias("variants"))
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer ids sharing one e-mail address once trimmed and lower-cased.

    ``(email_key, customer_id, group_size)`` for groups of two or more ids.  The
    group sizes are a partially aggregated count joined back by key, so a very
    common address never becomes one window partition.
    """
    keyed = customers.select(
        "customer_id", F.lower(F.trim(F.col("email"))).alias("email_key")
    ).where(F.col("email_key").isNotNull() & (F.col("email_key") != "")).distinct()
    sizes = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return keyed.join(sizes, "email_key").select("email_key", "customer_id", "group_size")
