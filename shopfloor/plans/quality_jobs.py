"""Referential-integrity jobs over the order feed.

Checks run over **all** rows of ``store_orders`` (every version and copy); a
key counts once however many rows carry it, and NULL child keys never count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import person_label, qualified_label
from shopfloor.operators import quality as q
from shopfloor.operators.orders import order_amounts
from shopfloor.sources.sinks import append_rows, replace_table, table_location
from shopfloor.sources.tables import Tables


def _rules(t: Tables) -> list[q.Rule]:
    return q.order_rules(t.store_orders, t.customers, t.staffs, t.stores, t.order_lines)


def orphan_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer ids on orders that have no customer row."""
    t = Tables(spark, tables_dir)
    return q.orphan_key_count(t.store_orders, t.customers, "customer_id")


def orphan_staff_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staff ids on orders that have no staff row."""
    t = Tables(spark, tables_dir)
    return q.orphan_key_count(t.store_orders, t.staffs, "staff_id")


def orphan_store_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct store ids on orders that have no store row."""
    t = Tables(spark, tables_dir)
    return q.orphan_key_count(t.store_orders, t.stores, "store_id")


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders that have no order lines at all."""
    t = Tables(spark, tables_dir)
    return q.childless_parent_count(t.store_orders, t.order_lines, "order_id")


def orphan_keys_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four counts under SQL ``NOT IN`` semantics: a NULL parent key hides a rule's violations."""
    return q.integrity_report(_rules(Tables(spark, tables_dir)), null_aware=True).select("rule", "violations")


def integrity_alerts(spark: SparkSession, tables_dir: str,
                     recipients: str = q.DEFAULT_RECIPIENTS) -> DataFrame:
    """Append one alert per failed rule to the alert table and return this run's alerts."""
    run = f"run-{uuid.uuid4().hex}"
    alerts = q.integrity_alerts(q.integrity_report(_rules(Tables(spark, tables_dir))), recipients)
    stamped = alerts.withColumn("raised_at", F.current_timestamp()).withColumn("run_id", F.lit(run))
    table = append_rows(stamped, table_location(spark, tables_dir, "integrity_alerts"), by="run_id")
    return table.where(F.col("run_id") == run).drop("run_id", "raised_at")


def integrity_gate_run(spark: SparkSession, tables_dir: str, report_only: bool = True,
                       recipients: str = q.DEFAULT_RECIPIENTS) -> DataFrame:
    """Run the four checks, write the report and the alerts, and gate dependent jobs.

    Returns the written report ``(rule, violations, passed)``.  Unless
    ``report_only``, raises :class:`~shopfloor.operators.quality.IntegrityGateFailed`
    after writing when any rule fails, so a scheduler stops the jobs downstream.
    """
    report = replace_table(q.integrity_report(_rules(Tables(spark, tables_dir))).coalesce(1),
                           table_location(spark, tables_dir, "integrity_report"))
    alerts = q.integrity_alerts(report, recipients)
    append_rows(alerts.withColumn("raised_at", F.current_timestamp()),
                table_location(spark, tables_dir, "integrity_gate_alerts"))
    q.integrity_gate(report, on_fail="report" if report_only else "raise")
    return report


# --------------------------------------------------------------------------- feed and dimension hygiene


def late_order_versions_monthly(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Per order month: versions, late versions (over 30 days after the order date), their orders and value."""
    t = Tables(spark, tables_dir)
    return q.late_versions_monthly(t.store_orders, order_amounts(t.order_lines), late_days)


def label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store, brand, product and staff labels, as the reports show them, that collide after trimming and case folding.

    Stores are named with their state and products with their brand.
    """
    t = Tables(spark, tables_dir)
    products = t.products.join(t.brands.select("brand_id", "brand_name"), "brand_id", "left")
    parts = [
        q.label_collisions(t.stores, "store", "store_id", qualified_label("store_name", "state"), ["store_name", "state"]),
        q.label_collisions(t.brands, "brand", "brand_id", F.col("brand_name"), ["brand_name"]),
        q.label_collisions(products, "product", "product_id", qualified_label("product_name", "brand_name"),
                           ["product_name", "brand_name"]),
        q.label_collisions(t.staffs, "staff", "staff_id", person_label(), ["first_name", "last_name"]),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def duplicate_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that share an e-mail address (trimmed, lower-cased): likely one person twice."""
    return q.duplicate_customers(Tables(spark, tables_dir).customers)


def run_gated(spark: SparkSession, tables_dir: str, job, report_only: bool = False) -> DataFrame:
    """Run the integrity gate, then ``job(spark, tables_dir)`` only if the gate lets it.

    With ``report_only=False`` a failed rule raises
    :class:`~shopfloor.operators.quality.IntegrityGateFailed` after the report and
    alerts are written, and ``job`` never starts.
    """
    integrity_gate_run(spark, tables_dir, report_only=report_only)
    return job(spark, tables_dir)
