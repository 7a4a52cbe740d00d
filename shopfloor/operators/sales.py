"""Monthly sales analytics: labelled revenue, rankings, customer and order flags.

Every operator takes DataFrames and returns a DataFrame, so they chain with
``DataFrame.transform``.  ``month`` is always the last day of the order month.

Scale notes.  Fact rows are reduced by grouped aggregates (with map-side
partial aggregation) before anything is joined to a dimension or windowed:
labelled revenue is first summed per ``(month, staff_id, store_id, product_id)``,
customer figures per ``(month, customer_id)``.  Windows then run over those
small aggregates only, partitioned by month or by customer, never over raw
fact rows, so a flagship store or a hot product cannot pile into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import (
    div_half_away, month_end, month_index, person_label, qualified_label, round_whole,
)
from shopfloor.operators.orders import (
    COMPLETED, PENDING, PROCESSING, REJECTED, current_orders, order_amounts, order_product_sums,
)

# --------------------------------------------------------------------------- flags


def flag_delayed(orders: DataFrame) -> DataFrame:
    """Adds ``is_delayed``: shipped strictly after the required date, whatever the status.

    An order missing either date is never late.
    """
    return orders.withColumn(
        "is_delayed", F.coalesce(F.col("shipped_date") > F.col("required_date"), F.lit(False))
    )


def lost_customer_months(orders: DataFrame) -> DataFrame:
    """Per ``(customer_id, month)``: order count and whether every order was rejected.

    ``is_lost`` is true when every order with a known status has status 3; false
    when none has a status.  Orders of unknown customers are left out.
    """
    return (
        orders.where(F.col("customer_id").isNotNull())
        .withColumn("month", month_end("order_date"))
        .groupBy("customer_id", "month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            _all_rejected(F.col("order_status")).alias("is_lost"),
        )
    )


def _all_rejected(status: Column) -> Column:
    known = F.count(status)
    rejected = F.count(F.when(status == REJECTED, 1))
    return (known > 0) & (known == rejected)


# --------------------------------------------------------------------------- labelled sales


def labelled_sales(orders: DataFrame, lines: DataFrame, products: DataFrame, brands: DataFrame,
                   staffs: DataFrame, stores: DataFrame,
                   statuses: tuple[int, ...] = (COMPLETED,),
                   product_sums: DataFrame | None = None) -> DataFrame:
    """Completed revenue per ``(month, manager, store, product)`` label.

    Labels: ``first last`` of the staff member, ``store (state)``,
    ``product (brand)``; a missing part reads as empty text, so an order without
    lines yields product ``" ()"`` and namesakes merge.  ``amount`` is the exact
    sum of net line amounts rounded half away from zero (NULL when no line has
    all factors).  ``orders`` must be current orders.

    Starts from per-order, per-product line sums (``product_sums``, built from
    ``lines`` when not given).  The fact side is summed per
    ``(month, staff_id, store_id, product_id)`` first,
    then labelled through left joins to the dimensions (which Spark broadcasts
    when their measured size allows), then summed per label.
    """
    sums = product_sums if product_sums is not None else order_product_sums(lines)
    facts = (
        orders.where(F.col("order_status").isin(*statuses))
        .select("order_id", month_end("order_date").alias("month"), "staff_id", "store_id")
        .join(sums, "order_id", "left")
        .groupBy("month", "staff_id", "store_id", "product_id")
        .agg(F.sum("line_sum").alias("line_sum"))
    )
    product_labels = (
        products.select("product_id", "product_name", "brand_id")
        .join(brands.select("brand_id", "brand_name"), "brand_id", "left")
        .select("product_id", qualified_label("product_name", "brand_name").alias("product"))
    )
    staff_labels = staffs.select("staff_id", person_label().alias("manager"))
    store_labels = stores.select("store_id", qualified_label("store_name", "state").alias("store"))
    return (
        facts.join(staff_labels, "staff_id", "left")
        .join(store_labels, "store_id", "left")
        .join(product_labels, "product_id", "left")
        .select(
            "month",
            F.coalesce("manager", F.lit(" ")).alias("manager"),
            F.coalesce("store", F.lit(" ()")).alias("store"),
            F.coalesce("product", F.lit(" ()")).alias("product"),
            "line_sum",
        )
        .groupBy("month", "manager", "store", "product")
        .agg(round_whole(F.sum("line_sum")).alias("amount"))
    )


def rank_in_period(df: DataFrame, period: str, entity: str, measure: str = "amount") -> DataFrame:
    """Sum ``measure`` per ``(period, entity)`` and rank within the period; ties share a rank.

    Rank is one plus the number of entities with a strictly larger total; NULL
    totals rank after all others.
    """
    totals = df.groupBy(period, entity).agg(F.sum(measure).alias(measure))
    w = Window.partitionBy(period).orderBy(F.col(measure).desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(w).cast("bigint"))


def rank_managers(labelled: DataFrame) -> DataFrame:
    return rank_in_period(labelled, "month", "manager")


def rank_stores(labelled: DataFrame) -> DataFrame:
    return rank_in_period(labelled, "month", "store")


def rank_products(labelled: DataFrame) -> DataFrame:
    return rank_in_period(labelled, "month", "product")


def attach_leaders(months: DataFrame, labelled: DataFrame, ties: str = "all") -> DataFrame:
    """Adds ``top_manager``, ``top_product`` and ``top_store`` to each month row.

    ``ties='all'`` keeps every combination of tied leaders (a month repeats);
    ``ties='first'`` keeps the smallest label by binary text order.  A dimension
    without a leader that month is NULL.

    The three monthly rankings come from one grouping-sets aggregate over the
    labelled sales and one rank window, so the labelled sales are computed once.
    """
    if ties not in ("all", "first"):
        raise ValueError(f"ties must be 'all' or 'first', not {ties!r}")
    dims = ["manager", "product", "store"]
    totals = (
        labelled.groupingSets([["month", d] for d in dims], "month", *dims)
        .agg(F.sum("amount").alias("amount"), F.grouping_id().alias("_gid"))
    )
    # grouping_id bit order follows (month, manager, product, store); exactly one label is set.
    labelled_totals = totals.select(
        "month", "amount",
        F.when(F.col("_gid") == 3, F.lit("manager"))
        .when(F.col("_gid") == 5, F.lit("product")).otherwise(F.lit("store")).alias("dim"),
        F.coalesce(*[F.col(d) for d in dims]).alias("label"),
    )
    w = Window.partitionBy("dim", "month").orderBy(F.col("amount").desc_nulls_last())
    top = labelled_totals.withColumn("rank", F.rank().over(w)).where(F.col("rank") == 1)
    pick = F.min if ties == "first" else F.collect_set
    per_month = top.groupBy("month").agg(*[
        pick(F.when(F.col("dim") == d, F.col("label"))).alias(f"top_{d}") for d in dims])
    joined = months.join(per_month, "month", "left")
    if ties == "all":
        for d in dims:
            joined = joined.withColumn(f"top_{d}", F.explode_outer(f"top_{d}"))
    return joined


# --------------------------------------------------------------------------- monthly figures


VALUED_COLUMNS = ["customer_id", "order_status", "order_date", "required_date", "shipped_date"]


def valued_current_orders(feed: DataFrame, lines: DataFrame | None = None,
                          columns: list[str] | None = None, current: DataFrame | None = None,
                          product_sums: DataFrame | None = None) -> DataFrame:
    """Current orders with ``month``, whole-unit ``amount`` and ``is_delayed``.

    ``columns`` limits the order columns carried (``is_delayed`` needs both
    dates); ``current`` and ``product_sums`` let a caller share one current-order
    aggregate and one line aggregate between several outputs of a plan.
    """
    orders = current if current is not None else current_orders(feed, columns=columns or VALUED_COLUMNS)
    valued = (
        orders.join(order_amounts(lines, product_sums), "order_id", "left")
        .withColumn("month", month_end("order_date"))
    )
    if {"required_date", "shipped_date"} <= set(valued.columns):
        valued = flag_delayed(valued)
    return valued


def customer_months(valued: DataFrame, as_written: bool = False,
                    excluded_order_id: int | None = 3) -> DataFrame:
    """Per ``(month, customer_id)``: amount sums by status, counts and flags.

    The NULL customer forms its own group; it is never counted as a customer.
    Adds ``weight``, the factor every amount of the group is multiplied by:
    1 by default.  With ``as_written=True`` it reproduces a join of each order to
    every completed order of the same customer in earlier months: the weight is
    the greater of 1 and ``k``, where ``k`` counts that customer's completed orders
    in strictly earlier months; ``excluded_order_id`` is never joined, so its own
    weight is 1 and it retains nobody, though it still counts as an earlier order.  ``k`` is a running sum over the customer's months, so
    no order-by-order join is ever made.
    """
    excluded = (F.col("order_id") == F.lit(excluded_order_id)) if (
        as_written and excluded_order_id is not None) else F.lit(False)
    status = F.col("order_status")
    amount = F.col("amount")
    completed = status == COMPLETED
    # The excluded-order flag splits a customer-month only when it can be true.
    keys = ["month", "customer_id"] + (["is_excluded"] if as_written else [])
    grouped = (
        valued.withColumn("is_excluded", F.coalesce(excluded, F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(completed, amount)).alias("completed_sum"),
            F.sum(F.when(status.isin(PENDING, PROCESSING), amount)).alias("pending_sum"),
            F.sum(F.when(status == REJECTED, amount)).alias("lost_sum"),
            F.count(F.when(completed, amount)).alias("completed_valued"),
            F.min(F.when(completed, amount)).alias("min_amount"),
            F.max(F.when(completed, amount)).alias("max_amount"),
            F.count(F.when(completed, 1)).alias("completed_orders"),
            F.count(F.when(status == REJECTED, 1)).alias("lost_orders"),
            F.count(F.when(F.col("is_delayed"), 1)).alias("delayed_orders"),
            F.count(status).alias("known_status"),
        )
    )
    by_customer = Window.partitionBy("customer_id")
    earlier_months = by_customer.orderBy("month_idx").rangeBetween(Window.unboundedPreceding, -1)
    counted = F.col("completed_orders")
    if not as_written:
        grouped = grouped.withColumn("is_excluded", F.lit(False))
    flagged = (
        grouped.withColumn("counted_completed", counted)
        .withColumn("month_idx", month_index("month"))
        .withColumn("first_completed_month",
                    F.min(F.when(F.col("counted_completed") > 0, F.col("month"))).over(by_customer))
    )
    if as_written:
        earlier = F.coalesce(F.sum("counted_completed").over(earlier_months), F.lit(0))
        k = F.when(F.col("customer_id").isNull() | F.col("is_excluded"), F.lit(0)).otherwise(earlier)
        flagged = flagged.withColumn("weight", F.greatest(F.lit(1), k).cast("bigint"))
        retained_test = (~F.col("is_excluded")) & (k > 0)
    else:
        flagged = flagged.withColumn("weight", F.lit(1).cast("bigint"))
        retained_test = F.col("first_completed_month") < F.col("month")
    return flagged.withColumn(
        "is_retained", F.col("customer_id").isNotNull() & F.coalesce(retained_test, F.lit(False))
    ).drop("month_idx", "counted_completed")


def monthly_figures(customer_rows: DataFrame) -> DataFrame:
    """Month-level amounts, order sizes and counts from :func:`customer_months` rows.

    One row per month with at least one order.  Amount buckets are NULL when
    empty.  The average completed order is ``sum / count`` rounded half away from
    zero; under a weight it is the weighted mean.
    """
    w = F.col("weight")
    cust = F.col("customer_id")
    # One customer-month may span two rows (is_excluded); decide per customer first.
    # Rows arrive partitioned by customer, so this regrouping needs no shuffle.
    per_customer = customer_rows.groupBy("month", "customer_id").agg(
        F.sum(F.col("completed_sum") * w).alias("completed_sum"),
        F.sum(F.col("pending_sum") * w).alias("pending_sum"),
        F.sum(F.col("lost_sum") * w).alias("lost_sum"),
        F.sum(F.col("completed_valued") * w).alias("completed_weight"),
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        F.sum("completed_orders").alias("completed_orders"),
        F.sum("lost_orders").alias("lost_orders"),
        F.sum("delayed_orders").alias("delayed_orders"),
        F.sum("known_status").alias("known_status"),
        F.max(F.col("is_retained").cast("int")).alias("is_retained"),
    )
    return per_customer.groupBy("month").agg(
        F.sum("completed_sum").cast("bigint").alias("completed_amount"),
        F.sum("pending_sum").cast("bigint").alias("pending_amount"),
        F.sum("lost_sum").cast("bigint").alias("lost_amount"),
        div_half_away(F.sum("completed_sum"), F.sum("completed_weight")).alias("avg_order_amount"),
        F.min("min_amount").alias("min_order_amount"),
        F.max("max_amount").alias("max_order_amount"),
        F.sum("completed_orders").cast("bigint").alias("completed_orders"),
        F.sum("lost_orders").cast("bigint").alias("lost_orders"),
        F.sum("delayed_orders").cast("bigint").alias("delayed_orders"),
        F.count(F.when(cust.isNotNull() & (F.col("completed_orders") > 0), 1)).alias("buying_customers"),
        F.count(F.when(cust.isNotNull() & (F.col("known_status") > 0)
                       & (F.col("known_status") == F.col("lost_orders")), 1)).alias("lost_customers"),
        F.count(F.when(cust.isNotNull() & (F.col("is_retained") == 1), 1)).alias("retained_customers"),
    )
