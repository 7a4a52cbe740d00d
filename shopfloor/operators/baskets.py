"""Products that are bought together.

A pair can't be frequent unless both its products are, so rare products leave
the baskets before any pair is formed.  A large basket is cut into parts, and
every two parts meet in a row of their own, so that the pairs of one huge order
are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.sinks import materialize

PART = 64  # products of a basket in one part


def _meetings(baskets: DataFrame) -> DataFrame:
    """Each basket's products in rows of at most two parts, such that any two products share one row.

    ``items`` holds ``(part, product_id)``; in a row of two parts only products
    of different parts are new to each other.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / PART).alias("parts"))
    own = F.pmod(F.xxhash64("product_id"), F.col("parts"))
    others = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
                         lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return (
        baskets.join(sizes, "order_id")
        .select("order_id", F.explode(others).alias("meeting"), F.struct(own.alias("part"), "product_id").alias("item"))
        .groupBy("order_id", "meeting").agg(F.collect_list("item").alias("items"))
    )


def product_pairs(baskets: DataFrame, one_in: int = 50_000) -> DataFrame:
    """Pairs of products that share at least one in ``one_in`` baskets, and one at least.

    ``baskets`` holds distinct ``(order_id, product_id)``.  Returns ``(product_a,
    product_b, orders_both, orders_a, orders_b, lift)`` with ``product_a <
    product_b``; ``lift`` says how many times more often than by chance they meet.
    """
    baskets = materialize(baskets)
    total = baskets.select("order_id").distinct().count()
    enough = F.col("orders") * one_in >= F.lit(total)
    counts = materialize(baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(enough))
    usual = baskets.join(counts, "product_id", "left_semi")

    a = F.col("a.product_id")
    partners = F.filter("items", lambda b: (b["product_id"] > a) & (
        (F.col("meeting.low") == F.col("meeting.high")) | (b["part"] != F.col("a.part"))))
    pairs = (
        _meetings(usual).select("meeting", "items", F.explode("items").alias("a"))
        .select(a.alias("product_a"), F.explode(partners).alias("b"))
        .groupBy("product_a", F.col("b.product_id").alias("product_b")).agg(F.count("*").alias("orders"))
        .where(enough).withColumnRenamed("orders", "orders_both")
    )
    first, second = (counts.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}"))
                     for x in "ab")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(first, "product_a").join(second, "product_b").select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both").cast("double") * total / by_chance).alias("lift"))
