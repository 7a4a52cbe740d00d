"""Totals over reporting chains: what a manager's whole team achieved.

Chains may be long and may run in circles.  People who manage each other in a
circle all have the same team, so a circle is first folded into one node, which
leaves a forest.  Totals then climb it by doubling: once everyone holds the
total of their own 1, 2, 4, ... nearest levels, they hand it to whoever sits
just that many levels above.  A chain of a thousand people takes ten rounds, and
no table of all pairs of a person and a superior is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.sinks import materialize


def reporting_lines(staffs: DataFrame) -> DataFrame:
    """``(member, up)``: everyone with a known manager other than themselves."""
    managers = staffs.select(F.col("staff_id").alias("up"))
    return (
        staffs.select(F.col("staff_id").alias("member"), F.col("manager_id").alias("up"))
        .where("member <> up").join(managers, "up", "left_semi").select("member", "up")
    )


def _twice_as_far(lines: DataFrame) -> DataFrame:
    """``lines`` followed twice; whoever has no one that far up drops out."""
    ahead = lines.select(F.col("member").alias("up"), F.col("up").alias("further"))
    return lines.join(ahead, "up").select("member", F.col("further").alias("up"))


def circles(lines: DataFrame) -> DataFrame:
    """``(member, circle)`` for people whose chain leads back to them; ``circle`` is its smallest member.

    After as many steps as there are people, every chain has ended or runs in a
    circle, so whoever is reached then is part of one.
    """
    steps = materialize(lines.withColumn("circle", F.least("member", "up")))
    people = left = steps.count()
    reach = 1
    while left and reach < people:
        ahead = steps.select(F.col("member").alias("up"), F.col("up").alias("further"), F.col("circle").alias("beyond"))
        steps = materialize(steps.join(ahead, "up").select(
            "member", F.col("further").alias("up"), F.least("circle", "beyond").alias("circle")))
        reach, left = 2 * reach, steps.count()
    reached = steps.select(F.col("up").alias("member")).distinct()
    return steps.join(reached, "member", "left_semi").select("member", "circle")


def team_totals(own: DataFrame, staffs: DataFrame, keys: list[str], amount: str = "amount") -> DataFrame:
    """``(staff_id, *keys, amount)``: sums of ``own`` over each person and everyone below them.

    ``own`` has one row per ``staff_id`` and ``keys``; rows of unknown people
    count for no team.  A person without rows of their own or below has none here.
    """
    lines = materialize(reporting_lines(staffs))
    folded = materialize(circles(lines))
    people = staffs.select("staff_id").join(folded.withColumnRenamed("member", "staff_id"), "staff_id", "left") \
        .select("staff_id", F.coalesce("circle", "staff_id").alias("node"))
    above = people.select(F.col("staff_id").alias("up"), F.col("node").alias("node_above"))
    up = materialize(lines.join(folded, "member", "left_anti").join(above, "up")
                     .select("member", F.col("node_above").alias("up")))

    totals = own.join(people, "staff_id").groupBy("node", *keys).agg(F.sum(amount).alias(amount))
    while not up.isEmpty():
        handed = totals.join(up.withColumnRenamed("member", "node"), "node").select(F.col("up").alias("node"), *keys, amount)
        totals = materialize(totals.unionByName(handed).groupBy("node", *keys).agg(F.sum(amount).alias(amount)))
        up = materialize(_twice_as_far(up))
    return people.join(totals, "node").select("staff_id", *keys, amount)
