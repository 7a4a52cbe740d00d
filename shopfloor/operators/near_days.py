"""Days of clock entries that repeat within a few minutes.

Copied days are often altered a little, which an exact comparison misses.  Two
days of one person and month are near if they have equally many entries and the
entries in the same place are at most some minutes apart.  Near days form
groups, directly or through other days.

A person's days with equally many entries are gathered in one row, at most 31 of
them, each with its distinct minutes and how many entries there are up to each;
so neither a pair of days nor a copy of a swipe becomes a row.  A day's group is
a set of bits, which grows by the groups of the days in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOUBLINGS = 5  # chains of up to 31 days, two to the fifth


def _minute_at(day: Column, place: Column) -> Column:
    """Minute of a day's entry at a 1-based place."""
    return F.element_at(F.filter(day["times"], lambda t: t["upto"] >= place), 1)["at"]


def _apart(a: Column, b: Column) -> Column:
    """Largest difference in minutes between entries in the same place on two days with equally many."""
    # Entries of one minute take a run of places, over which the other day's minutes only rise.
    return F.array_max(F.transform(a["times"], lambda t: F.greatest(
        F.abs(t["at"] - _minute_at(b, t["after"] + 1)), F.abs(t["at"] - _minute_at(b, t["upto"])))))


def _join_groups(days: Column) -> Column:
    """Widen each day's set ``near`` by the sets of the days in it."""
    return F.transform(days, lambda d: F.struct(d["bit"].alias("bit"), F.aggregate(
        days, d["near"], lambda found, other: F.when(d["near"].bitwiseAND(other["bit"]) != 0,
                                                     found.bitwiseOR(other["near"])).otherwise(found)).alias("near")))


def near_identical_days(entries: DataFrame, minutes: int = 2, min_days: int = 3) -> DataFrame:
    """``(person_id, date, entries, first_date, group_size, spread)`` of days in groups of ``min_days`` or more.

    ``entries`` are valid clock entries; ``spread`` is the largest difference in
    minutes between entries in the same place on any two days of the group.
    """
    so_far = Window.partitionBy("person_id", "date").orderBy("at")
    times = (
        entries.groupBy("person_id", "month", "date", (F.col("hour") * 60 + F.col("minute")).alias("at"))
        .agg(F.count("*").alias("n"))
        .withColumn("upto", F.sum("n").over(so_far))
    )
    days = times.groupBy("person_id", "month", "date").agg(
        F.sum("n").alias("entries"),
        F.array_sort(F.collect_list(F.struct("at", (F.col("upto") - F.col("n")).alias("after"), "upto"))).alias("times"))
    alike = (
        days.groupBy("person_id", "month", "entries")
        .agg(F.array_sort(F.collect_list(F.struct("date", "times"))).alias("days"))
        .where(F.size("days") >= min_days)
    )
    apart = F.transform("days", lambda a: F.transform("days", lambda b: _apart(a, b)))
    bit = F.lit(1).cast("bigint")
    near = F.transform("apart", lambda row, i: F.struct(
        F.call_function("shiftleft", bit, i).alias("bit"),
        F.aggregate(F.transform(row, lambda gap, j: F.when(gap <= minutes, F.call_function("shiftleft", bit, j))
                                .otherwise(F.lit(0).cast("bigint"))),
                    F.lit(0).cast("bigint"), lambda found, one: found.bitwiseOR(one)).alias("near")))
    joined = F.aggregate(F.sequence(F.lit(1), F.lit(DOUBLINGS)), near, lambda groups, _: _join_groups(groups))
    member = (
        alike.withColumn("apart", apart).withColumn("groups", joined)
        .select("person_id", "entries", "apart", F.posexplode("days").alias("place", "day"), "groups")
        .select("person_id", "entries", F.col("day.date").alias("date"),
                F.element_at("groups", F.col("place") + 1)["near"].alias("near"),
                F.element_at("apart", F.col("place") + 1).alias("gaps"))
        .where(F.bit_count("near") >= min_days)
    )
    in_group = F.filter("gaps", lambda _, j: F.call_function("shiftright", F.col("near"), j).bitwiseAND(bit) == 1)
    group = Window.partitionBy("person_id", F.trunc("date", "month"), "entries", "near")
    return member.withColumn("furthest", F.array_max(in_group)).select(
        "person_id", "date", "entries", F.min("date").over(group).alias("first_date"),
        F.bit_count("near").cast("bigint").alias("group_size"),
        F.max("furthest").over(group).cast("bigint").alias("spread"))
