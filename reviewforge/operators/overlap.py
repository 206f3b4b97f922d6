"""Pairs of groups that share many members, found exactly.

Joining all memberships with themselves by member gives a pair of groups once for each member they
share.  That is cheap but for members of very many groups, whose pairs grow with the square
of their number.  The busiest members are therefore treated apart: each group keeps a
bitmap of them, so whether they are shared is a look at two bitmaps.  All others are joined; members of
many groups are cut into tiles, so that no task makes all their pairs.

A pair that shares enough members but only busy ones is not proposed by the others.  In a common order
of the busy members, a group leaves out its busiest ``least - 1`` and offers the rest.  Two
groups that share ``least`` busy members then still offer a common one.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewforge.session import checkpointed

#: Members of more groups are busy; at most so many of them are treated apart.
BUSY_FROM, BUSY_MOST = 1000, 512
#: Groups of one member that a tile pairs with the member's other groups.
TILE = 1000


def pairs_by_member(rows: DataFrame, tile: int = TILE) -> DataFrame:
    """(a, b) with a < b, once for each member that both share, from distinct rows of (grp, member)."""
    sizes = rows.groupBy("member").agg(F.ceil(F.count("*") / tile).alias("tiles"), F.count("*").alias("n")).where("n > 1").drop("n")
    sized = rows.join(sizes, "member")
    left = sized.select("member", F.pmod(F.xxhash64("grp"), F.col("tiles")).alias("tile"), F.col("grp").alias("a"))
    right = sized.select("member", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"), F.col("grp").alias("b"))
    return left.join(right, ["member", "tile"]).where("a < b").select("a", "b")


def groups_sharing_members(memberships: DataFrame, least: int, busy_from: int = BUSY_FROM, busy_most: int = BUSY_MOST,
                           tile: int = TILE) -> DataFrame:
    """(a, b, shared, size_a, size_b) of all pairs of groups, a before b, with at least ``least`` (1 or more) common members.

    ``memberships`` holds rows of (grp, member); repeated rows and rows with a null count for nothing.
    ``busy_from``, ``busy_most`` and ``tile`` change the cost but not the result.
    """
    every = memberships.select("grp", "member").where("grp is not null and member is not null").distinct()
    sizes = every.groupBy("grp").agg(F.count("*").alias("size")).where(F.col("size") >= least)
    # Groups with too few members are in no pair.
    rows = checkpointed(every.join(sizes, "grp"))
    order = Window.orderBy(F.desc("n"), "member")
    busy = (rows.groupBy("member").agg(F.count("*").alias("n")).where(F.col("n") > busy_from).orderBy(F.desc("n"), "member").limit(busy_most)
            .select("member", (F.row_number().over(order) - 1).alias("number")))
    busy = checkpointed(busy)

    counts = pairs_by_member(rows.join(F.broadcast(busy), "member", "left_anti").select("grp", "member"), tile).groupBy("a", "b").agg(F.count("*").alias("shared"))
    if not busy.isEmpty():
        known = checkpointed(rows.join(F.broadcast(busy), "member").select("grp", "number"))
        place = F.row_number().over(Window.partitionBy("grp").orderBy("number"))
        offered = known.withColumn("place", place).where(F.col("place") >= least).select("grp", F.col("number").alias("member"))
        proposed = pairs_by_member(offered, tile).distinct().withColumn("shared", F.lit(0).cast("long"))
        counts = counts.union(proposed).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
        words = range(-(-busy_most // 64))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % 64)
        maps = known.groupBy("grp").agg(F.array(*(F.coalesce(F.bit_or(F.when(F.floor(F.col("number") / 64) == k, bit)), F.lit(0)) for k in words)).alias("map"))
        for side in "ab":
            counts = counts.join(maps.select(F.col("grp").alias(side), F.col("map").alias(f"map_{side}")), side, "left")
        both = reduce(add, (F.bit_count(F.col("map_a")[k].bitwiseAND(F.col("map_b")[k])) for k in words))
        counts = counts.select("a", "b", (F.col("shared") + F.coalesce(both, F.lit(0))).alias("shared"))
    counts = counts.where(F.col("shared") >= least)
    for side in "ab":
        counts = counts.join(sizes.select(F.col("grp").alias(side), F.col("size").alias(f"size_{side}")), side)
    return counts.select("a", "b", "shared", "size_a", "size_b")
