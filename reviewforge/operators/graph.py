"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the least node
around it; a small-star step does so with the smaller neighbours and the node
itself.  Alternated, they turn every component into a star around its least
node in a number of rounds that grows with the logarithm of its size, not with
its diameter.  Both steps are a grouped minimum (partial aggregation, so a hub
collapses map-side) and an equi-join that adaptive execution can split.  Edges
are checkpointed every round, which bounds the lineage and lets a lost executor
recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component_id) of every node that an edge links to another node.

    ``component_id`` is the least node of the component.  Edges with a null end
    and loops are ignored; nodes without edges are not returned.  The rounds run
    until the edges stay the same.
    """
    a, b = F.col(left), F.col(right)
    edges = checkpointed(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    digest = None
    while True:
        count, total = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if (count, total) == digest:
            break
        digest = count, total
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component_id")).union(
        edges.select("low", "low").distinct())


def bipartite_components(edges: DataFrame, nodes: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component_id): the least ``left`` value of each node's component.

    ``edges`` holds (left, right) pairs; ``nodes`` lists every left value,
    including those without edges.  The left values of each right-hand key are
    linked to the least of them, so a key with n of them adds n edges.
    """
    edges = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    least = edges.groupBy(right).agg(F.min(left).alias("_least"))
    found = connected_components(edges.join(least, right), left, "_least").withColumnRenamed("node", left)
    nodes = nodes.select(left).where(F.col(left).isNotNull()).distinct()
    return nodes.join(found, left, "left").select(left, F.coalesce("component_id", left).alias("component_id"))
