"""Reviewer communities, connected through products in common, and rings, who reviewed several at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewforge.operators.graph import bipartite_components, connected_components
from reviewforge.operators.overlap import pairs_by_member
from reviewforge.session import checkpointed, stored
from reviewforge.sources import tables


def reviewer_communities(reviews: DataFrame) -> DataFrame:
    """(reviewerID, component_id): the least reviewerID (byte order) of the
    reviewer's connected component; an unlinked reviewer is its own."""
    return bipartite_components(reviews.select("reviewerID", "asin"), reviews.select("reviewerID"),
                                "reviewerID", "asin")


def close_reviewers(reviews: DataFrame, days: int = 30, min_shared: int = 2) -> DataFrame:
    """(a, b), a before b: reviewers who reviewed at least ``min_shared`` products both within ``days`` of each other.

    Time is cut into spans, and every review counts in its own and the next one, so two that are close enough meet in one.
    Reviews that meet nobody else's are left out first.  Of a reviewer's reviews of a product in one span the first and the last
    time are kept: reviews of one span are always close, and between neighbouring spans the last and the first time decide.

    In an order that all share, each reviewer leaves out the ``min_shared`` - 1 most reviewed of their products when pairs are
    proposed; two linked reviewers still have one in common.  So the most popular products pair nobody but those who
    reviewed several of them.  A proposed pair is checked by the products of the one who has fewer, so the long list of a
    very active reviewer is not read out for everybody they meet.
    """
    width = days * 86_400
    here, own = Window.partitionBy("asin", "meeting"), Window.partitionBy("reviewerID")
    rows = (reviews.where("asin is not null and reviewerID is not null and unixReviewTime is not null")
            .select("asin", "reviewerID", F.col("unixReviewTime").alias("at"), F.floor(F.col("unixReviewTime") / (width + 1)).alias("span"))
            .withColumn("meeting", F.explode(F.array("span", F.col("span") + 1))))
    # Dealt out by product and meeting once, for the grouping and for the window.
    visits = stored(rows.repartition("asin", "meeting").groupBy("asin", "meeting", "reviewerID", "span").agg(F.min("at").alias("first"), F.max("at").alias("last"))
                    .withColumn("met", F.min("reviewerID").over(here) < F.max("reviewerID").over(here)).where("met")
                    .select("reviewerID", "asin", "meeting", "first", "last"), "reviewer-meetings")
    popular = visits.groupBy("asin").agg(F.count("*").alias("n"))
    # Pairs are ordered by these groups, so that a has no more visits than b.
    offered = stored(visits.join(popular, "asin")
                     .select(F.struct(F.count("*").over(own).alias("visits"), "reviewerID").alias("grp"), F.struct("asin", "meeting").alias("member"),
                             F.dense_rank().over(own.orderBy(F.desc("n"), "asin")).alias("place"))
                     .where(F.col("place") >= min_shared).select("grp", "member").distinct(), "offered-meetings")
    proposed = pairs_by_member(offered).select(F.col("a.reviewerID").alias("a"), F.col("b.reviewerID").alias("b")).distinct()
    both = (proposed.join(visits.toDF("a", "asin", "meeting", "first_a", "last_a"), "a")
            .join(visits.toDF("b", "asin", "meeting", "first_b", "last_b"), ["b", "asin", "meeting"])
            .where((F.col("first_a") - F.col("last_b") <= width) & (F.col("first_b") - F.col("last_a") <= width)))
    return (both.groupBy("a", "b").agg(F.count_distinct("asin").alias("shared")).where(F.col("shared") >= min_shared)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def reviewer_rings(reviews: DataFrame, days: int = 30, min_shared: int = 2) -> DataFrame:
    """Every reviewer linked to another by :func:`close_reviewers`, with the ring that links lead to.

    ``ring_id`` is the ring's least reviewerID (byte order).
    """
    links = checkpointed(close_reviewers(reviews, days, min_shared))
    degrees = links.select(F.explode(F.array("a", "b")).alias("reviewerID")).groupBy("reviewerID").agg(F.count("*").alias("linked_reviewers"))
    rings = checkpointed(connected_components(links, "a", "b").toDF("reviewerID", "ring_id"))
    sizes = rings.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return rings.join(sizes, "ring_id").join(degrees, "reviewerID").select("reviewerID", "ring_id", "ring_size", "linked_reviewers")


def reviewer_communities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviewer_communities(tables.review_fact(spark, base_dir))


def reviewer_rings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviewer_rings(tables.review_fact(spark, base_dir))
