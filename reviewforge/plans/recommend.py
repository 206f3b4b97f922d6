"""Products to show next to each other, and products to recommend to each reviewer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewforge.operators.overlap import groups_sharing_members
from reviewforge.plans.models import SPLIT_TIME, fit_rating_effects
from reviewforge.session import checkpointed
from reviewforge.sources import tables


def frequently_reviewed_together(reviews: DataFrame, min_shared: int = 10) -> DataFrame:
    """Pairs of products that at least ``min_shared`` reviewers both reviewed, asin_a before asin_b.

    ``lift`` says how many times more often the two share a reviewer than they would by
    chance.  A reviewer counts once per product; reviews without an asin or a reviewer are left out.
    """
    pairs = reviews.where("asin is not null and reviewerID is not null").select(F.col("asin").alias("grp"), F.col("reviewerID").alias("member"))
    everyone = pairs.select(F.count_distinct("member")).scalar()
    lift = F.col("shared").cast("double") * everyone / (F.col("size_a").cast("double") * F.col("size_b"))
    return groups_sharing_members(pairs, min_shared).select(
        F.col("a").alias("asin_a"), F.col("b").alias("asin_b"), F.col("shared").alias("shared_reviewers"),
        F.col("size_a").alias("reviewers_a"), F.col("size_b").alias("reviewers_b"), lift.alias("lift"))


def first_unseen(places: DataFrame, n: int) -> DataFrame:
    """(reviewerID, rank, place): the ``n`` least places from 1 on that a reviewer has not taken yet.

    ``places`` holds distinct rows of (reviewerID, place); a null place takes none.  A taken place matters only
    if fewer than ``n`` free ones lie before it, so of a reviewer's places no more are kept.
    """
    order = Window.partitionBy("reviewerID").orderBy(F.col("place").asc_nulls_last())
    near = places.withColumn("before", F.row_number().over(order) - 1).withColumn("place", F.when(F.col("place") - F.col("before") <= n, F.col("place")))
    taken = near.groupBy("reviewerID").agg(F.collect_list("place").alias("taken"))
    free = F.array_except(F.sequence(F.lit(1), F.size("taken") + n), F.col("taken"))
    return taken.select("reviewerID", F.posexplode(free).alias("rank", "place")).withColumn("rank", F.col("rank") + 1)


def recommend_for_everyone(reviews: DataFrame, products: DataFrame, n: int = 10, split_time: int = SPLIT_TIME) -> DataFrame:
    """For every reviewer with a review before ``split_time``, ``n`` products that they have not reviewed by then.

    A predicted rating is the mean plus an effect of the reviewer and one of the product, so all reviewers share
    one order of products, and each reads it only until ``n`` new ones are found: at most as many
    places as the busiest reviewer has products, and ``n`` more.  Products are those with an asin in ``products``.
    """
    train = reviews.where((F.col("unixReviewTime") < split_time) & F.col("reviewerID").isNotNull())
    mean, users, items = fit_rating_effects(train.where("overall is not null and asin is not null"))
    own = checkpointed(train.select("reviewerID", "asin").distinct())
    most = own.groupBy("reviewerID").count().agg(F.max("count")).first()[0] or 0

    known = products.select("asin").where("asin is not null").distinct()
    best = (known.join(items, "asin", "left").select("asin", F.coalesce("bi", F.lit(0.0)).alias("bi"))
            .orderBy(F.desc("bi"), "asin").limit(most + n))
    best = checkpointed(best.withColumn("place", F.row_number().over(Window.orderBy(F.desc("bi"), "asin"))))
    picks = first_unseen(own.join(best.select("asin", "place"), "asin", "left").select("reviewerID", "place"), n)
    rating = F.lit(mean) + F.coalesce("bu", F.lit(0.0)) + F.col("bi")
    return (picks.join(best, "place").join(users, "reviewerID", "left")
            .select("reviewerID", "rank", "asin", F.least(F.lit(5.0), F.greatest(F.lit(1.0), rating)).alias("predicted_rating")))


def frequently_reviewed_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequently_reviewed_together(tables.review_fact(spark, base_dir))


def recommend_for_everyone_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend_for_everyone(tables.review_fact(spark, base_dir), tables.product_dim(spark, base_dir))


# Reference SQL (DuckDB, over the staged tables).
FREQUENTLY_REVIEWED_TOGETHER_SQL = """
WITH pairs AS (SELECT DISTINCT asin, reviewerID FROM review_fact WHERE asin IS NOT NULL AND reviewerID IS NOT NULL),
     sizes AS (SELECT asin, count(*) AS n FROM pairs GROUP BY asin),
     shared AS (SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS n
                FROM pairs a JOIN pairs b ON a.reviewerID = b.reviewerID AND a.asin < b.asin GROUP BY ALL HAVING count(*) >= 10)
SELECT asin_a, asin_b, shared.n AS shared_reviewers, a.n AS reviewers_a, b.n AS reviewers_b,
       shared.n::DOUBLE * (SELECT count(DISTINCT reviewerID) FROM pairs) / (a.n::DOUBLE * b.n) AS lift
FROM shared JOIN sizes a ON a.asin = asin_a JOIN sizes b ON b.asin = asin_b
"""
