"""Descriptive summaries per product, reviewer, brand, category and month.

As in the analytical questions, reviews are aggregated per asin (or per
reviewer and asin) before being joined to products, so hot products and
heavy reviewers collapse map-side and the joins move one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.functions.text import parse_votes, utc_date_of_epoch
from reviewforge.plans.staged import PRODUCTS_FIRST_SQL, staged_warehouse
from reviewforge.sources import tables


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def product_review_summary(reviews: DataFrame) -> DataFrame:
    """Per asin of the reviews: count, mean rating and a star histogram."""
    stars = [F.count_if(F.col("overall") == F.lit(s)).alias(f"stars_{s}") for s in range(1, 6)]
    return (reviews.groupBy("asin")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 _ratio(F.sum(F.col("overall").cast("bigint")), F.count("overall")).alias("avg_rating"),
                 *stars,
                 F.count_if(F.col("overall").isNull()).alias("unrated")))


def reviewer_profile(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per reviewer: volume, distinct products and categories, mean rating
    and first and last review time."""
    per_pair = (reviews.groupBy("reviewerID", "asin")
                .agg(F.count(F.lit(1)).alias("n"), F.count("overall").alias("n_rated"),
                     F.sum(F.col("overall").cast("bigint")).alias("s"),
                     F.min("unixReviewTime").alias("t0"), F.max("unixReviewTime").alias("t1")))
    prods = products.select("asin", "category_id").where(F.col("asin").isNotNull())
    joined = per_pair.join(prods, "asin", "left")
    return (joined.groupBy("reviewerID")
            .agg(F.sum("n").alias("review_count"),
                 F.count("asin").alias("distinct_products"),
                 F.count_distinct("category_id").alias("distinct_categories"),
                 _ratio(F.sum("s"), F.sum("n_rated")).alias("avg_rating"),
                 F.min("t0").alias("first_review"), F.max("t1").alias("last_review")))


def category_overview(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category name: products, reviewed products, reviews, distinct
    reviewers and mean rating; zero counts for categories without products."""
    cats = categories.select("category_id", "category").where(F.col("category_id").isNotNull())
    stats = (reviews.where(F.col("asin").isNotNull()).groupBy("asin")
             .agg(F.count(F.lit(1)).alias("n"), F.count("overall").alias("n_rated"),
                  F.sum(F.col("overall").cast("bigint")).alias("s")))
    prods = products.select("asin", "category_id").where(F.col("category_id").isNotNull())
    per_id = (prods.join(stats, "asin", "left").groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("product_count"),
                   F.count("n").alias("reviewed_products"),
                   F.coalesce(F.sum("n"), F.lit(0)).alias("review_count"),
                   F.sum("n_rated").alias("n_rated"), F.sum("s").alias("s")))
    per_name = (per_id.join(cats, "category_id").groupBy("category")
                .agg(F.sum("product_count").alias("product_count"),
                     F.sum("reviewed_products").alias("reviewed_products"),
                     F.sum("review_count").alias("review_count"),
                     _ratio(F.sum("s"), F.sum("n_rated")).alias("avg_rating")))
    pairs = reviews.select("asin", "reviewerID").where(F.col("asin").isNotNull()).distinct()
    reviewer_cats = (pairs.join(prods, "asin").select("category_id", "reviewerID").distinct()
                     .join(cats, "category_id").select("category", "reviewerID").distinct())
    reviewers = reviewer_cats.groupBy("category").agg(F.count("reviewerID").alias("distinct_reviewers"))
    names = cats.select("category").distinct()
    per_name = per_name.withColumnRenamed("category", "_name1")
    reviewers = reviewers.withColumnRenamed("category", "_name2")
    out = names.join(per_name, F.col("category").eqNullSafe(F.col("_name1")), "left")
    out = out.join(reviewers, F.col("category").eqNullSafe(F.col("_name2")), "left")
    return out.select(
        "category",
        F.coalesce(F.col("product_count"), F.lit(0)).cast("bigint").alias("product_count"),
        F.coalesce(F.col("reviewed_products"), F.lit(0)).cast("bigint").alias("reviewed_products"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        F.coalesce(F.col("distinct_reviewers"), F.lit(0)).cast("bigint").alias("distinct_reviewers"),
        "avg_rating")


def monthly_rating_trend(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category name and UTC calendar month: review rows and mean rating."""
    month = F.date_format(utc_date_of_epoch("unixReviewTime"), "yyyy-MM")
    per = (reviews.where(F.col("asin").isNotNull())
           .groupBy("asin", month.alias("month"))
           .agg(F.count(F.lit(1)).alias("n"), F.count("overall").alias("n_rated"),
                F.sum(F.col("overall").cast("bigint")).alias("s")))
    prods = products.select("asin", "category_id").where(F.col("category_id").isNotNull())
    cats = categories.select("category_id", "category").where(F.col("category_id").isNotNull())
    joined = per.join(prods, "asin").join(cats, "category_id")
    return (joined.groupBy("category", "month")
            .agg(F.sum("n").alias("review_count"), _ratio(F.sum("s"), F.sum("n_rated")).alias("avg_rating")))


def brand_scorecard(reviews: DataFrame, products: DataFrame, brands: DataFrame) -> DataFrame:
    """Per brand name with at least one product: products, reviews, mean
    rating, five-star share and population price deviation (ids pooled)."""
    stats = (reviews.where(F.col("asin").isNotNull()).groupBy("asin")
             .agg(F.count(F.lit(1)).alias("n"), F.count("overall").alias("n_rated"),
                  F.sum(F.col("overall").cast("bigint")).alias("s"),
                  F.count_if(F.col("overall") == 5).alias("n5")))
    prods = products.select("asin", "brand_id", "price").where(F.col("brand_id").isNotNull())
    per_id = (prods.join(stats, "asin", "left").groupBy("brand_id")
              .agg(F.count(F.lit(1)).alias("product_count"),
                   F.coalesce(F.sum("n"), F.lit(0)).alias("review_count"),
                   F.sum("n_rated").alias("n_rated"), F.sum("s").alias("s"),
                   F.coalesce(F.sum("n5"), F.lit(0)).alias("n5"),
                   F.count("price").alias("np"), F.avg("price").alias("mean"),
                   (F.coalesce(F.var_pop("price"), F.lit(0.0)) * F.count("price")).alias("m2")))
    # Pool the per-id price moments: M2 = sum m2_i + sum n_i mean_i^2 - N mean^2,
    # exact when a name has a single priced id.
    named = (per_id.join(brands.select("brand_id", "brand_name").where(F.col("brand_id").isNotNull()),
                         "brand_id")
             .groupBy("brand_name")
             .agg(*[F.sum(c).alias(c) for c in ["product_count", "review_count", "n_rated", "s", "n5", "np", "m2"]],
                  F.count_if(F.col("np") > 0).alias("ids_priced"),
                  F.sum(F.col("np") * F.col("mean")).alias("sp"),
                  F.sum(F.col("np") * F.col("mean") * F.col("mean")).alias("sp2")))
    pooled_mean = F.try_divide(F.col("sp"), F.col("np").cast("double"))
    between = F.greatest(F.col("sp2") - F.col("np") * pooled_mean * pooled_mean, F.lit(0.0))
    m2 = F.when(F.col("ids_priced") > 1, F.col("m2") + between).otherwise(F.col("m2"))
    return named.select(
        "brand_name",
        F.col("product_count").cast("bigint").alias("product_count"),
        F.col("review_count").cast("bigint").alias("review_count"),
        _ratio(F.col("s"), F.col("n_rated")).alias("avg_rating"),
        _ratio(F.col("n5") * F.lit(100), F.col("review_count")).alias("five_star_pct"),
        F.when(F.col("np") > 0, F.sqrt(m2 / F.col("np"))).alias("price_stdev"))


def legacy_marketplace_summary(legacy: DataFrame) -> DataFrame:
    """Per marketplace and category of the distinct legacy rows: volume, mean
    stars, verified share and helpful-vote ratio."""
    rows = legacy.distinct()
    return (rows.groupBy("marketplace", "product_category")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 _ratio(F.sum(F.col("star_rating").cast("bigint")), F.count("star_rating")).alias("avg_star_rating"),
                 _ratio(F.count_if(F.col("verified_purchase") == "Y") * F.lit(100), F.count(F.lit(1)))
                 .alias("verified_pct"),
                 _ratio(F.sum("helpful_votes"), F.sum("total_votes")).alias("helpful_ratio")))


def helpful_reviewers(reviews: DataFrame, limit: int | None = 10) -> DataFrame:
    """Reviewers whose reviews gathered the most helpful votes (vote text
    parsed to counts; unreadable votes count as none): total votes, review
    rows and rows with at least one vote, most votes first, ties by id."""
    votes = parse_votes("vote")
    per = (reviews.groupBy("reviewerID")
           .agg(F.coalesce(F.sum(votes), F.lit(0)).cast("bigint").alias("helpful_votes"),
                F.count(F.lit(1)).alias("review_count"),
                F.count_if(votes > 0).alias("voted_reviews")))
    out = per.orderBy(F.col("helpful_votes").desc(), F.col("reviewerID").asc_nulls_first())
    return out if limit is None else out.limit(limit)


def brand_rating_trend(reviews: DataFrame, products: DataFrame, brands: DataFrame) -> DataFrame:
    """Per brand name and UTC calendar year of the review: review rows and
    mean rating (ids sharing a name pooled)."""
    year = F.year(utc_date_of_epoch("unixReviewTime"))
    per = (reviews.where(F.col("asin").isNotNull())
           .groupBy("asin", year.alias("year"))
           .agg(F.count(F.lit(1)).alias("n"), F.count("overall").alias("n_rated"),
                F.sum(F.col("overall").cast("bigint")).alias("s")))
    prods = products.select("asin", "brand_id").where(F.col("brand_id").isNotNull())
    named = (per.join(prods, "asin")
             .join(brands.select("brand_id", "brand_name").where(F.col("brand_id").isNotNull()), "brand_id"))
    return (named.groupBy("brand_name", "year")
            .agg(F.sum("n").alias("review_count"), _ratio(F.sum("s"), F.sum("n_rated")).alias("avg_rating")))


def review_cube(reviews: DataFrame, products: DataFrame, categories: DataFrame, brands: DataFrame) -> DataFrame:
    """Reviews, distinct reviewers and mean rating for every mix of category, brand and year, with all subtotals.

    ``by_category``, ``by_brand`` and ``by_year`` tell a subtotal from a group whose name or year is unknown.  Reviews are
    first added up by reviewer within the finest groups, so that eight groupings repeat those sums and not the reviews.
    """
    named = (products.where("asin is not null").select("asin", "category_id", "brand_id")
             .join(categories.select("category_id", "category").where("category_id is not null"), "category_id", "left")
             .join(brands.where("brand_id is not null").groupBy("brand_id").agg(F.min("brand_name").alias("brand_name")), "brand_id", "left"))
    groups = ["category", "brand_name", "year"]
    sums = (reviews.select("asin", "reviewerID", "overall", F.year(utc_date_of_epoch("unixReviewTime")).alias("year"))
            .join(named.select("asin", "category", "brand_name"), "asin", "left").groupBy(*groups, "reviewerID")
            .agg(F.count("*").alias("n"), F.count("overall").alias("rated"), F.sum(F.col("overall").cast("bigint")).alias("stars")))
    flags = [(F.grouping(column) == 0).alias(f"by_{name}") for column, name in zip(groups, ("category", "brand", "year"))]
    return (sums.cube(*groups).agg(*flags, F.sum("n").alias("review_count"), F.count_distinct("reviewerID").alias("reviewers"),
                                   _ratio(F.sum("stars"), F.sum("rated")).alias("avg_rating"))
            .select("by_category", "by_brand", "by_year", *groups, "review_count", "reviewers", "avg_rating"))


# reference SQL (DuckDB)

HELPFUL_REVIEWERS_SQL = r"""
WITH v AS (
  SELECT reviewerID,
         CASE WHEN regexp_matches(trim(replace(vote, ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trunc(CAST(trim(replace(vote, ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) AS BIGINT)
         END AS votes
  FROM review_fact)
SELECT reviewerID, CAST(COALESCE(SUM(votes), 0) AS BIGINT) AS helpful_votes, COUNT(*) AS review_count,
       COUNT(*) FILTER (WHERE votes > 0) AS voted_reviews
FROM v GROUP BY reviewerID
ORDER BY helpful_votes DESC, reviewerID NULLS FIRST
LIMIT 10
"""

BRAND_RATING_TREND_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL}
SELECT b.brand_name, CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year,
       COUNT(*) AS review_count, AVG(r.overall) AS avg_rating
FROM review_fact r JOIN products p ON r.asin = p.asin JOIN brand_dim b ON b.brand_id = p.brand_id
GROUP BY 1, 2
"""


PRODUCT_REVIEW_SUMMARY_SQL = """
SELECT asin, COUNT(*) AS review_count, AVG(overall) AS avg_rating,
       COUNT(*) FILTER (WHERE overall = 1) AS stars_1, COUNT(*) FILTER (WHERE overall = 2) AS stars_2,
       COUNT(*) FILTER (WHERE overall = 3) AS stars_3, COUNT(*) FILTER (WHERE overall = 4) AS stars_4,
       COUNT(*) FILTER (WHERE overall = 5) AS stars_5, COUNT(*) FILTER (WHERE overall IS NULL) AS unrated
FROM review_fact GROUP BY asin
"""

REVIEWER_PROFILE_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL}
SELECT r.reviewerID, COUNT(*) AS review_count, COUNT(DISTINCT r.asin) AS distinct_products,
       COUNT(DISTINCT p.category_id) AS distinct_categories, AVG(r.overall) AS avg_rating,
       MIN(r.unixReviewTime) AS first_review, MAX(r.unixReviewTime) AS last_review
FROM review_fact r LEFT JOIN products p ON r.asin = p.asin
GROUP BY r.reviewerID
"""

CATEGORY_OVERVIEW_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL},
pc AS (SELECT c.category, p.asin FROM category_dim c JOIN products p ON p.category_id = c.category_id),
rc AS (SELECT pc.category, r.asin, r.reviewerID, r.overall FROM pc JOIN review_fact r ON r.asin = pc.asin),
names AS (SELECT DISTINCT category FROM category_dim)
SELECT n.category,
  (SELECT COUNT(*) FROM pc WHERE pc.category IS NOT DISTINCT FROM n.category) AS product_count,
  (SELECT COUNT(DISTINCT asin) FROM rc WHERE rc.category IS NOT DISTINCT FROM n.category) AS reviewed_products,
  (SELECT COUNT(*) FROM rc WHERE rc.category IS NOT DISTINCT FROM n.category) AS review_count,
  (SELECT COUNT(DISTINCT reviewerID) FROM rc WHERE rc.category IS NOT DISTINCT FROM n.category) AS distinct_reviewers,
  (SELECT AVG(overall) FROM rc WHERE rc.category IS NOT DISTINCT FROM n.category) AS avg_rating
FROM names n
"""

MONTHLY_RATING_TREND_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL}
SELECT c.category, strftime(make_timestamp(r.unixReviewTime * 1000000), '%Y-%m') AS month,
       COUNT(*) AS review_count, AVG(r.overall) AS avg_rating
FROM review_fact r JOIN products p ON r.asin = p.asin JOIN category_dim c ON c.category_id = p.category_id
GROUP BY 1, 2
"""

BRAND_SCORECARD_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL},
bp AS (SELECT b.brand_name, p.asin, p.price FROM brand_dim b JOIN products p ON p.brand_id = b.brand_id),
pr AS (SELECT brand_name, COUNT(*) AS product_count, stddev_pop(price) AS price_stdev FROM bp GROUP BY brand_name),
rv AS (SELECT bp.brand_name, COUNT(*) AS review_count, AVG(r.overall) AS avg_rating,
              COUNT(*) FILTER (WHERE r.overall = 5) * 100.0 / COUNT(*) AS five_star_pct
       FROM bp JOIN review_fact r ON r.asin = bp.asin GROUP BY bp.brand_name)
SELECT pr.brand_name, pr.product_count, COALESCE(rv.review_count, 0) AS review_count, rv.avg_rating,
       rv.five_star_pct, pr.price_stdev
FROM pr LEFT JOIN rv ON pr.brand_name IS NOT DISTINCT FROM rv.brand_name
"""

LEGACY_MARKETPLACE_SUMMARY_SQL = """
SELECT marketplace, product_category, COUNT(*) AS review_count, AVG(star_rating) AS avg_star_rating,
       COUNT(*) FILTER (WHERE verified_purchase = 'Y') * 100.0 / COUNT(*) AS verified_pct,
       CASE WHEN SUM(total_votes) = 0 THEN NULL ELSE SUM(helpful_votes) * 1.0 / SUM(total_votes) END AS helpful_ratio
FROM (SELECT DISTINCT * FROM legacy_feed) GROUP BY marketplace, product_category
"""


REVIEW_CUBE_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL},
     brands AS (SELECT brand_id, min(brand_name) AS brand_name FROM brand_dim WHERE brand_id IS NOT NULL GROUP BY brand_id),
     rows AS (SELECT c.category, b.brand_name, year(make_timestamp(r.unixReviewTime * 1000000))::INTEGER AS year, r.reviewerID, r.overall
              FROM review_fact r LEFT JOIN products p ON p.asin = r.asin LEFT JOIN category_dim c ON c.category_id = p.category_id
              LEFT JOIN brands b ON b.brand_id = p.brand_id)
SELECT grouping(category) = 0 AS by_category, grouping(brand_name) = 0 AS by_brand, grouping(year) = 0 AS by_year, category, brand_name, year,
       count(*) AS review_count, count(DISTINCT reviewerID) AS reviewers, avg(overall) AS avg_rating
FROM rows GROUP BY CUBE (category, brand_name, year)
"""


# runners

def product_review_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_review_summary(tables.review_fact(spark, base_dir))


def reviewer_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return reviewer_profile(w.reviews, w.products)


def category_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return category_overview(w.reviews, w.products, w.categories)


def monthly_rating_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return monthly_rating_trend(w.reviews, w.products, w.categories)


def brand_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return brand_scorecard(w.reviews, w.products, w.brands)


def legacy_marketplace_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy_marketplace_summary(tables.legacy_feed(spark, base_dir))


def helpful_reviewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return helpful_reviewers(tables.review_fact(spark, base_dir))


def brand_rating_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return brand_rating_trend(w.reviews, w.products, w.brands)


def review_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return review_cube(w.reviews, w.products, w.categories, w.brands)
