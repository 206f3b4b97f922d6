"""Data-quality reports beyond the integrity audit.

* Copied review texts: the same review text written by more than one
  reviewer, a sign of templated or copied reviews.
* Metadata price conflicts: products whose metadata lines disagree on the
  parsed price, so the chosen line decides the warehouse price.
* Review bursts: days on which a product drew far more reviews than its own
  trailing daily average, a common sign of campaigns or fake reviews.

Both aggregate in two steps (per text or asin and the inner key, then per
text or asin), so common values collapse map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewforge.functions.text import parse_price
from reviewforge.sources import tables


def copied_review_texts(reviews: DataFrame, min_reviewers: int = 2) -> DataFrame:
    """Review texts (non-empty, compared exactly) written by at least
    ``min_reviewers`` distinct reviewers: review rows, products and reviewers."""
    rows = reviews.where(F.col("reviewText").isNotNull() & (F.length("reviewText") > 0))
    per_pair = (rows.groupBy("reviewText", "reviewerID", "asin").agg(F.count(F.lit(1)).alias("n")))
    per_text = (per_pair.select("reviewText", "asin").distinct()
                .groupBy("reviewText").agg(F.count("asin").alias("products")))
    reviewers = (per_pair.select("reviewText", "reviewerID").distinct()
                 .groupBy("reviewText").agg(F.count("reviewerID").alias("reviewers")))
    volume = per_pair.groupBy("reviewText").agg(F.sum("n").alias("review_rows"))
    out = volume.join(reviewers, "reviewText").join(per_text, "reviewText")
    return (out.where(F.col("reviewers") >= min_reviewers)
            .select("reviewText", "review_rows", "products", "reviewers"))


def metadata_price_conflicts(meta: DataFrame, thousands: bool = False) -> DataFrame:
    """Asins whose metadata lines carry more than one distinct parsed price:
    line count, distinct prices and the lowest and highest price."""
    priced = meta.where(F.col("asin").isNotNull()).select("asin", parse_price("price", thousands).alias("price"))
    per = (priced.groupBy("asin")
           .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("price").alias("distinct_prices"),
                F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    return per.where(F.col("distinct_prices") > 1)


def review_bursts(reviews: DataFrame, window_days: int = 28, factor: float = 3.0,
                  min_reviews: int = 3) -> DataFrame:
    """Product-days (UTC) with at least ``min_reviews`` review rows and more
    than ``factor`` times the product's mean daily review rows over the
    preceding ``window_days`` days (days without reviews count as zero).

    Reviews are counted per product and day first, so the window per product
    holds one row per active day however many reviews a hot product has.
    """
    day = F.floor(F.col("unixReviewTime") / F.lit(86400)).cast("bigint")
    daily = (reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
             .groupBy("asin", day.alias("day_number")).agg(F.count(F.lit(1)).alias("reviews")))
    before = Window.partitionBy("asin").orderBy("day_number").rangeBetween(-window_days, -1)
    trailing = F.coalesce(F.sum("reviews").over(before), F.lit(0)) / F.lit(float(window_days))
    scored = daily.withColumn("trailing_mean", trailing)
    return (scored.where((F.col("reviews") >= min_reviews) & (F.col("reviews") > F.lit(factor) * F.col("trailing_mean")))
            .select("asin", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_number").cast("int"))
                    .alias("review_day"), "reviews", "trailing_mean"))


REVIEW_BURSTS_SQL = """
WITH d AS (
  SELECT asin, CAST(floor(unixReviewTime / 86400) AS BIGINT) AS dn, COUNT(*) AS reviews
  FROM review_fact WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, COALESCE(SUM(reviews) OVER (PARTITION BY asin ORDER BY dn
                                        RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) / 28.0 AS trailing_mean
  FROM d)
SELECT asin, CAST(DATE '1970-01-01' + CAST(dn AS INTEGER) AS DATE) AS review_day, reviews, trailing_mean
FROM w WHERE reviews >= 3 AND reviews > 3 * trailing_mean
"""


COPIED_REVIEW_TEXTS_SQL = """
SELECT reviewText, COUNT(*) AS review_rows, COUNT(DISTINCT asin) AS products,
       COUNT(DISTINCT reviewerID) AS reviewers
FROM review_fact WHERE reviewText IS NOT NULL AND length(reviewText) > 0
GROUP BY reviewText HAVING COUNT(DISTINCT reviewerID) >= 2
"""

METADATA_PRICE_CONFLICTS_SQL = r"""
WITH t AS (
  SELECT asin,
         trim(split_part(replace(price, '$', ''), '-', 1), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS txt
  FROM product_meta WHERE asin IS NOT NULL),
p AS (
  SELECT asin, CASE WHEN regexp_matches(txt, '^([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN CAST(txt AS DOUBLE) END AS price
  FROM t)
SELECT asin, COUNT(*) AS lines, COUNT(DISTINCT price) AS distinct_prices, MIN(price) AS min_price,
       MAX(price) AS max_price
FROM p GROUP BY asin HAVING COUNT(DISTINCT price) > 1
"""


def copied_review_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return copied_review_texts(tables.review_fact(spark, base_dir))


def metadata_price_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metadata_price_conflicts(tables.product_meta(spark, base_dir))


def review_bursts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_bursts(tables.review_fact(spark, base_dir))
