"""Row-level cleaning jobs: first-row dedupe, vote and price parsing, text
sanitising and metadata filtering.  All are narrow transformations (no
shuffle) except the dedupes, which are partial aggregations by key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.functions.text import parse_price, parse_votes, sanitize_columns
from reviewforge.operators.dedupe import first_customers, first_products
from reviewforge.sources import tables

REVIEW_TEXT_COLUMNS = ["asin", "reviewerID", "reviewText", "summary", "vote"]


def parse_vote_counts(reviews: DataFrame) -> DataFrame:
    """Every review row with ``vote`` parsed to a bigint count."""
    return reviews.withColumn("vote", parse_votes("vote"))


def sanitize_review_text(reviews: DataFrame, columns: Iterable[str] = REVIEW_TEXT_COLUMNS) -> DataFrame:
    """Every review row with its text columns made safe for a CSV hand-off."""
    return sanitize_columns(reviews, columns)


def parse_metadata_prices(meta: DataFrame, thousands: bool = False) -> DataFrame:
    """Every metadata line with its price text parsed to a double (or NULL)."""
    return meta.select("line_no", "asin", parse_price("price", thousands).alias("price"))


def filter_nonempty_metadata(meta: DataFrame) -> DataFrame:
    """Metadata lines that carry an asin, a brand and a price of at least one
    character (whitespace counts as content)."""
    ok = F.lit(True)
    for c in ("asin", "brand", "price"):
        ok = ok & F.col(c).isNotNull() & (F.length(c) > 0)
    return meta.where(ok)


# reference SQL (DuckDB)

DEDUPE_CUSTOMERS_FIRST_SQL = """
SELECT reviewerID, reviewerName FROM (
  SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY line_no) AS rn FROM customer_dim)
WHERE rn = 1
"""

DEDUPE_PRODUCTS_FIRST_SQL = """
SELECT asin, category_id, title, description, price, brand_id FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY line_no) AS rn FROM product_dim)
WHERE rn = 1
"""

FILTER_NONEMPTY_METADATA_SQL = """
SELECT * FROM product_meta
WHERE asin IS NOT NULL AND length(asin) > 0 AND brand IS NOT NULL AND length(brand) > 0
  AND price IS NOT NULL AND length(price) > 0
"""

SANITIZE_REVIEW_TEXT_SQL = """
SELECT
  CASE WHEN asin = '\\' THEN '|' ELSE replace(asin, '"', '''') END AS asin,
  CASE WHEN reviewerID = '\\' THEN '|' ELSE replace(reviewerID, '"', '''') END AS reviewerID,
  unixReviewTime,
  CASE WHEN reviewText = '\\' THEN '|' ELSE replace(reviewText, '"', '''') END AS reviewText,
  CASE WHEN summary = '\\' THEN '|' ELSE replace(summary, '"', '''') END AS summary,
  overall,
  CASE WHEN vote = '\\' THEN '|' ELSE replace(vote, '"', '''') END AS vote
FROM review_fact
"""

PARSE_VOTE_COUNTS_SQL = r"""
SELECT asin, reviewerID, unixReviewTime, reviewText, summary, overall,
  CASE WHEN regexp_matches(trim(replace(vote, ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN CAST(trunc(CAST(trim(replace(vote, ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) AS BIGINT)
  END AS vote
FROM review_fact
"""

PARSE_METADATA_PRICES_SQL = r"""
WITH t AS (
  SELECT line_no, asin,
         trim(split_part(replace(price, '$', ''), '-', 1), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS txt
  FROM product_meta)
SELECT line_no, asin,
  CASE WHEN regexp_matches(txt, '^([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(txt AS DOUBLE) END AS price
FROM t
"""


# runners

def dedupe_customers_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_customers(tables.customer_dim(spark, base_dir))


def dedupe_products_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_products(tables.product_dim(spark, base_dir))


def parse_vote_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_vote_counts(tables.review_fact(spark, base_dir))


def sanitize_review_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sanitize_review_text(tables.review_fact(spark, base_dir))


def parse_metadata_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_metadata_prices(tables.product_meta(spark, base_dir))


def filter_nonempty_metadata_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_nonempty_metadata(tables.product_meta(spark, base_dir))
