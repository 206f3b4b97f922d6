"""Reports and selections over the raw feeds and the staged tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.functions.text import epoch_seconds_ntz
from reviewforge.sources import tables

REVIEW_FIELDS = ["asin", "reviewerID", "unixReviewTime", "reviewText", "summary", "overall", "vote"]
LATE_AFTER_SECONDS = 30 * 24 * 3600


def select_review_files(feed: DataFrame, contains: str = "_5", skip: Iterable[str] = ()) -> DataFrame:
    """Feed lines of files whose name contains ``contains`` (case-sensitive)
    and is not one of ``skip``.  On a directory scan the same predicate on the
    file-name column prunes whole files."""
    skip = list(skip)
    cond = F.col("file_name").contains(contains)
    if skip:
        cond = cond & ~F.col("file_name").isin(skip)
    return feed.where(cond)


def late_review_report(feed: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Feed lines that arrived more than ``late_after`` seconds after their
    review time, with the lag in whole seconds."""
    lag = epoch_seconds_ntz("arrived_at") - F.col("unixReviewTime")
    return (feed.where(F.col("unixReviewTime").isNotNull())
            .select("file_name", "line_no", "asin", "reviewerID", "unixReviewTime", "arrived_at",
                    lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > late_after))


def duplicate_review_report(feed: DataFrame) -> DataFrame:
    """Reviews that occur on more than one feed line: copies, distinct files
    and the first line number in the byte-order-first file.

    Two grouping steps (per review and file, then per review) replace a
    distinct count, and both aggregate partially before shuffling, so a review
    repeated many times collapses map-side.
    """
    per_file = (feed.groupBy(*REVIEW_FIELDS, "file_name")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first_line")))
    per_review = (per_file.groupBy(*REVIEW_FIELDS)
                  .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"),
                       F.min(F.struct("file_name", "_first_line")).alias("_first")))
    return (per_review.where(F.col("copies") > 1)
            .select("asin", "reviewerID", "unixReviewTime", F.col("copies").cast("bigint").alias("copies"),
                    F.col("files").cast("bigint").alias("files"),
                    F.col("_first._first_line").alias("first_line_no")))


def merge_review_sources(feed: DataFrame, legacy: DataFrame) -> DataFrame:
    """Stack the JSON review feed and the legacy export by column name.

    Legacy rows map product_id, customer_id, review_body, review_headline and
    star_rating onto the review columns; the review date becomes the epoch
    seconds of its UTC midnight (NULL when not a valid YYYY-MM-DD date).
    """
    json_rows = feed.select(*REVIEW_FIELDS, F.lit(None).cast("string").alias("marketplace"),
                            F.lit("json").alias("source"))
    date = F.when(F.col("review_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(F.col("review_date"), F.lit("yyyy-MM-dd")))
    day = F.to_date(date)
    epoch = F.unix_date(day).cast("bigint") * F.lit(86400)
    tsv_rows = legacy.select(
        F.col("product_id").alias("asin"),
        F.col("customer_id").alias("reviewerID"),
        epoch.alias("unixReviewTime"),
        F.col("review_body").alias("reviewText"),
        F.col("review_headline").alias("summary"),
        F.col("star_rating").cast("double").alias("overall"),
        F.col("helpful_votes").cast("string").alias("vote"),
        F.col("marketplace"),
        F.lit("tsv").alias("source"),
    )
    return json_rows.unionByName(tsv_rows)


def catalog_summary(named_tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table: its name, column names in order and row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"),
                     F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
                     "row_count")
             for name, df in named_tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CATALOG_TABLES = ["review_feed", "product_meta", "legacy_feed", "category_dim", "brand_dim",
                  "product_dim", "customer_dim", "review_fact"]


def _distinct_by_digest(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the distinct rows, nulls equal.  A digest stands for the texts, so these are not shuffled."""
    return rows.select(*columns, F.sha2(F.to_json(F.struct(*rows.columns)), 256).alias("_digest")).distinct().drop("_digest")


def compare_review_sources(legacy: DataFrame, feed: DataFrame) -> DataFrame:
    """Per marketplace of the legacy export: how it and the JSON feed rate the products that both rate.

    Repeated reviews count once.  Each shared product counts once in the means; without shared products these are null.
    """
    old = (_distinct_by_digest(legacy, ["marketplace", "product_id", "star_rating"])
           .groupBy("marketplace", "product_id").agg(F.avg("star_rating").alias("legacy_rating")))
    new = (_distinct_by_digest(feed.where("asin is not null").select(*REVIEW_FIELDS), ["asin", "overall"])
           .groupBy(F.col("asin").alias("product_id")).agg(F.avg("overall").alias("feed_rating")).where("feed_rating is not null"))
    shared = F.col("legacy_rating").isNotNull() & F.col("feed_rating").isNotNull()
    return (old.join(new, "product_id", "left").groupBy("marketplace")
            .agg(F.count("product_id").alias("legacy_products"), F.count_if(shared).alias("shared_products"),
                 F.avg(F.when(shared, F.col("legacy_rating"))).alias("legacy_rating"), F.avg(F.when(shared, F.col("feed_rating"))).alias("feed_rating")))


# reference SQL (DuckDB)

SELECT_REVIEW_FILES_SQL = "SELECT * FROM review_feed WHERE contains(file_name, '_5')"

LATE_REVIEW_REPORT_SQL = """
SELECT file_name, line_no, asin, reviewerID, unixReviewTime, arrived_at,
       CAST(floor(epoch(arrived_at)) AS BIGINT) - unixReviewTime AS lag_seconds
FROM review_feed
WHERE unixReviewTime IS NOT NULL
  AND CAST(floor(epoch(arrived_at)) AS BIGINT) - unixReviewTime > 2592000
"""

DUPLICATE_REVIEW_REPORT_SQL = """
WITH g AS (
  SELECT asin, reviewerID, unixReviewTime, reviewText, summary, overall, vote,
         COUNT(*) AS copies, COUNT(DISTINCT file_name) AS files, min(file_name) AS first_file
  FROM review_feed
  GROUP BY ALL HAVING COUNT(*) > 1)
SELECT g.asin, g.reviewerID, g.unixReviewTime, g.copies, g.files, min(f.line_no) AS first_line_no
FROM g JOIN review_feed f
  ON f.file_name = g.first_file
 AND f.asin IS NOT DISTINCT FROM g.asin AND f.reviewerID IS NOT DISTINCT FROM g.reviewerID
 AND f.unixReviewTime IS NOT DISTINCT FROM g.unixReviewTime AND f.reviewText IS NOT DISTINCT FROM g.reviewText
 AND f.summary IS NOT DISTINCT FROM g.summary AND f.overall IS NOT DISTINCT FROM g.overall
 AND f.vote IS NOT DISTINCT FROM g.vote
GROUP BY g.asin, g.reviewerID, g.unixReviewTime, g.reviewText, g.summary, g.overall, g.vote, g.copies, g.files
"""

MERGE_REVIEW_SOURCES_SQL = """
SELECT asin, reviewerID, unixReviewTime, reviewText, summary, overall, vote,
       CAST(NULL AS VARCHAR) AS marketplace, 'json' AS source
FROM review_feed
UNION ALL
SELECT product_id, customer_id,
       CAST(epoch(try_strptime(review_date, '%Y-%m-%d')) AS BIGINT),
       review_body, review_headline, CAST(star_rating AS DOUBLE), CAST(helpful_votes AS VARCHAR),
       marketplace, 'tsv'
FROM legacy_feed
"""


COMPARE_REVIEW_SOURCES_SQL = """
WITH legacy AS (SELECT marketplace, product_id, avg(star_rating) AS rating FROM (SELECT DISTINCT * FROM legacy_feed) GROUP BY ALL),
     feed AS (SELECT asin, avg(overall) AS rating
              FROM (SELECT DISTINCT asin, reviewerID, unixReviewTime, reviewText, summary, overall, vote FROM review_feed) GROUP BY asin)
SELECT marketplace, count(DISTINCT product_id) AS legacy_products, count(*) FILTER (l.rating IS NOT NULL AND f.rating IS NOT NULL) AS shared_products,
       avg(l.rating) FILTER (f.rating IS NOT NULL) AS legacy_rating, avg(f.rating) FILTER (l.rating IS NOT NULL) AS feed_rating
FROM legacy l LEFT JOIN feed f ON f.asin = l.product_id GROUP BY marketplace
"""

# runners

def select_review_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_review_files(tables.review_feed(spark, base_dir))


def late_review_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_review_report(tables.review_feed(spark, base_dir))


def duplicate_review_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_review_report(tables.review_feed(spark, base_dir))


def merge_review_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_review_sources(tables.review_feed(spark, base_dir), tables.legacy_feed(spark, base_dir))


def catalog_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_summary([(name, tables.read_table(spark, base_dir, name)) for name in CATALOG_TABLES])


def compare_review_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare_review_sources(tables.legacy_feed(spark, base_dir), tables.review_feed(spark, base_dir))
