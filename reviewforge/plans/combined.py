"""One warehouse from the JSON feed and the legacy export, joined through the product metadata they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.functions.text import utc_date_of_epoch
from reviewforge.operators.dedupe import first_per_key
from reviewforge.plans import normalize
from reviewforge.plans.legacy import legacy_reviews_distinct
from reviewforge.session import checkpointed, work_dir
from reviewforge.sources import tables


def combined_products(feed: DataFrame, meta: DataFrame, legacy: DataFrame) -> DataFrame:
    """(asin, category, title, description, price, brand_name) of every product that either source reviewed and the metadata describes.

    The category is that of the JSON feed's file; products without a cleaned row there take
    the first category, in byte order, that the legacy export gives them.
    """
    described = first_per_key(normalize.usable_metadata(meta).where("asin is not null"), ["asin"], ["meta_line"])
    candidates = checkpointed(normalize.product_candidates(feed, meta))
    cleaned = (normalize.clean_products(candidates, normalize.clean_brands(candidates)).join(normalize.clean_categories(feed), "category_id")
               .select("asin", F.struct("category").alias("new")))
    exported = legacy.groupBy(F.col("product_id").alias("asin")).agg(F.struct(F.min("product_category").alias("category")).alias("old"))
    return (described.join(cleaned.join(exported, "asin", "full"), "asin")
            .select("asin", F.coalesce("new", "old")["category"].alias("category"), "title", "description", "price", "brand_name"))


def build_combined_warehouse(feed: DataFrame, meta: DataFrame, legacy: DataFrame, out: str) -> DataFrame:
    """Write ``out``/products and ``out``/reviews from both sources and return the reviews with their products' details.

    ``source`` is json or tsv.  Reviews are cleaned and freed of repeats as in each source's own warehouse, and never
    merged across sources.  Only the legacy export knows marketplaces.
    """
    spark = feed.sparkSession
    combined_products(feed, meta, legacy).write.parquet(f"{out}/products")
    products = spark.read.parquet(f"{out}/products")
    new = normalize.clean_reviews(feed, products).select(
        F.lit("json").alias("source"), F.lit(None).cast("string").alias("marketplace"), "asin", "reviewerID",
        utc_date_of_epoch("unixReviewTime").alias("review_day"), "overall", "vote", "reviewText")
    day = F.when(F.col("review_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("review_date").try_cast("date"))
    old = legacy_reviews_distinct(legacy).select(
        F.lit("tsv"), "marketplace", F.col("product_id").alias("asin"), "customer_id", day, "star_rating", "helpful_votes", "review_body")
    new.union(old.join(products, "asin", "left_semi").select(old.columns)).write.parquet(f"{out}/reviews")
    return spark.read.parquet(f"{out}/reviews").join(products, "asin").select(
        "source", "marketplace", "asin", "category", "brand_name", "price", "reviewerID", "review_day", "overall", "vote", "reviewText")


def build_combined_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_combined_warehouse(tables.review_feed(spark, base_dir), tables.product_meta(spark, base_dir),
                                    tables.legacy_feed(spark, base_dir), work_dir(spark, "combined"))


# Reference SQL (DuckDB, over the raw feeds).
BUILD_COMBINED_WAREHOUSE_SQL = f"""
WITH meta AS ({normalize.USABLE_METADATA_SQL}),
     described AS (SELECT * FROM meta WHERE asin IS NOT NULL QUALIFY row_number() OVER (PARTITION BY asin ORDER BY meta_line) = 1),
     files AS (SELECT file_name, row_number() OVER (ORDER BY file_name) - 1 AS category_id FROM (SELECT DISTINCT file_name FROM review_feed)),
     names AS (SELECT f.file_name, c.category FROM files f JOIN ({normalize.CLEAN_CATEGORIES_SQL}) c USING (category_id)),
     new AS (SELECT asin, arg_min(category, (file_name, line_no)) AS category FROM review_feed JOIN names USING (file_name) WHERE asin IS NOT NULL GROUP BY asin),
     old AS (SELECT product_id AS asin, min(product_category) AS category FROM legacy_feed GROUP BY product_id),
     products AS (SELECT d.*, CASE WHEN new.asin IS NOT NULL THEN new.category ELSE old.category END AS category
                  FROM described d LEFT JOIN new USING (asin) LEFT JOIN old USING (asin))
SELECT 'json' AS source, NULL AS marketplace, asin, category, brand_name, price, reviewerID,
       (DATE '1970-01-01' + floor(unixReviewTime / 86400)::INTEGER)::DATE AS review_day, overall, vote, reviewText
FROM ({normalize.CLEAN_REVIEWS_SQL}) JOIN products USING (asin)
UNION ALL
SELECT 'tsv', marketplace, asin, category, brand_name, price, customer_id,
       CASE WHEN regexp_full_match(review_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(review_date AS DATE) END, star_rating, helpful_votes, review_body
FROM (SELECT DISTINCT product_id, customer_id, review_date, review_body, star_rating, helpful_votes, total_votes, verified_purchase, marketplace FROM legacy_feed) l
JOIN products ON asin = product_id
"""
