"""Normalise the older tab-separated review export into legacy tables.

The export has marketplace and category as text columns; the job builds
marketplace and category dimensions with dense integer ids, a customer list,
a product table carrying those ids plus brand and price text from the
metadata dump, and a review table without repeated rows.  Ids come from
:func:`reviewforge.operators.ids.dense_ids`, so they are dense, consistent
across the written tables and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.operators.ids import dense_ids
from reviewforge.session import work_dir
from reviewforge.sources import tables

LEGACY_REVIEW_COLUMNS = ["product_id", "customer_id", "review_date", "review_body", "star_rating",
                         "helpful_votes", "total_votes", "verified_purchase", "marketplace"]
LEGACY_PRODUCT_KEYS = ["product_id", "product_parent", "product_title", "product_category", "marketplace"]


def legacy_marketplaces(legacy: DataFrame) -> DataFrame:
    """market_id, marketplace: one dense id per distinct marketplace text."""
    return dense_ids(legacy.select("marketplace"), ["marketplace"], "market_id").select(
        "market_id", "marketplace")


def legacy_categories(legacy: DataFrame) -> DataFrame:
    """category, category_id: one dense id per distinct product_category."""
    return dense_ids(legacy.select(F.col("product_category").alias("category")), ["category"],
                     "category_id").select("category", "category_id")


def legacy_customers(legacy: DataFrame) -> DataFrame:
    """One row per distinct customer_id."""
    return legacy.select("customer_id").distinct()


def legacy_reviews_distinct(legacy: DataFrame) -> DataFrame:
    """The review columns of every row, repeated rows (within or across files) once."""
    return legacy.select(*LEGACY_REVIEW_COLUMNS).distinct()


def legacy_products(legacy: DataFrame, meta: DataFrame, categories: DataFrame | None = None,
                    marketplaces: DataFrame | None = None) -> DataFrame:
    """Distinct legacy products with category and marketplace ids, paired with
    every metadata line of their asin (brand and price text unchanged);
    products without metadata are dropped."""
    categories = categories if categories is not None else legacy_categories(legacy)
    marketplaces = marketplaces if marketplaces is not None else legacy_marketplaces(legacy)
    products = legacy.select(*LEGACY_PRODUCT_KEYS).distinct()
    cats = categories.select(F.col("category").alias("_cat"), "category_id")
    mkts = marketplaces.select(F.col("marketplace").alias("_mkt"), "market_id")
    with_ids = (products.join(cats, products["product_category"].eqNullSafe(cats["_cat"]))
                .join(mkts, F.col("marketplace").eqNullSafe(F.col("_mkt"))))
    meta_rows = meta.select(F.col("asin").alias("product_id"), "brand", "price").where(
        F.col("product_id").isNotNull())
    return (with_ids.join(meta_rows, "product_id")
            .select("product_id", "product_parent", "product_title", "category_id", "market_id",
                    "brand", "price"))


def attach_metadata_left(legacy: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct legacy product ids with the brand and price text of each
    matching metadata line; ids without metadata appear once with NULLs."""
    ids = legacy.select("product_id").distinct()
    meta_rows = meta.select(F.col("asin").alias("product_id"), "brand", "price").where(
        F.col("product_id").isNotNull())
    return ids.join(meta_rows, "product_id", "left")


def attach_metadata_last_wins(legacy: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct legacy product ids with the brand and price of the last
    metadata line of their asin; empty text when no line matches."""
    ids = legacy.select("product_id").distinct()
    keyed = meta.where(F.col("asin").isNotNull())
    # line_no identifies a metadata line, so the last line per asin is a
    # narrow max followed by a semi-join, and only brand and price are read.
    last_lines = keyed.groupBy("asin").agg(F.max("line_no").alias("line_no")).select("line_no")
    last = (keyed.join(last_lines, "line_no", "left_semi")
            .select(F.col("asin").alias("product_id"), "brand", "price", F.lit(True).alias("_hit")))
    joined = ids.join(last, "product_id", "left")
    hit = F.col("_hit").isNotNull()
    return joined.select("product_id",
                         F.when(hit, F.col("brand")).otherwise(F.lit("")).alias("brand"),
                         F.when(hit, F.col("price")).otherwise(F.lit("")).alias("price"))


LEGACY_TABLE_ORDER = ["marketplaces", "categories", "customers", "products", "reviews"]


def normalize_tsv_feed(legacy: DataFrame, meta: DataFrame, output_dir: str) -> DataFrame:
    """Write the five legacy tables under ``output_dir`` (replacing earlier
    outputs) and report their row counts.  Products carry the ids of the
    written dimension tables, read back, so ids agree across tables."""
    spark = legacy.sparkSession
    out = output_dir.rstrip("/")
    legacy_marketplaces(legacy).write.mode("overwrite").parquet(f"{out}/marketplaces")
    legacy_categories(legacy).write.mode("overwrite").parquet(f"{out}/categories")
    legacy_customers(legacy).write.mode("overwrite").parquet(f"{out}/customers")
    mkts = spark.read.parquet(f"{out}/marketplaces")
    cats = spark.read.parquet(f"{out}/categories")
    legacy_products(legacy, meta, cats, mkts).write.mode("overwrite").parquet(f"{out}/products")
    legacy_reviews_distinct(legacy).write.mode("overwrite").parquet(f"{out}/reviews")
    parts = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in LEGACY_TABLE_ORDER]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# reference SQL (DuckDB)

LEGACY_REVIEWS_DISTINCT_SQL = """
SELECT DISTINCT product_id, customer_id, review_date, review_body, star_rating, helpful_votes,
       total_votes, verified_purchase, marketplace
FROM legacy_feed
"""

ATTACH_METADATA_LEFT_SQL = """
SELECT i.product_id, m.brand, m.price
FROM (SELECT DISTINCT product_id FROM legacy_feed) i LEFT JOIN product_meta m ON m.asin = i.product_id
"""

ATTACH_METADATA_LAST_WINS_SQL = """
WITH last AS (
  SELECT asin, brand, price FROM (
    SELECT *, row_number() OVER (PARTITION BY asin ORDER BY line_no DESC) AS rn
    FROM product_meta WHERE asin IS NOT NULL) WHERE rn = 1)
SELECT i.product_id,
       CASE WHEN l.asin IS NULL THEN '' ELSE l.brand END AS brand,
       CASE WHEN l.asin IS NULL THEN '' ELSE l.price END AS price
FROM (SELECT DISTINCT product_id FROM legacy_feed) i LEFT JOIN last l ON l.asin = i.product_id
"""

# Legacy products with category and marketplace shown by text, since which
# text gets which id is open.
LEGACY_PRODUCTS_BY_NAME_SQL = """
SELECT p.product_id, p.product_parent, p.product_title, p.product_category, p.marketplace, m.brand, m.price
FROM (SELECT DISTINCT product_id, product_parent, product_title, product_category, marketplace FROM legacy_feed) p
JOIN product_meta m ON m.asin = p.product_id
"""


# runners

def legacy_marketplaces_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy_marketplaces(tables.legacy_feed(spark, base_dir))


def legacy_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy_categories(tables.legacy_feed(spark, base_dir))


def legacy_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy_products(tables.legacy_feed(spark, base_dir), tables.product_meta(spark, base_dir))


def legacy_reviews_distinct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy_reviews_distinct(tables.legacy_feed(spark, base_dir))


def attach_metadata_left_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_metadata_left(tables.legacy_feed(spark, base_dir), tables.product_meta(spark, base_dir))


def attach_metadata_last_wins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_metadata_last_wins(tables.legacy_feed(spark, base_dir), tables.product_meta(spark, base_dir))


def normalize_tsv_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy tables built from the staged export table instead of TSV files."""
    return normalize_tsv_feed(tables.legacy_feed(spark, base_dir), tables.product_meta(spark, base_dir),
                              work_dir(spark, "legacy"))
