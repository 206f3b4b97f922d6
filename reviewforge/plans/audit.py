"""Warehouse integrity checks.

Each check returns the offending rows, so an empty result is a pass.  The
orphan checks come in two flavours: ``NOT IN`` semantics (SQL three-valued
logic, which lets a NULL key slip through and goes silent when the parent
holds a NULL) and strict semantics (a key matching no non-NULL parent key is
an orphan, NULL included).  Both are equi-joins against the distinct parent
keys, never nested-loop joins.  :func:`audit_warehouse` runs the checks and
records every offending row, as JSON, in one violations table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.operators.membership import (not_in_condition, rows_not_in, rows_without_match,
                                              with_match_flag)
from reviewforge.plans.staged import CUSTOMERS_FIRST_SQL, PRODUCTS_FIRST_SQL, staged_warehouse
from reviewforge.session import work_dir

PRODUCT_COLUMNS = ["asin", "category_id", "title", "description", "price", "brand_id"]
AUDIT_CHECKS = ["audit_brand_nulls", "audit_category_nulls", "audit_product_nulls", "audit_product_orphans", "audit_customer_nulls"]
REVIEW_COLUMNS = ["asin", "reviewerID", "unixReviewTime", "reviewText", "summary", "overall", "vote"]


def audit_brand_nulls(brands: DataFrame) -> DataFrame:
    """Brands without a name or an id (an empty name is not NULL)."""
    return brands.where(F.col("brand_name").isNull() | F.col("brand_id").isNull()).select(
        "brand_name", "brand_id")


def audit_category_nulls(categories: DataFrame) -> DataFrame:
    """Categories without a name or an id."""
    return categories.where(F.col("category").isNull() | F.col("category_id").isNull()).select(
        "category_id", "category")


def audit_product_nulls(products: DataFrame) -> DataFrame:
    """Products without an asin or a category."""
    return products.where(F.col("asin").isNull() | F.col("category_id").isNull()).select(*PRODUCT_COLUMNS)


def audit_customer_nulls(customers: DataFrame) -> DataFrame:
    """Customers without an id."""
    return customers.where(F.col("reviewerID").isNull()).select("reviewerID", "reviewerName")


def audit_product_orphans(products: DataFrame, categories: DataFrame, brands: DataFrame,
                          include_null_keys: bool = False) -> DataFrame:
    """Products whose category_id is NOT IN the categories or whose brand_id is
    NOT IN the brands, under SQL NULL rules; each product reported once.
    ``include_null_keys`` applies plain anti-join rules instead (see
    :func:`audit_product_orphans_strict`)."""
    if include_null_keys:
        return audit_product_orphans_strict(products, categories, brands)
    flagged = with_match_flag(products, "category_id", categories, "category_id", "_cat_ok")
    flagged = with_match_flag(flagged, "brand_id", brands, "brand_id", "_brand_ok")
    cat_orphan = not_in_condition(F.col("category_id"), F.col("_cat_ok"), categories, "category_id")
    brand_orphan = not_in_condition(F.col("brand_id"), F.col("_brand_ok"), brands, "brand_id")
    return flagged.where(cat_orphan | brand_orphan).select(*PRODUCT_COLUMNS)


def audit_product_orphans_strict(products: DataFrame, categories: DataFrame, brands: DataFrame) -> DataFrame:
    """Products whose category_id or brand_id equals no non-NULL dimension id;
    a NULL id is an orphan.  Each product reported once."""
    flagged = with_match_flag(products, "category_id", categories, "category_id", "_cat_ok")
    flagged = with_match_flag(flagged, "brand_id", brands, "brand_id", "_brand_ok")
    return flagged.where(~F.col("_cat_ok") | ~F.col("_brand_ok")).select(*PRODUCT_COLUMNS)


def audit_review_orphans(reviews: DataFrame, customers: DataFrame, include_null_keys: bool = False) -> DataFrame:
    """Review rows whose reviewerID is NOT IN the customers, under SQL NULL
    rules; ``include_null_keys`` applies plain anti-join rules instead."""
    if include_null_keys:
        return audit_review_orphans_strict(reviews, customers)
    return rows_not_in(reviews, "reviewerID", customers, "reviewerID").select(*REVIEW_COLUMNS)


def audit_review_orphans_strict(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Review rows whose reviewerID equals no customer id; NULL ids included."""
    return rows_without_match(reviews, "reviewerID", customers, "reviewerID").select(*REVIEW_COLUMNS)


def violations(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per offending row of each check: the check name and the row as
    a JSON object with NULLs written as JSON null."""
    parts = []
    for name, rows in checks.items():
        record = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
        parts.append(rows.select(F.lit(name).alias("check_name"), record.alias("record")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def audit_warehouse(products: DataFrame, categories: DataFrame, brands: DataFrame,
                    customers: DataFrame, output_path: str) -> DataFrame:
    """Run the null and orphan checks, write the violations table to
    ``output_path`` (replacing it) and return it as read back."""
    checks = {
        "audit_brand_nulls": audit_brand_nulls(brands),
        "audit_category_nulls": audit_category_nulls(categories),
        "audit_product_nulls": audit_product_nulls(products),
        "audit_product_orphans": audit_product_orphans(products, categories, brands),
        "audit_customer_nulls": audit_customer_nulls(customers),
    }
    violations(checks).write.mode("overwrite").parquet(output_path)
    spark = products.sparkSession
    return spark.read.parquet(output_path)


def audit_summary(violations_table: DataFrame) -> DataFrame:
    """Per check of :func:`audit_warehouse`: its violations, and how many products, categories and brands they involve.

    The ids are read back from the JSON records; a check whose records lack an id counts 0 of it.
    """
    ids = F.from_json("record", "asin string, category_id bigint, brand_id bigint")
    found = (violations_table.select("check_name", ids.alias("ids")).groupBy("check_name")
             .agg(F.count("*").alias("violations"), F.count_distinct("ids.asin").alias("distinct_asins"),
                  F.count_distinct("ids.category_id").alias("distinct_category_ids"), F.count_distinct("ids.brand_id").alias("distinct_brand_ids")))
    checks = violations_table.sparkSession.createDataFrame([(name,) for name in AUDIT_CHECKS], "check_name string")
    return checks.join(found, "check_name", "left").fillna(0)


# --------------------------------------------------------------------------
# reference SQL (DuckDB, over the staged tables)

AUDIT_BRAND_NULLS_SQL = "SELECT brand_name, brand_id FROM brand_dim WHERE brand_name IS NULL OR brand_id IS NULL"

AUDIT_CATEGORY_NULLS_SQL = ("SELECT category_id, category FROM category_dim "
                            "WHERE category IS NULL OR category_id IS NULL")

AUDIT_PRODUCT_NULLS_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL}
SELECT * FROM products WHERE asin IS NULL OR category_id IS NULL
"""

AUDIT_PRODUCT_ORPHANS_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL}
SELECT * FROM products
WHERE category_id NOT IN (SELECT category_id FROM category_dim)
   OR brand_id NOT IN (SELECT brand_id FROM brand_dim)
"""

AUDIT_PRODUCT_ORPHANS_STRICT_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL}
SELECT * FROM products p
WHERE NOT EXISTS (SELECT 1 FROM category_dim c WHERE c.category_id = p.category_id)
   OR NOT EXISTS (SELECT 1 FROM brand_dim b WHERE b.brand_id = p.brand_id)
"""

AUDIT_CUSTOMER_NULLS_SQL = f"""
WITH customers AS {CUSTOMERS_FIRST_SQL}
SELECT * FROM customers WHERE reviewerID IS NULL
"""

AUDIT_REVIEW_ORPHANS_SQL = f"""
WITH customers AS {CUSTOMERS_FIRST_SQL}
SELECT * FROM review_fact WHERE reviewerID NOT IN (SELECT reviewerID FROM customers)
"""

AUDIT_REVIEW_ORPHANS_STRICT_SQL = f"""
WITH customers AS {CUSTOMERS_FIRST_SQL}
SELECT * FROM review_fact r
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.reviewerID = r.reviewerID)
"""

AUDIT_SUMMARY_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL},
     customers AS {CUSTOMERS_FIRST_SQL},
     rejected AS (
       SELECT 'audit_brand_nulls' AS check_name, NULL AS asin, NULL AS category_id, brand_id FROM brand_dim WHERE brand_name IS NULL OR brand_id IS NULL
       UNION ALL SELECT 'audit_category_nulls', NULL, category_id, NULL FROM category_dim WHERE category IS NULL OR category_id IS NULL
       UNION ALL SELECT 'audit_product_nulls', asin, category_id, brand_id FROM products WHERE asin IS NULL OR category_id IS NULL
       UNION ALL SELECT 'audit_product_orphans', asin, category_id, brand_id FROM products
                 WHERE category_id NOT IN (SELECT category_id FROM category_dim) OR brand_id NOT IN (SELECT brand_id FROM brand_dim)
       UNION ALL SELECT 'audit_customer_nulls', NULL, NULL, NULL FROM customers WHERE reviewerID IS NULL)
SELECT check_name, count(r.check_name) AS violations, count(DISTINCT asin) AS distinct_asins,
       count(DISTINCT category_id) AS distinct_category_ids, count(DISTINCT brand_id) AS distinct_brand_ids
FROM (SELECT unnest(['audit_brand_nulls', 'audit_category_nulls', 'audit_product_nulls', 'audit_product_orphans', 'audit_customer_nulls']) AS check_name)
LEFT JOIN rejected r USING (check_name) GROUP BY check_name
"""


# --------------------------------------------------------------------------
# runners

def audit_brand_nulls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_brand_nulls(staged_warehouse(spark, base_dir).brands)


def audit_category_nulls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_category_nulls(staged_warehouse(spark, base_dir).categories)


def audit_product_nulls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_product_nulls(staged_warehouse(spark, base_dir).products)


def audit_product_orphans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return audit_product_orphans(w.products, w.categories, w.brands)


def audit_product_orphans_strict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return audit_product_orphans_strict(w.products, w.categories, w.brands)


def audit_customer_nulls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_customer_nulls(staged_warehouse(spark, base_dir).customers)


def audit_review_orphans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return audit_review_orphans(w.reviews, w.customers)


def audit_review_orphans_strict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return audit_review_orphans_strict(w.reviews, w.customers)


def audit_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return audit_warehouse(w.products, w.categories, w.brands, w.customers,
                           work_dir(spark, "violations"))


def audit_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_summary(audit_warehouse_job(spark, base_dir))
