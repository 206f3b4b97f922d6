"""Split the staged tables into a warehouse without broken references and a quarantine of rejected rows.

Rejects cascade: a product of a rejected category is rejected too, and so are its reviews.  Every
rejected row carries the first reason that applies and its whole record, so it can be mended
and loaded again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.operators.membership import with_match_flag
from reviewforge.plans.staged import CUSTOMERS_FIRST_SQL, PRODUCTS_FIRST_SQL, Warehouse, staged_warehouse
from reviewforge.session import checkpointed, work_dir

QUARANTINE_KEYS = {"category_id": "bigint", "brand_id": "bigint", "asin": "string", "reviewerID": "string"}


def _judged(rows: DataFrame, reasons: dict[str, Column]) -> DataFrame:
    """Add ``_reason``: the first of the reasons whose condition holds, null for rows to keep."""
    return rows.withColumn("_reason", F.coalesce(*(F.when(broken, F.lit(reason)) for reason, broken in reasons.items())))


def judge_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The five tables with ``_reason``, why a row is rejected.  Keys match exactly; a null key matches nothing."""
    missing = {name: F.col(name).isNull() for name in ("brand_name", "brand_id", "category", "category_id", "reviewerID", "asin")}
    brands = _judged(warehouse.brands, {"missing_value": missing["brand_name"] | missing["brand_id"]})
    categories = _judged(warehouse.categories, {"missing_value": missing["category"] | missing["category_id"]})
    customers = checkpointed(_judged(warehouse.customers, {"missing_value": missing["reviewerID"]}))

    products = with_match_flag(warehouse.products, "category_id", categories.where("_reason is null"), "category_id", "_has_category")
    products = with_match_flag(products, "brand_id", brands.where("_reason is null"), "brand_id", "_has_brand")
    products = checkpointed(_judged(products, {
        "missing_value": missing["asin"] | missing["category_id"], "unknown_category": ~F.col("_has_category"),
        "unknown_brand": ~missing["brand_id"] & ~F.col("_has_brand")}).drop("_has_category", "_has_brand"))

    reviews = with_match_flag(warehouse.reviews, "asin", products.where("_reason is null"), "asin", "_has_product")
    reviews = with_match_flag(reviews, "reviewerID", customers.where("_reason is null"), "reviewerID", "_has_customer")
    # Both the kept and the rejected reviews are read from here, so the joins run once.
    reviews = checkpointed(_judged(reviews, {"unknown_product": ~F.col("_has_product"), "unknown_customer": ~F.col("_has_customer")})
                           .drop("_has_product", "_has_customer"))
    return {"brands": brands, "categories": categories, "customers": customers, "products": products, "reviews": reviews}


def repair_warehouse(warehouse: Warehouse, out: str) -> DataFrame:
    """Write the kept rows to ``out``/brands, categories, customers, products and reviews, and the others to ``out``/quarantine.

    Returns the quarantine as written: table_name, reason, the row's ids where its table has them, and the row as JSON.
    """
    judged, rejected = judge_tables(warehouse), []
    for name, rows in judged.items():
        columns = [column for column in rows.columns if column != "_reason"]
        rows.where("_reason is null").select(columns).write.parquet(f"{out}/{name}")
        keys = [F.col(key) if key in columns else F.lit(None).cast(kind).alias(key) for key, kind in QUARANTINE_KEYS.items()]
        record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        rejected.append(rows.where("_reason is not null").select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), *keys, record.alias("record")))
    reduce(DataFrame.union, rejected).write.parquet(f"{out}/quarantine")
    return warehouse.reviews.sparkSession.read.parquet(f"{out}/quarantine")


def repair_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair_warehouse(staged_warehouse(spark, base_dir), work_dir(spark, "repaired")).drop("record")


# Reference SQL (DuckDB, over the staged tables).
REPAIR_WAREHOUSE_SQL = f"""
WITH brands AS (SELECT *, CASE WHEN brand_id IS NULL OR brand_name IS NULL THEN 'missing_value' END AS reason FROM brand_dim),
     categories AS (SELECT *, CASE WHEN category_id IS NULL OR category IS NULL THEN 'missing_value' END AS reason FROM category_dim),
     customers AS (SELECT *, CASE WHEN reviewerID IS NULL THEN 'missing_value' END AS reason FROM {CUSTOMERS_FIRST_SQL}),
     products AS (
       SELECT *, CASE WHEN asin IS NULL OR category_id IS NULL THEN 'missing_value'
                      WHEN NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id AND c.reason IS NULL) THEN 'unknown_category'
                      WHEN brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands b WHERE b.brand_id = p.brand_id AND b.reason IS NULL)
                      THEN 'unknown_brand' END AS reason FROM {PRODUCTS_FIRST_SQL} p),
     reviews AS (
       SELECT *, CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin AND p.reason IS NULL) THEN 'unknown_product'
                      WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.reviewerID = r.reviewerID AND c.reason IS NULL)
                      THEN 'unknown_customer' END AS reason FROM review_fact r)
SELECT 'brands' AS table_name, reason, NULL::BIGINT AS category_id, brand_id, NULL::VARCHAR AS asin, NULL::VARCHAR AS reviewerID FROM brands WHERE reason IS NOT NULL
UNION ALL SELECT 'categories', reason, category_id, NULL, NULL, NULL FROM categories WHERE reason IS NOT NULL
UNION ALL SELECT 'customers', reason, NULL, NULL, NULL, reviewerID FROM customers WHERE reason IS NOT NULL
UNION ALL SELECT 'products', reason, category_id, brand_id, asin, NULL FROM products WHERE reason IS NOT NULL
UNION ALL SELECT 'reviews', reason, NULL, NULL, asin, reviewerID FROM reviews WHERE reason IS NOT NULL
"""
