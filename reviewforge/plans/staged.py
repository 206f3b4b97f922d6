"""The staged warehouse as the analytical jobs see it.

Products and customers are made unique by key (lowest hand-off line wins);
reviews are a bag and keep every row.  Dimension tables are used as given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewforge.operators.dedupe import first_customers, first_products
from reviewforge.sources import tables


@dataclass(frozen=True)
class Warehouse:
    reviews: DataFrame
    products: DataFrame
    categories: DataFrame
    brands: DataFrame
    customers: DataFrame


def staged_warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """Read the staged tables under ``base_dir`` as a :class:`Warehouse`."""
    return Warehouse(
        reviews=tables.review_fact(spark, base_dir),
        products=first_products(tables.product_dim(spark, base_dir)),
        categories=tables.category_dim(spark, base_dir),
        brands=tables.brand_dim(spark, base_dir),
        customers=first_customers(tables.customer_dim(spark, base_dir)),
    )


# DuckDB views used by the reference SQL: first row per asin / reviewerID.
PRODUCTS_FIRST_SQL = """
(SELECT asin, category_id, title, description, price, brand_id FROM (
   SELECT *, row_number() OVER (PARTITION BY asin ORDER BY line_no) AS rn FROM product_dim)
 WHERE rn = 1)
"""

CUSTOMERS_FIRST_SQL = """
(SELECT reviewerID, reviewerName FROM (
   SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY line_no) AS rn FROM customer_dim)
 WHERE rn = 1)
"""
