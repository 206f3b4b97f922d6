"""Physical layouts that make lookups cheap, and exports.

* Reviews bucketed and sorted by reviewer: a lookup of one reviewer reads a
  single bucket, and joins or aggregations on reviewerID against another
  table bucketed the same way need no shuffle.
* Products range-partitioned and sorted by price: every file covers a narrow
  price range, so Parquet min/max statistics let a price-range filter skip
  files and row groups.
* Products in a grid of folders by brand and price, so that a search by either reads few.
* Reviews exported as bounded CSV shards that read back exactly.
* Reviews bulk-loaded into a relational database over JDBC in batches.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.plans.staged import PRODUCTS_FIRST_SQL, staged_warehouse
from reviewforge.session import work_dir
from reviewforge.sources import tables
from reviewforge.sources.sinks import read_csv_table, read_jdbc, write_csv_shards, write_jdbc


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = 64, prefix: str = "table",
                   table_name: str | None = None) -> str:
    """Write ``df`` at ``path`` as a table bucketed and sorted by ``key`` and
    register it in the session catalog; returns the table name.

    Two tables bucketed on the same key into the same number of buckets join
    on that key without a shuffle on either side.  One task writes each bucket as one
    file; choose ``buckets`` so that a bucket fits a task (about 256 MB).
    """
    name = table_name or f"{prefix}_by_{key.lower()}_{uuid.uuid4().hex[:10]}"
    (df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))
    return name


def write_bucketed_reviews(reviews: DataFrame, path: str, buckets: int = 64,
                           table_name: str | None = None) -> str:
    """Write reviews as a table bucketed and sorted by reviewerID at ``path``
    and register it in the session catalog; returns the table name."""
    return write_bucketed(reviews, path, "reviewerID", buckets, "reviews",
                          table_name or f"reviews_by_reviewer_{uuid.uuid4().hex[:10]}")


def reviews_of(spark: SparkSession, table_name: str, reviewer: str | None) -> DataFrame:
    """All reviews of one reviewer from a bucketed table (exact match).

    Bucket pruning needs the scan to stay bucketed, so automatic bucketed-scan
    removal is switched off in a session of its own.
    """
    lookup = spark.newSession()
    lookup.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    df = lookup.table(table_name)
    if reviewer is None:
        return df.where(F.lit(False))
    return df.where(F.col("reviewerID") == F.lit(reviewer))


def bucketed_review_lookup(reviews: DataFrame, path: str, reviewer: str | None = "AQG29MOXVB8Z9",
                           buckets: int = 64) -> DataFrame:
    name = write_bucketed_reviews(reviews, path, buckets)
    return reviews_of(reviews.sparkSession, name, reviewer)


def write_price_clustered(products: DataFrame, path: str, partitions: int = 64) -> None:
    """Write products range-partitioned by price and sorted within files.

    Ties in price, and products without one, spread over several files by asin.
    """
    (products.repartitionByRange(partitions, F.col("price").asc_nulls_first(), F.col("asin").asc_nulls_first())
     .sortWithinPartitions(F.col("price").asc_nulls_first())
     .write.mode("overwrite").parquet(path))


def products_priced_between(spark: SparkSession, path: str, lo: float = 10.0, hi: float = 20.0) -> DataFrame:
    """Products with lo <= price <= hi from a price-clustered folder; the
    range is pushed into the Parquet scan."""
    return spark.read.parquet(path).where((F.col("price") >= lo) & (F.col("price") <= hi))


def price_clustered_products(products: DataFrame, path: str, lo: float = 10.0, hi: float = 20.0,
                             partitions: int = 64) -> DataFrame:
    write_price_clustered(products, path, partitions)
    return products_priced_between(products.sparkSession, path, lo, hi)


def _range_of(value: Column, bounds: Sequence[float]) -> Column:
    """The number of ``bounds`` below a value; -1 for null."""
    found = F.lit(0) if not bounds else reduce(add, (F.when(value > F.lit(bound), 1).otherwise(0) for bound in bounds))
    return F.when(value.isNull(), -1).otherwise(found)


def write_brand_price_grid(products: DataFrame, path: str, ranges: int = 8, files: int = 64) -> None:
    """Write products under ``path``/products in folders, one for each range of brand ids and prices.

    Either column alone then rules out most folders.  Ranges hold about equally many products; their bounds go to
    ``path``/bounds.  A range with many products, as of one large brand, is written to several files.
    """
    shares = [k / ranges for k in range(1, ranges)]
    bounds = products.agg(*(F.array_sort(F.array_distinct(F.coalesce(F.percentile_approx(name, shares), F.array()))).alias(name) for name in ("brand_id", "price")))
    bounds.write.parquet(f"{path}/bounds")
    found = products.sparkSession.read.parquet(f"{path}/bounds").first()
    grid = products.withColumns({f"{name}_range": _range_of(F.col(name), found[name]) for name in ("brand_id", "price")})
    (grid.repartitionByRange(files, "brand_id_range", "price_range", F.col("price").asc_nulls_first(), F.col("asin").asc_nulls_first())
     .sortWithinPartitions("brand_id_range", "price_range", F.col("price").asc_nulls_first())
     .write.partitionBy("brand_id_range", "price_range").parquet(f"{path}/products"))


def find_in_grid(spark: SparkSession, path: str, brand_id: int | None = 0, lo: float | None = 10.0, hi: float | None = 20.0) -> DataFrame:
    """Products of a brand with lo <= price <= hi from a grid that ``write_brand_price_grid`` wrote.

    A null parameter sets no condition; a product without a brand or price fails every condition on it.
    Only folders whose ranges can hold such products are read.
    """
    bounds = spark.read.parquet(f"{path}/bounds").first()
    found = spark.read.parquet(f"{path}/products")
    if brand_id is not None:
        found = found.where((F.col("brand_id_range") == bisect_left(bounds["brand_id"], brand_id)) & (F.col("brand_id") == brand_id))
    if lo is not None:
        found = found.where((F.col("price_range") >= bisect_left(bounds["price"], lo)) & (F.col("price") >= lo))
    if hi is not None:
        found = found.where(F.col("price_range").between(0, bisect_left(bounds["price"], hi)) & (F.col("price") <= hi))
    return found.drop("brand_id_range", "price_range")


def export_review_shards(reviews: DataFrame, path: str, shard_rows: int = 5_000_000) -> DataFrame:
    """Write reviews as headered CSV shards and return them as read back."""
    write_csv_shards(reviews, path, shard_rows)
    return read_csv_table(reviews.sparkSession, path, reviews.schema)


def bulk_load_jdbc(reviews: DataFrame, url: str, table: str = "reviews", batch_rows: int = 50_000,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Replace a database table with the reviews, inserted in batches, and
    return the table as read back."""
    write_jdbc(reviews, url, table, batch_rows, properties)
    return read_jdbc(reviews.sparkSession, url, table, properties)


# reference SQL (DuckDB)

BUCKETED_REVIEW_LOOKUP_SQL = "SELECT * FROM review_fact WHERE reviewerID = 'AQG29MOXVB8Z9'"

PRICE_CLUSTERED_PRODUCTS_SQL = """
SELECT asin, category_id, title, description, price, brand_id FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY line_no) AS rn FROM product_dim)
WHERE rn = 1 AND price >= 10.0 AND price <= 20.0
"""

BRAND_PRICE_LOOKUP_SQL = f"SELECT * FROM {PRODUCTS_FIRST_SQL} WHERE brand_id = 0 AND price BETWEEN 10 AND 20"

EXPORT_REVIEW_SHARDS_SQL = "SELECT * FROM review_fact"


# runners

def bucketed_review_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bucketed_review_lookup(tables.review_fact(spark, base_dir), work_dir(spark, "reviews-bucketed"))


def price_clustered_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_clustered_products(staged_warehouse(spark, base_dir).products,
                                    work_dir(spark, "products-by-price"))


def export_review_shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_review_shards(tables.review_fact(spark, base_dir), work_dir(spark, "review-shards"))


def brand_price_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = work_dir(spark, "brand-price-grid")
    write_brand_price_grid(staged_warehouse(spark, base_dir).products, path)
    return find_in_grid(spark, path)
