"""Readers for the staged tables, with their declared schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader declares its schema instead of inferring it, so a column that is
missing or mistyped fails at read time rather than deep inside a job, and the
Parquet scan reads only the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw review lines: one row per line of a per-category JSON file.
REVIEW_FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("vote", T.StringType()),
])

# Raw product metadata: one row per line of the metadata dump.
PRODUCT_META_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("price", T.StringType()),
    T.StructField("brand", T.StringType()),
])

# The older tab-separated review export.
LEGACY_FEED_SCHEMA = T.StructType([
    T.StructField("marketplace", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_parent", T.StringType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("star_rating", T.IntegerType()),
    T.StructField("helpful_votes", T.LongType()),
    T.StructField("total_votes", T.LongType()),
    T.StructField("verified_purchase", T.StringType()),
    T.StructField("review_headline", T.StringType()),
    T.StructField("review_body", T.StringType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

CATEGORY_DIM_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category", T.StringType()),
])

# Name first, as in the hand-off file.
BRAND_DIM_SCHEMA = T.StructType([
    T.StructField("brand_name", T.StringType()),
    T.StructField("brand_id", T.LongType()),
])

PRODUCT_DIM_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
])

CUSTOMER_DIM_SCHEMA = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

# Staged reviews: vote is still text here.
REVIEW_FACT_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("overall", T.IntegerType()),
    T.StructField("vote", T.StringType()),
])

SCHEMAS = {
    "review_feed": REVIEW_FEED_SCHEMA,
    "product_meta": PRODUCT_META_SCHEMA,
    "legacy_feed": LEGACY_FEED_SCHEMA,
    "category_dim": CATEGORY_DIM_SCHEMA,
    "brand_dim": BRAND_DIM_SCHEMA,
    "product_dim": PRODUCT_DIM_SCHEMA,
    "customer_dim": CUSTOMER_DIM_SCHEMA,
    "review_fact": REVIEW_FACT_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one staged table from ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def review_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_feed")


def product_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_meta")


def legacy_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "legacy_feed")


def category_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "category_dim")


def brand_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "brand_dim")


def product_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_dim")


def customer_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_dim")


def review_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_fact")
