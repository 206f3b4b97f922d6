"""Load the staged hand-off tables into a typed warehouse and answer questions.

The warehouse is a folder of Parquet tables (brands, categories, customers,
products, reviews).  Loading makes customers and products unique by key
(lowest hand-off line wins), parses helpful-vote text to integers and writes
reviews batch by batch: the first batch replaces the table, later batches
append.  A marker is emptied before the first write and filled after the last, so a
load that was interrupted is done again; loading is skipped when the warehouse is
complete unless ``replace`` is set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.functions.text import parse_votes, sanitize_text
from reviewforge.operators.dedupe import first_customers, first_per_key, first_products
from reviewforge.plans import analytics as A
from reviewforge.plans.staged import Warehouse
from reviewforge.session import checkpointed, path_exists, work_dir
from reviewforge.sources import tables

WAREHOUSE_TABLES = ["brands", "categories", "customers", "products", "reviews"]
REVIEW_FIELDS = ["asin", "reviewerID", "unixReviewTime", "reviewText", "summary", "overall", "vote"]
MARKER = "_loaded"
MARKER_SCHEMA = "table_name string, row_count bigint"


def typed_reviews(review_fact: DataFrame) -> DataFrame:
    """Staged reviews with vote parsed to bigint and overall as int."""
    return review_fact.select("asin", "reviewerID", "unixReviewTime", "reviewText", "summary",
                              F.col("overall").cast("int").alias("overall"),
                              parse_votes("vote").alias("vote"))


def warehouse_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete warehouse is at ``path``; while one is loaded its marker is empty."""
    marker = f"{path.rstrip('/')}/{MARKER}"
    return path_exists(spark, marker) and not spark.read.schema(MARKER_SCHEMA).parquet(marker).isEmpty()


def read_warehouse(spark: SparkSession, path: str) -> Warehouse:
    root = path.rstrip("/")
    return Warehouse(reviews=spark.read.parquet(f"{root}/reviews"),
                     products=spark.read.parquet(f"{root}/products"),
                     categories=spark.read.parquet(f"{root}/categories"),
                     brands=spark.read.parquet(f"{root}/brands"),
                     customers=spark.read.parquet(f"{root}/customers"))


def warehouse_counts(spark: SparkSession, path: str) -> DataFrame:
    """table_name, row_count of each warehouse table."""
    root = path.rstrip("/")
    parts = [spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(categories: DataFrame, brands: DataFrame, customer_dim: DataFrame,
                   product_dim: DataFrame, review_batches: Sequence[DataFrame], path: str,
                   replace: bool = False) -> DataFrame:
    """Load the warehouse at ``path`` unless it already exists (or ``replace``)
    and return its table row counts."""
    spark = categories.sparkSession
    root = path.rstrip("/")
    if replace or not warehouse_exists(spark, root):
        spark.createDataFrame([], MARKER_SCHEMA).write.mode("overwrite").parquet(f"{root}/{MARKER}")
        brands.select("brand_name", "brand_id").write.mode("overwrite").parquet(f"{root}/brands")
        categories.select("category_id", "category").write.mode("overwrite").parquet(f"{root}/categories")
        first_customers(customer_dim).write.mode("overwrite").parquet(f"{root}/customers")
        first_products(product_dim).write.mode("overwrite").parquet(f"{root}/products")
        for i, batch in enumerate(review_batches):
            mode = "overwrite" if i == 0 else "append"
            typed_reviews(batch).write.mode(mode).parquet(f"{root}/reviews")
        warehouse_counts(spark, root).write.mode("overwrite").parquet(f"{root}/{MARKER}")
    return warehouse_counts(spark, root)


def review_batches_of(spark: SparkSession, base_dir: str, files_per_batch: int = 512) -> list[DataFrame]:
    """The staged review table split into batches of whole input files, at
    most ``files_per_batch`` files each, in file-name order.  Each batch is
    one parallel write, so the number of write jobs grows with the number of
    files divided by the batch size, not with the number of files."""
    whole = tables.review_fact(spark, base_dir)
    files = sorted(whole.inputFiles())
    groups = [files[i:i + files_per_batch] for i in range(0, len(files), files_per_batch)]
    return [spark.read.schema(tables.REVIEW_FACT_SCHEMA).parquet(*group) for group in groups] or [whole]


def load_staged(spark: SparkSession, base_dir: str, path: str, replace: bool = False) -> DataFrame:
    return load_warehouse(tables.category_dim(spark, base_dir), tables.brand_dim(spark, base_dir),
                          tables.customer_dim(spark, base_dir), tables.product_dim(spark, base_dir),
                          review_batches_of(spark, base_dir), path, replace)


QUESTIONS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "broad_reviewers": lambda w: A.broad_reviewers(w.reviews, w.products),
    "category_enthusiasts": lambda w: A.category_enthusiasts(w.reviews, w.products, w.categories),
    "recommend_products": lambda w: A.recommend_products(w.reviews, w.products),
    "brand_ratings": lambda w: A.brand_ratings(w.reviews, w.products, w.brands),
    "harshest_reviewers": lambda w: A.harshest_reviewers(w.reviews, w.products, w.categories),
    "five_star_brands": lambda w: A.five_star_brands(w.reviews, w.products, w.brands),
    "brand_price_spread": lambda w: A.brand_price_spread(w.products, w.brands),
    "top_reviewed_price": lambda w: A.top_reviewed_price(w.reviews, w.products, w.categories),
    "reviews_per_product": lambda w: A.reviews_per_product(w.reviews, w.products, w.categories),
    "category_weighted_rating": lambda w: A.category_weighted_rating(w.reviews, w.products, w.categories),
    "budget_brands": lambda w: A.budget_brands(w.products, w.brands),
}


def answer_questions(spark: SparkSession, base_dir: str, warehouse_path: str, answers_path: str) -> DataFrame:
    """Build the warehouse if absent, answer the eleven questions with their
    defaults, store each answer in its own folder and report its row count."""
    load_staged(spark, base_dir, warehouse_path)
    w = read_warehouse(spark, warehouse_path)
    root = answers_path.rstrip("/")
    parts = []
    for name, question in QUESTIONS.items():
        question(w).write.mode("overwrite").parquet(f"{root}/{name}")
        parts.append(spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("query_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_reviews(feed: DataFrame) -> DataFrame:
    """Feed lines as typed, sanitised reviews, one row per distinct raw review
    (all seven fields, NULLs equal), with the category id of the file holding
    its first copy (file name byte order, then line number)."""
    from reviewforge.plans.normalize import file_categories

    cats = file_categories(feed).select("file_name", "category_id")
    firsts = (feed.groupBy(*REVIEW_FIELDS)
              .agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
              .select(*REVIEW_FIELDS, F.col("_first.file_name").alias("file_name")))
    with_cat = firsts.join(cats, "file_name")
    return typed_feed_rows(with_cat).select(*REVIEW_FIELDS, "category_id")


def typed_feed_rows(df: DataFrame) -> DataFrame:
    """Sanitise the text fields, make overall an int and parse votes (a
    missing vote count becomes 0), keeping any other columns."""
    text = {"asin", "reviewerID", "reviewText", "summary", "vote"}
    out = []
    for c in df.columns:
        if c == "vote":
            out.append(F.when(F.col("vote").isNull(), F.lit(0).cast("bigint"))
                       .otherwise(parse_votes(sanitize_text("vote"))).alias("vote"))
        elif c == "overall":
            out.append(F.col("overall").cast("int").alias("overall"))
        elif c in text:
            out.append(sanitize_text(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def merge_new_reviews(warehouse_path: str, new_rows: DataFrame, feed: DataFrame) -> DataFrame:
    """Append to the warehouse's review table each new row that equals no
    existing row on all seven columns (NULLs equal), and add customers for
    new reviewer ids with the name of their earliest feed line.  Running it
    again with the same rows adds nothing, and completes a run that stopped
    between the two.  Returns the merged review table.

    Of the existing rows only those with the hash of a new one are compared, so a
    small batch does not shuffle the warehouse.
    """
    spark = new_rows.sparkSession
    root = warehouse_path.rstrip("/")
    new = checkpointed(new_rows.select(*REVIEW_FIELDS, F.xxhash64(*REVIEW_FIELDS).alias("_hash")))
    existing = (spark.read.parquet(f"{root}/reviews").select(*REVIEW_FIELDS, F.xxhash64(*REVIEW_FIELDS).alias("_hash"))
                .join(new.select("_hash").distinct(), "_hash", "left_semi").distinct())
    same = reduce(and_, (new[c].eqNullSafe(existing[c]) for c in REVIEW_FIELDS), new["_hash"] == existing["_hash"])
    # Materialise both additions before appending, so neither append reads a
    # table that it is writing.
    fresh = checkpointed(new.join(existing, same, "left_anti").drop("_hash"))
    customers = spark.read.parquet(f"{root}/customers")
    new_ids = (new.select("reviewerID").where(F.col("reviewerID").isNotNull()).distinct()
               .join(customers.select("reviewerID"), "reviewerID", "left_anti"))
    names = first_per_key(feed.where(F.col("reviewerID").isNotNull())
                          .select(sanitize_text("reviewerID").alias("reviewerID"), "reviewerName",
                                  "file_name", "line_no"),
                          ["reviewerID"], ["file_name", "line_no"]).select("reviewerID", "reviewerName")
    added_customers = checkpointed(new_ids.join(names, "reviewerID", "left").select("reviewerID", "reviewerName"))
    fresh.write.mode("append").parquet(f"{root}/reviews")
    added_customers.write.mode("append").parquet(f"{root}/customers")
    return spark.read.parquet(f"{root}/reviews")


# runners

def load_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_staged(spark, base_dir, work_dir(spark, "warehouse"))


def answer_questions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return answer_questions(spark, base_dir, work_dir(spark, "warehouse"), work_dir(spark, "answers"))


def merge_new_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = work_dir(spark, "warehouse")
    load_staged(spark, base_dir, path)
    feed = tables.review_feed(spark, base_dir)
    return merge_new_reviews(path, feed_reviews(feed).drop("category_id"), feed)
