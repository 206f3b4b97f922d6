"""Cheap approximate answers: distinct reviewers per category, price deciles,
products drawing at least a given share of all reviews, and stored summaries that
answer later questions about shared audiences and prices without the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.functions.text import utc_date_of_epoch
from reviewforge.operators.sketches import approx_distinct_by, heavy_hitters, merged_estimate
from reviewforge.plans.staged import staged_warehouse
from reviewforge.session import work_dir
from reviewforge.sources import tables

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_reviewers_per_category(reviews: DataFrame, products: DataFrame, categories: DataFrame,
                                  lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per category name (ids sharing a name
    pooled): an HLL sketch per product, joined to its category and merged."""
    per_asin = approx_distinct_by(reviews.where(F.col("asin").isNotNull()), "asin", "reviewerID", lg_k)
    prods = products.select("asin", "category_id").where(F.col("category_id").isNotNull())
    cats = categories.select("category_id", "category").where(F.col("category_id").isNotNull())
    joined = per_asin.join(prods, "asin").join(cats, "category_id").select("category", "sketch")
    return merged_estimate(joined, "category").withColumnRenamed("estimate", "approx_reviewers")


def approx_price_deciles(products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price deciles of the products (one row per q); each is a
    price present in the data, with rank error at most n / accuracy."""
    qs = F.percentile_approx(F.col("price"), DECILES, accuracy)
    row = products.where(F.col("price").isNotNull()).agg(qs.alias("p"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("p").alias("price"))
    return row.select(F.explode(pairs).alias("d")).select(
        F.col("d.q").cast("double").alias("q"), F.col("d.price").cast("double").alias("price"))


def approx_top_products(reviews: DataFrame, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Products with at least ``min_share`` of all review rows, with estimated
    counts (undercounts by at most N / (counters + 1))."""
    return heavy_hitters(reviews, "asin", min_share, counters).select("asin", "est_count")


def write_audience_summaries(reviews: DataFrame, products: DataFrame, categories: DataFrame, path: str, lg_k: int = 15) -> None:
    """Write one theta sketch of the reviewers of each category name to ``path``; ids sharing a name are pooled.

    A sketch holds up to 2^``lg_k`` hashes.  Counts of what sketches share or lack have a standard error of about
    2^(-lg_k / 2) of the reviewers in either, 0.6 % by default.
    """
    named = (products.where("asin is not null").select("asin", "category_id")
             .join(categories.select("category_id", "category").where("category_id is not null"), "category_id"))
    (reviews.where("reviewerID is not null").select("asin", "reviewerID").join(named, "asin").groupBy("category")
     .agg(F.theta_sketch_agg("reviewerID", lg_k).alias("audience")).write.parquet(path))


def shared_audiences(spark: SparkSession, path: str) -> DataFrame:
    """For any two categories: estimated reviewers of both, and of either alone, from summaries that ``write_audience_summaries`` wrote."""
    a, b = (spark.read.parquet(path).toDF(f"category_{side}", side) for side in "ab")
    # One row for each category is compared with the others.
    pairs = a.join(F.broadcast(b), F.col("category_b").isNotNull() & (F.col("category_a").isNull() | (F.col("category_a") < F.col("category_b"))))
    estimates = {"shared_reviewers": F.theta_intersection("a", "b"), "only_a": F.theta_difference("a", "b"), "only_b": F.theta_difference("b", "a")}
    return pairs.select("category_a", "category_b", *(F.theta_sketch_estimate(sketch).cast("double").alias(name) for name, sketch in estimates.items()))


def write_monthly_prices(reviews: DataFrame, products: DataFrame, categories: DataFrame, path: str, k: int = 1000) -> None:
    """Write one quantile sketch of the prices of reviewed products for each category name and month (UTC) to ``path``.

    Every review gives its product's price once.  The error in rank is about 2 / ``k``, also after merging.
    """
    priced = (products.where("asin is not null and price is not null").select("asin", "category_id", "price")
              .join(categories.select("category_id", "category").where("category_id is not null"), "category_id"))
    month = F.date_format(utc_date_of_epoch("unixReviewTime"), "yyyy-MM")
    (reviews.where("unixReviewTime is not null").select("asin", month.alias("month")).join(priced, "asin").groupBy("category", "month")
     .agg(F.kll_sketch_agg_double("price", k).alias("prices")).write.parquet(path))


def price_quantiles(spark: SparkSession, path: str, from_month: str = "2016-01", to_month: str = "2016-12") -> DataFrame:
    """Price deciles of reviewed products per category over a span of months, both included, from summaries that ``write_monthly_prices`` wrote."""
    merged = (spark.read.parquet(path).where(F.col("month").between(from_month, to_month))
              .groupBy("category").agg(F.kll_merge_agg_double("prices").alias("prices")))
    shares = F.array(*map(F.lit, DECILES))
    pairs = F.arrays_zip(shares.alias("q"), F.kll_sketch_get_quantile_double("prices", shares).alias("price"))
    return merged.select("category", F.inline(pairs))


def approx_reviewers_per_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return approx_reviewers_per_category(w.reviews, w.products, w.categories)


def approx_price_deciles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_price_deciles(staged_warehouse(spark, base_dir).products)


def approx_top_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_products(tables.review_fact(spark, base_dir))


def shared_category_audience_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w, path = staged_warehouse(spark, base_dir), work_dir(spark, "audiences")
    write_audience_summaries(w.reviews, w.products, w.categories, path)
    return shared_audiences(spark, path)


def price_quantiles_for_period_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w, path = staged_warehouse(spark, base_dir), work_dir(spark, "monthly-prices")
    write_monthly_prices(w.reviews, w.products, w.categories, path)
    return price_quantiles(spark, path)
