"""Interrupted loads and merges end, when run again, with the tables of a clean run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewforge.plans import warehouse as WH
from reviewforge.sources import tables
from tests.conftest import assert_same_bag, spark_rows


def dimensions(spark, base):
    return (tables.category_dim(spark, base), tables.brand_dim(spark, base), tables.customer_dim(spark, base),
            tables.product_dim(spark, base))


def test_replace_that_fails_is_loaded_again(spark, sf0001, tmp_path):
    path, reviews = f"{tmp_path}/wh", tables.review_fact(spark, sf0001)
    clean = WH.load_warehouse(*dimensions(spark, sf0001), [reviews], path).collect()
    broken = reviews.withColumn("summary", F.raise_error(F.lit("stopped for the test")).cast("string"))
    with pytest.raises(Exception, match="stopped for the test"):
        WH.load_warehouse(*dimensions(spark, sf0001), [reviews.limit(10), broken], path, replace=True)
    assert not WH.warehouse_exists(spark, path)
    again = WH.load_warehouse(*dimensions(spark, sf0001), [reviews], path).collect()
    assert again == clean and WH.warehouse_exists(spark, path)


def test_merge_stopped_between_its_appends_adds_the_customers(spark, sf0001, tmp_path):
    feed = tables.review_feed(spark, sf0001)
    new = WH.feed_reviews(feed).drop("category_id")
    for name in ("clean", "stopped"):
        WH.load_staged(spark, sf0001, f"{tmp_path}/{name}")
    # A merge that stopped had appended the reviews and not yet the customers.
    new.write.mode("append").parquet(f"{tmp_path}/stopped/reviews")
    for name in ("clean", "stopped"):
        WH.merge_new_reviews(f"{tmp_path}/{name}", new, feed)
    for table in ("reviews", "customers"):
        assert_same_bag(spark_rows(spark.read.parquet(f"{tmp_path}/stopped/{table}")),
                        spark_rows(spark.read.parquet(f"{tmp_path}/clean/{table}")))
