"""Warehouse loading, answers, merges, layouts and CSV export."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewforge.operators.dedupe import first_customers, first_products
from reviewforge.plans import layout as LY
from reviewforge.plans import warehouse as WH
from reviewforge.sources import tables
from tests.conftest import assert_same_bag, spark_rows


def test_load_counts_and_skip(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-") + "/wh"
    got = {r.table_name: r.row_count for r in WH.load_staged(spark, sf0001, path).collect()}
    want = {
        "brands": tables.brand_dim(spark, sf0001).count(),
        "categories": tables.category_dim(spark, sf0001).count(),
        "customers": first_customers(tables.customer_dim(spark, sf0001)).count(),
        "products": first_products(tables.product_dim(spark, sf0001)).count(),
        "reviews": tables.review_fact(spark, sf0001).count(),
    }
    assert got == want
    reviews = spark.read.parquet(path + "/reviews")
    assert dict(reviews.dtypes)["vote"] == "bigint"
    # A second load over an existing warehouse leaves it untouched.
    empty = spark.createDataFrame([], tables.REVIEW_FACT_SCHEMA)
    again = WH.load_warehouse(tables.category_dim(spark, sf0001), tables.brand_dim(spark, sf0001),
                              tables.customer_dim(spark, sf0001), tables.product_dim(spark, sf0001),
                              [empty], path)
    assert {r.table_name: r.row_count for r in again.collect()} == want


def test_load_batches_first_replaces_then_appends(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-") + "/wh"
    reviews = tables.review_fact(spark, sf0001)
    halves = reviews.randomSplit([0.5, 0.5], seed=7)
    WH.load_warehouse(tables.category_dim(spark, sf0001), tables.brand_dim(spark, sf0001),
                      tables.customer_dim(spark, sf0001), tables.product_dim(spark, sf0001),
                      halves, path, replace=True)
    assert spark.read.parquet(path + "/reviews").count() == reviews.count()


def test_answers_equal_queries(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    counts = {r.query_name: r.row_count for r in
              WH.answer_questions(spark, sf0001, root + "/wh", root + "/answers").collect()}
    assert set(counts) == set(WH.QUESTIONS)
    w = WH.read_warehouse(spark, root + "/wh")
    for name, question in WH.QUESTIONS.items():
        stored = spark.read.parquet(f"{root}/answers/{name}")
        assert_same_bag(spark_rows(stored), spark_rows(question(w)))
        assert counts[name] == stored.count()


def test_merge_new_reviews_is_idempotent(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-") + "/wh"
    WH.load_staged(spark, sf0001, path)
    before = spark.read.parquet(path + "/reviews").count()
    feed = tables.review_feed(spark, sf0001)
    new = WH.feed_reviews(feed).drop("category_id")
    first = WH.merge_new_reviews(path, new, feed).count()
    assert first == before + new.count()
    second = WH.merge_new_reviews(path, new, feed).count()
    assert second == first
    customers = spark.read.parquet(path + "/customers")
    assert customers.count() == customers.select("reviewerID").distinct().count()
    missing = new.select("reviewerID").distinct().join(customers, "reviewerID", "left_anti")
    assert missing.count() == 0


def test_bucketed_lookup_reads_one_bucket(spark, sf001):
    reviews = tables.review_fact(spark, sf001)
    path = tempfile.mkdtemp(prefix="run-") + "/bucketed"
    got = LY.bucketed_review_lookup(reviews, path, "AQG29MOXVB8Z9", buckets=16)
    want = reviews.where(F.col("reviewerID") == "AQG29MOXVB8Z9")
    assert_same_bag(spark_rows(got), spark_rows(want))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 16" in plan
    assert LY.reviews_of(spark, _table_of(spark), None).count() == 0


def _table_of(spark):
    return [t.name for t in spark.catalog.listTables() if t.name.startswith("reviews_by_reviewer_")][-1]


def test_price_clustered_range(spark, sf001):
    from reviewforge.operators.dedupe import first_products

    products = first_products(tables.product_dim(spark, sf001))
    path = tempfile.mkdtemp(prefix="run-") + "/by_price"
    got = LY.price_clustered_products(products, path, 10.0, 20.0, partitions=8)
    want = products.where(F.col("price").between(10.0, 20.0))
    assert_same_bag(spark_rows(got), spark_rows(want))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(price,10.0)" in plan


def test_csv_shards_round_trip(spark, sf001):
    schema = tables.REVIEW_FACT_SCHEMA
    # Awkward text made up for the test: quotes, separators, newlines,
    # backslashes, padding, non-ASCII, empty text and NULLs.
    odd = [("B1", "A1", 1, 'He said "hi", then left', "a,b", 5, "1,204"),
           ("B2", "A2", 2, "line one\nline two\r\nthree", "\\", None, ""),
           ("B3", "A3", 3, "  padded  ", " ", 1, None),
           ("B4", None, None, "", "", 2, "7.0"),
           ("B5", "A5", 5, "naïve café — 日本語 \"q\"", None, 3, "x"),
           ("B6", "A6", 6, '""', '","', 4, "0")]
    df = tables.review_fact(spark, sf001).unionByName(spark.createDataFrame(odd, schema))
    path = tempfile.mkdtemp(prefix="run-") + "/shards"
    back = LY.export_review_shards(df, path, shard_rows=1000)
    assert_same_bag(spark_rows(back), spark_rows(df))
    for f in glob.glob(os.path.join(path, "*.csv")):
        rows = spark.read.options(header=True, multiLine=True, escape='"').csv(f).count()
        assert rows <= 1000


def test_co_bucketed_tables_join_without_shuffle(spark, sf001):
    from reviewforge.plans import audit as D
    from reviewforge.operators.dedupe import first_customers

    root = tempfile.mkdtemp(prefix="run-")
    reviews = tables.review_fact(spark, sf001)
    customers = first_customers(tables.customer_dim(spark, sf001))
    r_name = LY.write_bucketed(reviews, root + "/r", "reviewerID", 8, "reviews")
    c_name = LY.write_bucketed(customers, root + "/c", "reviewerID", 8, "customers")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orphans = D.audit_review_orphans_strict(spark.table(r_name), spark.table(c_name))
        want = D.audit_review_orphans_strict(reviews, customers)
        assert_same_bag(spark_rows(orphans), spark_rows(want))
        plan = orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan, plan


def test_review_batches_cover_every_file_once(spark, sf001):
    import shutil

    root = tempfile.mkdtemp(prefix="run-")
    # Split the review table into five files to load in batches of two files.
    tables.review_fact(spark, sf001).repartition(5).write.parquet(root + "/review_fact.parquet")
    for name in ("category_dim", "brand_dim", "customer_dim", "product_dim"):
        src, dst = f"{sf001}/{name}.parquet", f"{root}/{name}.parquet"
        if os.path.isdir(src):
            shutil.copytree(src, dst)
        else:
            shutil.copy(src, dst)
    batches = WH.review_batches_of(spark, root, files_per_batch=2)
    assert len(batches) == 3
    counts = {r.table_name: r.row_count for r in WH.load_warehouse(
        tables.category_dim(spark, root), tables.brand_dim(spark, root), tables.customer_dim(spark, root),
        tables.product_dim(spark, root), batches, root + "/wh").collect()}
    assert counts["reviews"] == tables.review_fact(spark, sf001).count()


def test_csv_columns_bind_by_name(spark):
    from reviewforge.sources.sinks import read_csv_table, write_csv_shards

    path = tempfile.mkdtemp(prefix="run-") + "/brands"
    # Name-first file, read into an id-first schema.
    df = spark.createDataFrame([("Acme", 0), ("", 1), (None, 2)], "brand_name string, brand_id bigint")
    write_csv_shards(df, path)
    schema = T.StructType([T.StructField("brand_id", T.LongType()), T.StructField("brand_name", T.StringType())])
    got = sorted(tuple(r) for r in read_csv_table(spark, path, schema).collect())
    assert got == [(0, "Acme"), (1, ""), (2, None)]
