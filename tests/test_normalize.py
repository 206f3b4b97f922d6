"""Feed normalisation against reference SQL, plus id and re-run properties."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewforge.plans import normalize as N
from reviewforge.sources import tables
from tests.conftest import assert_same_bag, duck, duck_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def written(request, spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    out = tempfile.mkdtemp(prefix="run-")
    feed = tables.review_feed(spark, base)
    meta = tables.product_meta(spark, base)
    return base, N.write_normalized(feed, meta, out)


def test_categories(spark, written):
    base, w = written
    assert_same_bag(spark_rows(w["categories"]), duck_rows(duck(base), N.CLEAN_CATEGORIES_SQL))


def test_brands_dense_and_complete(spark, written):
    base, w = written
    ids = sorted(r[0] for r in w["brands"].select("brand_id").collect())
    assert ids == list(range(len(ids)))
    names = spark_rows(w["brands"].select("brand_name"))
    assert_same_bag(names, duck_rows(duck(base), N.CLEAN_BRAND_NAMES_SQL))


def test_products(spark, written):
    base, w = written
    named = w["products"].join(w["brands"], "brand_id").select(
        "asin", "category_id", "title", "description", "price", "brand_name")
    assert_same_bag(spark_rows(named), duck_rows(duck(base), N.CLEAN_PRODUCTS_BY_BRAND_NAME_SQL))


def test_reviews(spark, written):
    base, w = written
    assert_same_bag(spark_rows(w["reviews"]), duck_rows(duck(base), N.CLEAN_REVIEWS_SQL))


def test_customers(spark, written):
    base, w = written
    assert_same_bag(spark_rows(w["customers"]), duck_rows(duck(base), N.CLEAN_CUSTOMERS_SQL))


def test_rerun_replaces_outputs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    feed = tables.review_feed(spark, sf0001)
    meta = tables.product_meta(spark, sf0001)
    first = {r.table_name: r.row_count for r in N.normalize_json_feeds(feed, meta, out).collect()}
    second = {r.table_name: r.row_count for r in N.normalize_json_feeds(feed, meta, out).collect()}
    assert first == second
    assert set(first) == set(N.TABLE_ORDER)


def test_skip_leaves_out_files(spark, sf0001):
    feed = tables.review_feed(spark, sf0001)
    files = sorted(r[0] for r in feed.select("file_name").distinct().collect())
    cats = N.clean_categories(feed, skip=[files[0]])
    assert cats.count() == len(files) - 1
    assert cats.agg(F.min("category_id")).first()[0] == 0


def test_same_tables_for_any_partition_count(spark, sf0001):
    feed = tables.review_feed(spark, sf0001)
    meta = tables.product_meta(spark, sf0001)
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            out = tempfile.mkdtemp(prefix="run-")
            w = N.write_normalized(feed.repartition(int(parts)), meta, out)
            results.append({name: sorted(map(tuple, df.collect()), key=repr) for name, df in w.items()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_split_entities_and_category_tags(spark, sf0001):
    feed = tables.review_feed(spark, sf0001)
    tagged = N.tag_source_category(feed)
    assert tagged.count() == feed.count()
    assert tagged.where(F.col("category_id").isNull()).count() == 0
    parts = N.split_entities(tagged)
    assert parts["products"].columns == ["asin", "category_id", "file_name", "line_no"]
    assert parts["reviews"].columns == N.REVIEW_FIELDS
    assert parts["customers"].count() == feed.count()


def test_csv_handoff_round_trip(spark, sf0001):
    from reviewforge.sources.sinks import read_handoff_csv, write_handoff_csv

    root = tempfile.mkdtemp(prefix="run-")
    written = N.write_normalized(tables.review_feed(spark, sf0001), tables.product_meta(spark, sf0001),
                                 root + "/clean")
    write_handoff_csv(written, root + "/csv", shard_rows=500)
    back = read_handoff_csv(spark, root + "/csv")
    for name, df in written.items():
        assert sorted(map(tuple, back[name].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr), name
