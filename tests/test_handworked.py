"""A tiny warehouse whose answers were worked out by hand, and value cases
for the parsers.  All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewforge.functions.text import (category_from_filename, clean_brand_name, parse_price, parse_votes,
                                        sanitize_text)
from reviewforge.operators.ids import dense_ids
from reviewforge.plans import audit as D
from reviewforge.sources import tables

PRODUCTS = [  # asin, category_id, price, brand_id
    ("i1", 0, 10.0, 0), ("i2", 0, 20.0, 0), ("i3", 0, 60.0, 1), ("i4", 1, 100.0, 1),
    ("i5", 1, 40.0, 2), ("i6", 2, 5.0, 2), ("i7", 1, 30.0, None)]
REVIEWS = [("i1", "u1", 5), ("i1", "u2", 4), ("i1", "u3", 1), ("i2", "u1", 3), ("i2", "u2", 3),
           ("i3", "u2", 5), ("i4", "u2", 5), ("i4", "u3", 2), ("i4", "u3", 1), ("i5", "u3", 2),
           ("i7", "u3", 4)]


@pytest.fixture(scope="module")
def wh(spark):
    products = spark.createDataFrame(
        [(a, c, f"t{a}", "[]", p, b) for a, c, p, b in PRODUCTS],
        "asin string, category_id bigint, title string, description string, price double, brand_id bigint")
    reviews = spark.createDataFrame(
        [(a, u, 1500000000, "text", "s", o, "0") for a, u, o in REVIEWS], tables.REVIEW_FACT_SCHEMA)
    categories = spark.createDataFrame([(0, "tools_and_home_improvement"), (1, "electronics"), (2, "books")],
                                       "category_id bigint, category string")
    brands = spark.createDataFrame([("Acme", 0), ("Bolt", 1), ("Core", 2)], "brand_name string, brand_id bigint")
    return reviews, products, categories, brands


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_audits(wh):
    reviews, products, categories, brands = wh
    assert rows(D.audit_product_orphans(products, categories, brands)) == []
    assert [r.asin for r in D.audit_product_orphans_strict(products, categories, brands).collect()] == ["i7"]
    assert [r.asin for r in D.audit_product_orphans(products, categories, brands,
                                                    include_null_keys=True).collect()] == ["i7"]


def test_not_in_rules(spark, wh):
    reviews, products, categories, brands = wh
    with_null = brands.unionByName(spark.createDataFrame([("Nul", None)], "brand_name string, brand_id bigint"))
    orphan_cat = products.unionByName(spark.createDataFrame(
        [("i8", 9, "t", "[]", 1.0, 7)], products.schema))
    # A NULL parent id silences the brand test; the unknown category still shows.
    assert [r.asin for r in D.audit_product_orphans(orphan_cat, categories, with_null).collect()] == ["i8"]
    empty = brands.where(F.lit(False))
    assert len(D.audit_product_orphans(products, categories, empty).collect()) == len(PRODUCTS)
    customers = spark.createDataFrame([("u1", "A"), ("u2", "B")], "reviewerID string, reviewerName string")
    assert len(D.audit_review_orphans(reviews, customers).collect()) == 5
    nully = customers.unionByName(spark.createDataFrame([(None, "C")], customers.schema))
    assert D.audit_review_orphans(reviews, nully).count() == 0
    assert D.audit_review_orphans_strict(reviews, nully).count() == 5


def test_value_cases(spark):
    df = spark.createDataFrame([
        ("Electronics_5.json", '$12.50', "1,204"), ("Books.json.gz", "$5.00 - $9.00", "7.0"),
        ("Top_50_Toys.json", "$1,299.00", "7.9"), ("A_5.json", "<div>", None), ("B.json", "-5", "many"),
        ("C.json", "12.5f", ""), ("D.json", "", " 0 "), ("E.json", "  $7.95\n", "1e3"), ("F.json", "inf", "nan")],
        "f string, p string, v string")
    out = df.select(category_from_filename("f").alias("c"), parse_price("p").alias("p"),
                    parse_price("p", thousands=True).alias("pt"), parse_votes("v").alias("v")).collect()
    assert [r.c for r in out] == ["electronics", "books", "top_50_toys", "a", "b", "c", "d", "e", "f"]
    assert [r.p for r in out] == [12.5, 5.0, None, None, None, None, None, 7.95, None]
    assert out[2].pt == 1299.0
    assert [r.v for r in out] == [1204, 7, 7, None, None, None, 0, 1000, None]
    text = spark.createDataFrame([('say "hi"',), ("\\",), ("a\\b",), (None,)], "t string")
    once = text.select(sanitize_text("t").alias("t"))
    assert [r.t for r in once.collect()] == ["say 'hi'", "|", "a\\b", None]
    assert [r.t for r in once.select(sanitize_text("t").alias("t")).collect()] == ["say 'hi'", "|", "a\\b", None]
    brand = spark.createDataFrame([("\n\tAcme Co\n",)], "b string").select(clean_brand_name("b").alias("b"))
    assert brand.first().b == "Acme Co"


def test_dense_ids_stable_across_partitions(spark):
    values = spark.createDataFrame([(f"b{i % 37}",) for i in range(500)] + [(None,)], "name string")
    one = {r.name: r.id for r in dense_ids(values.repartition(1), ["name"], "id", buckets=4).collect()}
    many = {r.name: r.id for r in dense_ids(values.repartition(7), ["name"], "id", buckets=4).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(38))


def test_value_at_position_matches_sorting(spark):
    from reviewforge.operators.ranking import value_at_position

    import random
    rng = random.Random(5)
    values = [round(rng.uniform(0, 50), 1) for _ in range(3000)] + [None] * 40 + [7.5] * 200
    df = spark.createDataFrame([(v,) for v in values], "price double").repartition(5)
    ordered = sorted(values, key=lambda v: (v is not None, v if v is not None else 0))
    one = spark.range(1)
    for pos in [0, 39, 40, 41, 500, 1620, 3239, 3240, 5000]:
        n, at, cell = value_at_position(df, "price", pos, buckets=16)
        assert (n, at) == (len(values), pos)
        got = one.select(cell.alias("v")).first().v
        want = ordered[pos] if pos < len(ordered) else None
        assert got == want, (pos, got, want)
