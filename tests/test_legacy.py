"""Legacy export jobs against reference SQL, plus dense-id properties."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewforge.plans import legacy as L
from reviewforge.sources import tables
from tests.conftest import assert_same_bag, duck, duck_rows, spark_rows

CASES = [
    (L.legacy_reviews_distinct_job, L.LEGACY_REVIEWS_DISTINCT_SQL),
    (L.attach_metadata_left_job, L.ATTACH_METADATA_LEFT_SQL),
    (L.attach_metadata_last_wins_job, L.ATTACH_METADATA_LAST_WINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_bag(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dimensions_dense(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    legacy = tables.legacy_feed(spark, base)
    for dim, value, key in [(L.legacy_marketplaces(legacy), "marketplace", "market_id"),
                            (L.legacy_categories(legacy), "category", "category_id")]:
        rows = dim.collect()
        assert sorted(r[key] for r in rows) == list(range(len(rows)))
        source = "product_category" if value == "category" else value
        assert {r[value] for r in rows} == {r[0] for r in legacy.select(source).distinct().collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_products_by_name(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    legacy = tables.legacy_feed(spark, base)
    prods = L.legacy_products(legacy, tables.product_meta(spark, base))
    named = (prods.join(L.legacy_categories(legacy), "category_id")
             .join(L.legacy_marketplaces(legacy), "market_id")
             .select("product_id", "product_parent", "product_title", F.col("category").alias("c"),
                     "marketplace", "brand", "price"))
    assert_same_bag(spark_rows(named), duck_rows(duck(base), L.LEGACY_PRODUCTS_BY_NAME_SQL))


def test_tsv_round_trip_keeps_quotes(spark):
    out = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(out, "legacy_reviews_us_Books_v1.tsv")
    header = "\t".join(["marketplace", "customer_id", "review_id", "product_id", "product_parent",
                        "product_title", "product_category", "star_rating", "helpful_votes",
                        "total_votes", "verified_purchase", "review_headline", "review_body",
                        "review_date"])
    # Invented rows for the test; the body holds a bare double quote as data.
    rows = ["US\t1\tR1\tB1\t9\tA \"big\" book\tBooks\t5\t1\t2\tY\tFine\tSays \"hi<br />there\t2015-01-02",
            "US\t1\tR1\tB1\t9\tA \"big\" book\tBooks\t5\t1\t2\tY\tFine\tSays \"hi<br />there\t2015-01-02",
            "UK\t2\tR2\tB2\t8\tPlain\tMusic\t\t0\t0\tN\t\t\t"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "\n".join(rows) + "\n")
    from reviewforge.sources.feeds import read_legacy_tsv

    df = read_legacy_tsv(spark, out)
    got = df.orderBy("review_id").collect()
    assert len(got) == 3
    assert got[0]["review_body"] == 'Says "hi<br />there'
    assert got[0]["product_title"] == 'A "big" book'
    assert got[0]["file_name"] == "legacy_reviews_us_Books_v1.tsv"
    assert got[2]["star_rating"] is None
    assert L.legacy_reviews_distinct(df).count() == 2
    result = {r.table_name: r.row_count for r in
              L.normalize_tsv_feed(df, spark.createDataFrame([], tables.PRODUCT_META_SCHEMA),
                                   tempfile.mkdtemp(prefix="run-")).collect()}
    assert result == {"marketplaces": 2, "categories": 2, "customers": 2, "products": 0, "reviews": 2}
