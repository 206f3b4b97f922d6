"""Questions answered from stored summaries and layouts: their error bounds, and how little they read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reviewforge.plans import approximate, layout, review_words
from reviewforge.plans.staged import staged_warehouse


def _base(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_shared_audiences_are_within_five_percent(spark, scale):
    w = staged_warehouse(spark, _base(scale))
    rows = (w.reviews.join(w.products, "asin").join(w.categories, "category_id").select("category", "reviewerID").where("reviewerID is not null").distinct().collect())
    audiences = {}
    for row in rows:
        audiences.setdefault(row.category, set()).add(row.reviewerID)
    got = approximate.shared_category_audience_job(spark, _base(scale)).collect()
    assert len(got) == len(audiences) * (len(audiences) - 1) // 2
    for r in got:
        a, b = audiences[r.category_a], audiences[r.category_b]
        assert r.category_b is not None and (r.category_a is None or r.category_a < r.category_b)
        for estimate, exact in ((r.shared_reviewers, a & b), (r.only_a, a - b), (r.only_b, b - a)):
            assert estimate >= 0 and abs(estimate - len(exact)) <= 0.05 * len(a | b)


@pytest.mark.parametrize("scale, span", [("sf0.1", ("2016-01", "2016-12")), ("odd", ("2015-06", "2015-06"))])
def test_price_quantiles_of_a_span(spark, tmp_path, scale, span):
    w = staged_warehouse(spark, _base(scale))
    month = F.date_format(F.timestamp_seconds("unixReviewTime"), "yyyy-MM")
    rows = (w.reviews.where(month.between(*span)).join(w.products.where("price is not null"), "asin").join(w.categories, "category_id").select("category", "price").collect())
    prices = {}
    for row in rows:
        prices.setdefault(row.category, []).append(row.price)
    approximate.write_monthly_prices(w.reviews, w.products, w.categories, f"{tmp_path}/prices")
    got = approximate.price_quantiles(spark, f"{tmp_path}/prices", *span).collect()
    assert len(got) == 9 * len(prices)
    for r in got:
        own = prices[r.category]
        assert r.price in own and sum(p < r.price for p in own) <= (r.q + 0.01) * len(own) and sum(p <= r.price for p in own) >= (r.q - 0.01) * len(own)


def test_a_search_by_brand_or_price_reads_part_of_the_files(spark, tmp_path):
    products, path = staged_warehouse(spark, _base("sf0.1")).products, f"{tmp_path}/grid"
    layout.write_brand_price_grid(products, path)

    def folders(frame):
        return frame.select(F.regexp_extract(F.col("_metadata.file_path"), "brand_id_range=.*/price_range=[^/]*", 0)).distinct().count()

    everything = spark.read.parquet(f"{path}/products")
    brand = 17
    for found, condition in ((layout.find_in_grid(spark, path, brand, None, None), F.col("brand_id") == brand),
                             (layout.find_in_grid(spark, path, None, 10.0, 12.5), F.col("price").between(10.0, 12.5)),
                             (layout.find_in_grid(spark, path, None, None, 5.0), F.col("price") <= 5),
                             (layout.find_in_grid(spark, path, brand, 500.0, None), (F.col("brand_id") == brand) & (F.col("price") >= 500)),
                             (layout.find_in_grid(spark, path, None, None, None), F.lit(True))):
        assert found.exceptAll(products.where(condition)).isEmpty() and products.where(condition).exceptAll(found).isEmpty()
    for found in (layout.find_in_grid(spark, path, brand, None, None), layout.find_in_grid(spark, path, None, 10.0, 12.5)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(" in plan
        assert folders(found) < 0.3 * folders(everything)


def test_search_finds_words_of_any_case_and_script(spark, tmp_path):
    texts = ["Die GROSSE Straße", "straße straße", "", None, "don't", "кот и КОТ"]
    reviews = spark.createDataFrame([(f"p{k}", "r", k, text) for k, text in enumerate([*texts, texts[1]])], "asin string, reviewerID string, unixReviewTime long, reviewText string")
    review_words.write_word_index(reviews, f"{tmp_path}/index")

    def search(phrase, limit=None):
        return [r.asin for r in review_words.search_word_index(spark, f"{tmp_path}/index", phrase, limit).collect()]

    assert search("STRASSE straße") == ["p1", "p6", "p0"] and search("Кот") == ["p5"] and search("t!") == ["p4"]
    assert search("straße", 1) == ["p1"] and search("...") == [] and search("absent") == []
