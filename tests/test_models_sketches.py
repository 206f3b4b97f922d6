"""Approximate answers, communities and models checked against exact or
brute-force results and held-out accuracy."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from reviewforge.plans import approximate as AP
from reviewforge.plans import communities as CM
from reviewforge.plans import models as M
from reviewforge.plans.staged import staged_warehouse
from reviewforge.sources import tables


def _base(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_reviewers_within_five_percent(spark, scale):
    w = staged_warehouse(spark, _base(scale))
    got = {r.category: r.approx_reviewers for r in AP.approx_reviewers_per_category(
        w.reviews, w.products, w.categories).collect()}
    exact = {r[0]: r[1] for r in w.reviews.join(w.products.where(F.col("category_id").isNotNull()), "asin")
             .join(w.categories, "category_id").groupBy("category")
             .agg(F.count_distinct("reviewerID")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_deciles_rank_error(spark, scale):
    products = staged_warehouse(spark, _base(scale)).products
    prices = sorted(r[0] for r in products.where(F.col("price").isNotNull()).select("price").collect())
    n = len(prices)
    rows = AP.approx_price_deciles(products).collect()
    assert sorted(round(r.q, 1) for r in rows) == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        assert r.price in prices
        below = sum(1 for p in prices if p < r.price)
        at_or_below = sum(1 for p in prices if p <= r.price)
        assert below <= r.q * n + 0.01 * n
        assert at_or_below >= r.q * n - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    reviews = tables.review_fact(spark, _base(scale))
    n = reviews.count()
    exact = {r[0]: r[1] for r in reviews.groupBy("asin").count().collect()}
    got = {r.asin: r.est_count for r in AP.approx_top_products(reviews).collect()}
    for asin, c in exact.items():
        if c >= 0.01 * n:
            assert asin in got, asin
    for asin, est in got.items():
        assert exact[asin] >= 0.009 * n
        assert abs(est - exact[asin]) <= 0.001 * n


def test_heavy_hitters_with_small_summaries(spark):
    # Few counters force many decrements; the bounds must still hold.
    rows = [("hot",)] * 400 + [(f"p{i % 150}",) for i in range(1200)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "asin string").repartition(4)
    n = len(rows)
    got = {r.asin: r.est_count for r in AP.approx_top_products(df, min_share=0.2, counters=20).collect()}
    assert "hot" in got and abs(got["hot"] - 400) <= n / 21
    assert all(k == "hot" for k in got)


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_asin = {}
    for reviewer, asin in pairs:
        if reviewer is None:
            continue
        find(reviewer)
        if asin is not None:
            by_asin.setdefault(asin, []).append(reviewer)
    for members in by_asin.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_communities_match_union_find(spark, scale):
    reviews = tables.review_fact(spark, _base(scale))
    pairs = [(r[0], r[1]) for r in reviews.select("reviewerID", "asin").collect()]
    want = _union_find_components(pairs)
    got = {r.reviewerID: r.component_id for r in CM.reviewer_communities(reviews).collect()}
    assert got == want


def test_communities_small_chain(spark):
    rows = [("u3", "a"), ("u2", "a"), ("u2", "b"), ("u1", "b"), ("u9", None), ("u8", "c"), ("u8", "c")]
    df = spark.createDataFrame(rows, "reviewerID string, asin string")
    got = {r.reviewerID: r.component_id for r in CM.reviewer_communities(df).collect()}
    assert got == {"u1": "u1", "u2": "u1", "u3": "u1", "u9": "u9", "u8": "u8"}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_factor_model_beats_mean(spark, scale):
    reviews = tables.review_fact(spark, _base(scale))
    out = M.rating_factor_model(reviews)
    rated = reviews.where(F.col("overall").isNotNull())
    held = rated.where(F.col("unixReviewTime") >= M.SPLIT_TIME)
    assert out.count() == held.count()
    mu = rated.where(F.col("unixReviewTime") < M.SPLIT_TIME).agg(F.avg("overall")).first()[0]
    stats = out.agg(F.sqrt(F.avg((F.col("overall") - F.col("prediction")) ** 2)).alias("m"),
                    F.sqrt(F.avg((F.col("overall") - F.lit(mu)) ** 2)).alias("b"),
                    F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).first()
    assert 1.0 <= stats.lo and stats.hi <= 5.0 and math.isfinite(stats.m)
    assert stats.m <= 0.95 * stats.b


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_text_classifier_accuracy(spark, scale):
    reviews = tables.review_fact(spark, _base(scale))
    out = M.rating_text_classifier(reviews)
    truth = (F.col("overall") >= 4)
    stats = out.agg(F.avg((F.col("positive") == truth).cast("double")).alias("acc"),
                    F.avg(truth.cast("double")).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    majority = max(stats.pos, 1 - stats.pos)
    assert stats.acc >= 0.80 and stats.acc >= majority + 0.10
