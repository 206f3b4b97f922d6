"""Recommendations for all reviewers, fair ratings, and rings, against plain calculations."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewforge.plans.communities import close_reviewers, reviewer_rings
from reviewforge.plans.models import SPLIT_TIME, fair_product_ratings
from reviewforge.plans.recommend import first_unseen, recommend_for_everyone
from reviewforge.sources import tables


def test_first_unseen_places(spark):
    rng = random.Random(4)
    own = {f"r{k}": set(rng.sample(range(1, 30), rng.randint(0, 25))) for k in range(60)} | {"all": set(range(1, 200))}
    rows = [(r, p) for r, places in own.items() for p in places] + [(r, None) for r in own]
    got = {}
    for row in first_unseen(spark.createDataFrame(rows, "reviewerID string, place int").repartition(3), 5).collect():
        got.setdefault(row.reviewerID, []).append((row.rank, row.place))
    assert {r: sorted(found) for r, found in got.items()} == {
        r: list(enumerate([p for p in range(1, 300) if p not in places][:5], 1)) for r, places in own.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommended_products_are_new_and_rated_well_later(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    reviews = tables.review_fact(spark, base)
    made = recommend_for_everyone(reviews, tables.product_dim(spark, base)).cache()
    past, later = reviews.where(F.col("unixReviewTime") < SPLIT_TIME), reviews.where(F.col("unixReviewTime") >= SPLIT_TIME)
    assert made.groupBy("reviewerID").agg(F.count_distinct("asin").alias("n"), F.max("rank").alias("last")).where("n <> 10 or last <> 10").isEmpty()
    assert made.select("reviewerID").distinct().count() == past.select("reviewerID").distinct().count()
    assert made.join(past, ["reviewerID", "asin"], "left_semi").isEmpty()
    ratings = later.groupBy("asin").agg(F.avg("overall").alias("mean")).where("mean is not null")
    assert made.join(ratings, "asin").agg(F.avg("mean")).first()[0] >= later.agg(F.avg("overall")).first()[0] + 0.3
    made.unpersist()


def test_few_products(spark):
    reviews = spark.createDataFrame([("ann", "a", 5, 1), ("ann", "b", 1, 1), ("bob", "b", None, 1), ("eve", "c", 5, SPLIT_TIME)],
                                    "reviewerID string, asin string, overall int, unixReviewTime long")
    products = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "asin string")
    got = {(r.reviewerID, r.rank): r.asin for r in recommend_for_everyone(reviews, products).collect()}
    assert got == {("ann", 1): "c", ("bob", 1): "a", ("bob", 2): "c"}


def test_fair_ratings_solve_the_least_squares(spark):
    rng = random.Random(9)
    rows = [(f"p{min(rng.randint(0, 12), rng.randint(0, 12))}", f"r{rng.randint(0, 25)}", rng.randint(1, 5)) for _ in range(400)]
    rows += rows[:40] + [("p0", f"r{k}", 1) for k in range(26)]
    products, reviewers = (sorted({row[k] for row in rows}) for k in (0, 1))
    mean, shrink, n = np.mean([row[2] for row in rows]), 5.0, len(products) + len(reviewers)
    terms = np.zeros((len(rows), n))
    for k, (p, r, _) in enumerate(rows):
        terms[k, products.index(p)] = terms[k, len(products) + reviewers.index(r)] = 1
    effects = np.linalg.solve(terms.T @ terms + shrink * np.eye(n), terms.T @ (np.array([row[2] for row in rows]) - mean))
    frame = spark.createDataFrame([*rows, ("p0", None, 5), (None, "r1", 5), ("p0", "r1", None)], "asin string, reviewerID string, overall int")
    got = {r.asin: r.fair_rating for r in fair_product_ratings(frame, shrink).collect()}
    assert got == pytest.approx({p: mean + effects[k] for k, p in enumerate(products)}, rel=1e-4)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_rings_link_all_close_reviewers(spark, min_shared):
    rng = random.Random(min_shared)
    day = 86_400
    rows = [(f"p{min(rng.randint(0, 15), rng.randint(0, 15))}", f"r{rng.randint(0, 25):02}", rng.randint(0, 200) * day + rng.randint(0, 1)) for _ in range(220)]
    near = {}
    for (p, r, t), (q, s, u) in combinations(rows, 2):
        if p == q and r != s and abs(t - u) <= 30 * day:
            near.setdefault(tuple(sorted((r, s))), set()).add(p)
    links = {pair for pair, products in near.items() if len(products) >= min_shared}
    frame = spark.createDataFrame([*rows, *rows[:9], (None, "r1", 1), ("p1", None, 1), ("p1", "r1", None)], "asin string, reviewerID string, unixReviewTime long")
    assert {tuple(row) for row in close_reviewers(frame, min_shared=min_shared).collect()} == links
    rings = {row.reviewerID: row for row in reviewer_rings(frame, min_shared=min_shared).collect()}
    assert set(rings) == {r for pair in links for r in pair}
    for a, b in links:
        assert rings[a].ring_id == rings[b].ring_id <= min(a, b)
    assert all(row.linked_reviewers == sum(r in pair for pair in links) for r, row in rings.items())


def joined_rows(plan) -> int:
    """Rows that the joins of an executed plan made."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return joined_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return joined_rows(plan.plan())
    below = plan.children()
    own = plan.metrics().apply("numOutputRows").value() if kind.endswith("JoinExec") else 0
    return own + sum(joined_rows(below.apply(k)) for k in range(below.size()))


def test_rings_do_not_repeat_the_reviews_of_busy_reviewers(spark):
    # Made-up reviews: one reviewer of 600 products meets 300 others at two each; two more review the same two products 300 times.
    rows = [("active", f"p{k}", k) for k in range(600)] + [(f"r{k}", f"p{2 * k + j}", k) for k in range(300) for j in range(2)]
    rows += [(r, p, k) for r in ("often", "oftener") for p in ("x", "y") for k in range(300)]
    links = close_reviewers(spark.createDataFrame(rows, "reviewerID string, asin string, unixReviewTime long"))
    assert {tuple(row) for row in links.collect()} == {("active", f"r{k}") for k in range(300)} | {("often", "oftener")}
    assert joined_rows(links._jdf.queryExecution().executedPlan()) < 10 * len(rows)
