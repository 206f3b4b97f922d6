"""Data-quality reports against reference SQL."""

from __future__ import annotations

import os

import pytest

from reviewforge.plans import quality as Q
from tests.conftest import assert_same_bag, duck, duck_rows, spark_rows

CASES = [(Q.copied_review_texts_job, Q.COPIED_REVIEW_TEXTS_SQL),
         (Q.metadata_price_conflicts_job, Q.METADATA_PRICE_CONFLICTS_SQL),
         (Q.review_bursts_job, Q.REVIEW_BURSTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = spark_rows(job(spark, base))
    assert_same_bag(got, duck_rows(duck(base), sql))


def test_bursts_by_hand(spark):
    day = 86400
    # Made-up reviews: a steady product, then a spike of 6 reviews in one day.
    rows = [("p", f"u{i}", 10 * day + i * 3 * day, 5) for i in range(8)]
    rows += [("p", f"s{i}", 40 * day + i, 5) for i in range(6)]
    rows += [("q", "x", 40 * day, 1), ("q", "y", 40 * day, 1)]
    df = spark.createDataFrame(rows, "asin string, reviewerID string, unixReviewTime bigint, overall int")
    got = [(r.asin, str(r.review_day), r.reviews) for r in Q.review_bursts(df).collect()]
    assert got == [("p", "1970-02-10", 6)]
