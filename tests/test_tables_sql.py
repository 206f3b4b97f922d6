"""Audits, cleaners, feed reports and summaries against reference SQL."""

from __future__ import annotations

import os

import pytest

from reviewforge.plans import audit as D
from reviewforge.plans import cleaning as C
from reviewforge.plans import feeds as FD
from reviewforge.plans import summaries as S
from tests.conftest import assert_same_bag, duck, duck_rows, spark_rows

CASES = [
    (D.audit_brand_nulls_job, D.AUDIT_BRAND_NULLS_SQL),
    (D.audit_category_nulls_job, D.AUDIT_CATEGORY_NULLS_SQL),
    (D.audit_product_nulls_job, D.AUDIT_PRODUCT_NULLS_SQL),
    (D.audit_product_orphans_job, D.AUDIT_PRODUCT_ORPHANS_SQL),
    (D.audit_product_orphans_strict_job, D.AUDIT_PRODUCT_ORPHANS_STRICT_SQL),
    (D.audit_customer_nulls_job, D.AUDIT_CUSTOMER_NULLS_SQL),
    (D.audit_review_orphans_job, D.AUDIT_REVIEW_ORPHANS_SQL),
    (D.audit_review_orphans_strict_job, D.AUDIT_REVIEW_ORPHANS_STRICT_SQL),
    (C.dedupe_customers_first_job, C.DEDUPE_CUSTOMERS_FIRST_SQL),
    (C.dedupe_products_first_job, C.DEDUPE_PRODUCTS_FIRST_SQL),
    (C.filter_nonempty_metadata_job, C.FILTER_NONEMPTY_METADATA_SQL),
    (C.sanitize_review_text_job, C.SANITIZE_REVIEW_TEXT_SQL),
    (C.parse_vote_counts_job, C.PARSE_VOTE_COUNTS_SQL),
    (C.parse_metadata_prices_job, C.PARSE_METADATA_PRICES_SQL),
    (FD.select_review_files_job, FD.SELECT_REVIEW_FILES_SQL),
    (FD.late_review_report_job, FD.LATE_REVIEW_REPORT_SQL),
    (FD.duplicate_review_report_job, FD.DUPLICATE_REVIEW_REPORT_SQL),
    (FD.merge_review_sources_job, FD.MERGE_REVIEW_SOURCES_SQL),
    (S.product_review_summary_job, S.PRODUCT_REVIEW_SUMMARY_SQL),
    (S.reviewer_profile_job, S.REVIEWER_PROFILE_SQL),
    (S.category_overview_job, S.CATEGORY_OVERVIEW_SQL),
    (S.monthly_rating_trend_job, S.MONTHLY_RATING_TREND_SQL),
    (S.brand_scorecard_job, S.BRAND_SCORECARD_SQL),
    (S.legacy_marketplace_summary_job, S.LEGACY_MARKETPLACE_SUMMARY_SQL),
    (S.helpful_reviewers_job, S.HELPFUL_REVIEWERS_SQL),
    (S.brand_rating_trend_job, S.BRAND_RATING_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = spark_rows(job(spark, base))
    want = duck_rows(duck(base), sql)
    assert_same_bag(got, want)
