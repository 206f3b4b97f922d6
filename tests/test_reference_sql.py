"""Jobs against their reference SQL, on the tables and on a copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from reviewforge.plans import audit, combined, feeds, history, layout, recommend, repair, review_words, summaries
from tests.conftest import assert_same_bag, duck, duck_rows, spark_rows

JOBS = {
    audit.audit_summary_job: audit.AUDIT_SUMMARY_SQL,
    combined.build_combined_warehouse_job: combined.BUILD_COMBINED_WAREHOUSE_SQL,
    feeds.compare_review_sources_job: feeds.COMPARE_REVIEW_SOURCES_SQL,
    history.review_history_features_job: history.REVIEW_HISTORY_FEATURES_SQL,
    history.reviewer_retention_job: history.REVIEWER_RETENTION_SQL,
    layout.brand_price_lookup_job: layout.BRAND_PRICE_LOOKUP_SQL,
    recommend.frequently_reviewed_together_job: recommend.FREQUENTLY_REVIEWED_TOGETHER_SQL,
    repair.repair_warehouse_job: repair.REPAIR_WAREHOUSE_SQL,
    review_words.complaint_words_job: review_words.COMPLAINT_WORDS_SQL,
    review_words.search_reviews_job: review_words.SEARCH_REVIEWS_SQL,
    summaries.review_cube_job: summaries.REVIEW_CUBE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_job_equals_reference_sql(spark, job, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = spark_rows(job(spark, base))
    assert rows
    assert_same_bag(rows, duck_rows(duck(base), JOBS[job]))
