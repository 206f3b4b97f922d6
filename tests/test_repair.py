"""Repaired tables pass the audits, and no row is lost on the way."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from reviewforge.plans import audit
from reviewforge.plans.repair import repair_warehouse
from reviewforge.plans.staged import Warehouse, staged_warehouse

TABLES = ["brands", "categories", "customers", "products", "reviews"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_tables_pass_every_audit(spark, tmp_path, scale):
    before = staged_warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    rejected = repair_warehouse(before, f"{tmp_path}/repaired")
    kept = {name: spark.read.parquet(f"{tmp_path}/repaired/{name}") for name in TABLES}
    counts = Counter(row.table_name for row in rejected.select("table_name").collect())
    for name in TABLES:
        assert kept[name].count() + counts[name] == getattr(before, name).count() and kept[name].columns == getattr(before, name).columns
    assert audit.audit_brand_nulls(kept["brands"]).isEmpty() and audit.audit_category_nulls(kept["categories"]).isEmpty()
    assert audit.audit_product_nulls(kept["products"]).isEmpty() and audit.audit_customer_nulls(kept["customers"]).isEmpty()
    assert audit.audit_product_orphans(kept["products"], kept["categories"], kept["brands"]).isEmpty()
    assert audit.audit_review_orphans_strict(kept["reviews"], kept["customers"]).isEmpty()


def test_rejects_cascade(spark, tmp_path):
    warehouse = Warehouse(
        reviews=spark.createDataFrame([("p1", "ann", 5), ("p2", "ann", 4), ("p3", "bob", 3), ("p1", "bob", 2), (None, None, 1), ("p1", "ann", 5)],
                                      "asin string, reviewerID string, overall int"),
        products=spark.createDataFrame([("p1", 1, None), ("p2", 2, 7), ("p3", 1, 8), ("p4", None, 99)], "asin string, category_id long, brand_id long"),
        categories=spark.createDataFrame([(1, "toys"), (2, None)], "category_id long, category string"),
        brands=spark.createDataFrame([("acme", 7), (None, 8)], "brand_name string, brand_id long"),
        customers=spark.createDataFrame([("ann", "Ann"), (None, "Nobody")], "reviewerID string, reviewerName string"))
    rejected = repair_warehouse(warehouse, f"{tmp_path}/out").collect()
    assert Counter((r.table_name, r.reason) for r in rejected) == {
        ("brands", "missing_value"): 1, ("categories", "missing_value"): 1, ("customers", "missing_value"): 1, ("products", "unknown_category"): 1,
        ("products", "unknown_brand"): 1, ("products", "missing_value"): 1, ("reviews", "unknown_product"): 3, ("reviews", "unknown_customer"): 1}
    assert [json.loads(r.record) for r in rejected if r.reason == "unknown_customer"] == [{"asin": "p1", "reviewerID": "bob", "overall": 2}]
