"""Raw feeds to a clean warehouse: after normalising, loading and auditing,
no integrity check reports a row."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewforge.plans import audit as D
from reviewforge.plans import normalize as N
from reviewforge.plans import warehouse as WH
from reviewforge.sources import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_normalised_feeds_pass_every_audit(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    root = tempfile.mkdtemp(prefix="run-")
    written = N.write_normalized(tables.review_feed(spark, base), tables.product_meta(spark, base),
                                 root + "/clean")
    # Load the cleaned tables as a warehouse; their keys are already unique,
    # so any line numbering keeps every row.
    products = written["products"].withColumn("line_no", F.monotonically_increasing_id())
    customers = written["customers"].withColumn("line_no", F.monotonically_increasing_id())
    reviews = written["reviews"].withColumn("vote", F.col("vote").cast("string"))
    WH.load_warehouse(written["categories"], written["brands"], customers, products, [reviews],
                      root + "/wh")
    w = WH.read_warehouse(spark, root + "/wh")
    assert w.products.count() == written["products"].count()
    checks = {
        "brand_nulls": D.audit_brand_nulls(w.brands),
        "category_nulls": D.audit_category_nulls(w.categories),
        "product_nulls": D.audit_product_nulls(w.products),
        "product_orphans": D.audit_product_orphans(w.products, w.categories, w.brands),
        "product_orphans_strict": D.audit_product_orphans_strict(w.products, w.categories, w.brands),
        "customer_nulls": D.audit_customer_nulls(w.customers),
        "review_orphans": D.audit_review_orphans(w.reviews, w.customers),
    }
    found = {name: df.count() for name, df in checks.items()}
    assert found == {name: 0 for name in checks}
    violations = D.audit_warehouse(w.products, w.categories, w.brands, w.customers, root + "/violations")
    assert violations.count() == 0
