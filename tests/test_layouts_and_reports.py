"""File layouts, long chains in graphs, and reports checked by value."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from reviewforge.operators import graph
from reviewforge.plans import audit, feeds, layout, normalize
from reviewforge.session import checkpoint_root
from reviewforge.sources import tables
from reviewforge.sources.feeds import read_review_lines
from tests.conftest import STAGED_TABLES, assert_same_bag, duck, duck_rows, spark_rows


def test_bucketed_table_has_one_file_a_bucket(spark, sf001, tmp_path):
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(setting)
    layout.bucketed_review_lookup(tables.review_fact(spark, sf001).repartition(10), f"{tmp_path}/b", buckets=16).count()
    assert len(glob.glob(f"{tmp_path}/b/*.parquet")) <= 16 and spark.conf.get(setting) == before


def test_tied_prices_spread_over_files(spark, tmp_path):
    products = spark.range(4000).selectExpr("cast(id as string) asin", "9.99D price")
    layout.write_price_clustered(products, f"{tmp_path}/p", partitions=8)
    assert len(glob.glob(f"{tmp_path}/p/*.parquet")) == 8


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    step = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda edges: rounds.append(1) or step(edges))
    chain = spark.createDataFrame([(f"r{k:03}", f"p{k + d}") for k in range(64) for d in (0, 1)], "reviewerID string, asin string")
    found = graph.bipartite_components(chain, chain, "reviewerID", "asin").collect()
    assert len(found) == 64 and {r.component_id for r in found} == {"r000"} and len(rounds) <= 10


def test_files_of_one_name_are_numbered_apart(spark, tmp_path):
    for folder in "ab":
        os.makedirs(f"{tmp_path}/in/{folder}")
        with open(f"{tmp_path}/in/{folder}/Books.json", "w") as out:
            out.writelines(json.dumps({"asin": f"{folder}{k}"}) + "\n" for k in range(3))
    got = {(r.asin, r.line_no) for r in read_review_lines(spark, f"{tmp_path}/in/*").collect()}
    assert got == {(f"{folder}{k}", k + 1) for folder in "ab" for k in range(3)}


def test_cluster_needs_a_shared_checkpoint_folder():
    session = MagicMock()
    session.sparkContext.master = "spark://host:7077"
    session.sparkContext.getConf().get.return_value = None
    session.sparkContext._jsc.sc().getCheckpointDir().isDefined.return_value = False
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_catalog_lists_every_table(spark, sf001):
    got = {r.table_name: (r.column_names, r.row_count) for r in feeds.catalog_summary_job(spark, sf001).collect()}
    files = {name: pq.ParquetFile(os.path.join(sf001, f"{name}.parquet")) for name in STAGED_TABLES}
    assert got == {name: (file.schema_arrow.names, file.metadata.num_rows) for name, file in files.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prices_from_raw_feeds(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(base)
    for name, sql in (("p", normalize.CLEAN_PRODUCTS_BY_BRAND_NAME_SQL), ("r", normalize.CLEAN_REVIEWS_SQL), ("c", normalize.CLEAN_CATEGORIES_SQL)):
        con.execute(f"CREATE TABLE {name} AS {sql}")
    reviewed, names, top = Counter(a for a, in con.execute("SELECT asin FROM r").fetchall()), dict(con.execute("FROM c").fetchall()), {}
    for asin, category, price in con.execute("SELECT asin, category_id, price FROM p").fetchall():
        if reviewed[asin]:
            top.setdefault(category, []).append((-reviewed[asin], asin, price))
    prices = {}
    for category, rows in top.items():
        prices.setdefault(names[category], []).extend(price for _, _, price in sorted(rows)[:5])
    assert_same_bag(spark_rows(normalize.feed_top_reviewed_price_job(spark, base)), [(k, sum(v) / len(v)) for k, v in prices.items()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_records_every_violation(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    checks = {"audit_brand_nulls": audit.AUDIT_BRAND_NULLS_SQL, "audit_category_nulls": audit.AUDIT_CATEGORY_NULLS_SQL,
              "audit_product_nulls": audit.AUDIT_PRODUCT_NULLS_SQL, "audit_product_orphans": audit.AUDIT_PRODUCT_ORPHANS_SQL,
              "audit_customer_nulls": audit.AUDIT_CUSTOMER_NULLS_SQL}
    want = Counter()
    for name, sql in checks.items():
        found = duck(base).execute(sql)
        columns = [c[0] for c in found.description]
        want.update((name, tuple(sorted((c, v) for c, v in zip(columns, row) if v is not None))) for row in found.fetchall())
    got = Counter((r.check_name, tuple(sorted((k, v) for k, v in json.loads(r.record).items() if v is not None)))
                  for r in audit.audit_warehouse_job(spark, base).collect())
    assert want and got == want


def test_cleaning_shuffles_review_text_once(spark, sf0001):
    cleaned = normalize.clean_reviews_job(spark, sf0001)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "reviewText" in line]
    assert len(exchanges) == 1, plan
    assert cleaned.count() == len(duck_rows(duck(sf0001), normalize.CLEAN_REVIEWS_SQL))
