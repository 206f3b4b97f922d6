"""Checkpoint folder handling and work folders."""

from __future__ import annotations

from reviewforge.session import checkpoint_root, checkpointed, work_dir


def test_checkpoint_folder_is_stable(spark):
    first = checkpoint_root(spark)
    assert checkpoint_root(spark) == first
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(first.rstrip("/"))


def test_checkpointed_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    cut = checkpointed(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    plan = cut._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan
