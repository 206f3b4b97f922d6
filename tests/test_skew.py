"""A product with a large share of all reviews does not end up in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

# Thresholds fit for the test's few rows; the defaults suit partitions of hundreds of megabytes.
SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dominant_product_is_spread_over_tasks(spark, how):
    # Made-up reviews: one product has a third of them.
    rows = (spark.range(0, 60_000, numPartitions=12)
            .select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("p"), F.col("id") % 2000)).alias("asin"), F.xxhash64("id").alias("reviewerID")))
    products = spark.range(2000).select(F.concat(F.lit("p"), "id").alias("asin"), (F.col("id") % 7).alias("category_id"))
    if how != "left_anti":
        products = products.union(spark.createDataFrame([("hot", 1)], "asin string, category_id long"))
    before = {key: spark.conf.get(key) for key in SMALL}
    try:
        for key, value in SMALL.items():
            spark.conf.set(key, value)
        joined = rows.join(products, "asin", how)
        parts = joined.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("asin") == "hot").alias("hot")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    hot = [part.hot for part in parts if part.hot]
    assert sum(hot) == 20_000 and max(hot) < 10_000
