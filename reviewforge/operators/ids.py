"""Dense integer ids for the distinct values of one or more columns.

A global ``row_number()`` over all distinct values runs in a single task.
Here the distinct values are hashed into a fixed number of buckets, numbered
inside each bucket in parallel, and shifted by the sizes of the buckets
before them.  The per-bucket size table has exactly ``buckets`` rows, so
broadcasting it is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(df: DataFrame, columns: Sequence[str], id_col: str, buckets: int = 1024) -> DataFrame:
    """Distinct rows of ``columns`` with ids 0..n-1 in ``id_col``.

    NULL is a value like any other.  Which value gets which id depends only on
    the values and ``buckets``, not on partitioning, settings or row order.
    """
    columns = list(columns)
    values = df.select(*columns).distinct()
    keyed = values.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    in_bucket = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in columns])
    ranked = keyed.withColumn("_rank", F.row_number().over(in_bucket) - 1)
    sizes = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .select(*columns, (F.col("_offset") + F.col("_rank")).cast("bigint").alias(id_col)))


def ordered_ids(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Distinct rows of ``columns`` numbered 0..n-1 in ascending (byte) order.

    This uses one global window, so it is meant for small domains such as the
    set of feed files.
    """
    columns = list(columns)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in columns])
    return (df.select(*columns).distinct()
            .select(*columns, (F.row_number().over(w) - 1).cast("bigint").alias(id_col)))
