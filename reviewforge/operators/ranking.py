"""Top-n per group and order statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with their 1-based rank.

    A ``row_number() <= n`` filter is planned with a group limit before the
    shuffle, so each map task forwards at most ``n`` rows per group and a group
    with millions of members never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def value_at_position(df: DataFrame, value: str, position: Callable[[int], int] | int,
                      buckets: int = 1024, accuracy: int = 10000) -> tuple[int, int, Column]:
    """(n, position, value) for the ``value`` at a zero-based position when all
    rows of ``df`` are sorted by ``value`` ascending with NULLs first.

    ``position`` is an int or a function of the row count n.  The value is a
    scalar subquery, NULL when the position lies past the end.

    Exact, and without a window over the whole table: one small aggregation
    returns n and approximate quantiles that split the values into about
    ``buckets`` contiguous ranges (NULL is a range of its own); a running total
    over the per-range row counts (one row per range) finds the range holding
    the position, and only the distinct values of that range, about
    n / buckets rows at most, are ranked.
    """
    probs = [i / buckets for i in range(1, buckets)]
    # The row count and the range bounds (at most buckets - 1 values) come
    # back from one aggregation; the bounds are then used as a literal.
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(F.col(value), probs, accuracy).alias("bounds")).first()
    n = int(stats["n"])
    pos = int(position(n) if callable(position) else position)
    value_type = df.schema[value].dataType.simpleString()
    bounds = F.array(*[F.lit(b) for b in sorted(set(stats["bounds"] or []))]).cast(f"array<{value_type}>")
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.when(F.col(value).isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(bounds, lambda b: b < F.col(value))))
    counts = counts.withColumn("_bucket", bucket)
    per_bucket = counts.groupBy("_bucket").agg(F.sum("_n").alias("_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    target = starts.where((F.col("_start") <= pos) & (F.lit(pos) < F.col("_start") + F.col("_total")))
    inside = counts.join(F.broadcast(target.select("_bucket", "_start")), "_bucket")
    w = (Window.partitionBy("_bucket").orderBy(F.col(value).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    running = inside.withColumn("_upto", F.col("_start") + F.sum("_n").over(w))
    hit = running.where(F.col("_upto") > pos)
    return n, pos, hit.select(F.min_by(F.col(value), F.col("_upto"))).scalar()
