"""Mergeable sketches for cheap approximate answers.

* Distinct counts: HyperLogLog sketches (``hll_sketch_agg``) built per fine
  key before a join and merged (``hll_union_agg``) per coarse key after it,
  so the join moves one small sketch per key instead of every row.
* Heavy hitters: a Misra-Gries summary with ``counters`` slots per partition
  (``mapInPandas``), merged by summing.  Every estimate undercounts by at most
  N / (counters + 1) over the whole input, so thresholds can be set to catch
  every item above a share without admitting items far below it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to run the per-partition summaries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    """One Misra-Gries decrement: subtract the (counters+1)-th largest count
    from every counter and keep the positive ones."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries(df: DataFrame, column: str, counters: int = 2000) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``column`` merged by summing:
    (value, est_count) with est_count <= true count <= est_count + N/(counters+1).
    NULL values are not counted."""
    value_type = df.schema[column].dataType
    schema = T.StructType([T.StructField(column, value_type), T.StructField("est_count", T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            vc = batch[column].dropna().value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > 4 * counters:
                counts = _prune(counts, counters)
        counts = _prune(counts, counters)
        if len(counts):
            yield pd.DataFrame({column: counts.index.to_numpy(), "est_count": counts.to_numpy(dtype="int64")})

    summaries = df.select(column).mapInPandas(summarise, schema)
    return summaries.groupBy(column).agg(F.sum("est_count").cast("bigint").alias("est_count"))


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows (NULLs
    included in the total), with estimated counts.

    Reports every value with true count >= min_share * N, and none below
    min_share * N - N / (counters + 1); estimates are within N/(counters+1).
    """
    total = df.select(F.count(F.lit(1))).scalar()
    summary = misra_gries(df, column, counters)
    slack = F.lit(1.0 / (counters + 1))
    return summary.where(F.col("est_count") >= total * (F.lit(min_share) - slack))


def approx_distinct_by(df: DataFrame, fine: str, value: str, lg_k: int = 14) -> DataFrame:
    """Per ``fine`` key: an HLL sketch of the distinct ``value``s (binary)."""
    return df.groupBy(fine).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))


def merged_estimate(sketches: DataFrame, coarse: str) -> DataFrame:
    """Merge HLL sketches per ``coarse`` key and estimate the distinct count."""
    merged = sketches.groupBy(coarse).agg(F.hll_union_agg(F.col("sketch"), True).alias("sketch"))
    return merged.select(coarse, F.hll_sketch_estimate("sketch").cast("double").alias("estimate"))
