"""Mix sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words.  A document of a source whose target
is r times its words is taken floor(r) times, and once more with probability
r - floor(r).  The cube method draws these extra copies: it moves the vector of
inclusion probabilities along directions that keep the expected number of
documents and of words, until all but at most two probabilities of a block are
0 or 1.  What blocks leave over meets in fewer blocks, round after round, until
one small landing problem a source remains.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewforge.session import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and the most copies of a document.
BUDGET, MOST_COPIES = 1.5, 2.0
#: Documents of a block that one task balances at once.
BLOCK_ROWS = 2_000
_EPS = 1e-9


def word_count(text: str) -> F.Column:
    """Words of a text column, parted by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn.  ``budget``
    times all words is shared by weight.  A target stops at ``most`` times its
    source's words and the excess is shared anew among the others.  Sorted by
    source_size / weight, the sources that stop come first, so running totals find
    them without a loop; they run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(place) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    share = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = (sources.withColumn("share", share)
              .withColumn("stops", F.col("share") * F.col("weight") >= F.col("source_size") * most))
    level = F.min(F.when(~F.col("stops"), F.struct(F.col("source_size") / F.col("weight"), "share"))).over(everything)
    target = F.when(F.col("stops"), F.col("source_size") * most).otherwise(level["share"] * F.col("weight"))
    return ranked.select("source", "source_size", target.cast("double").alias("target"))


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and the sum of chance * size.

    Three units that are still open move at a time, along the one direction that
    changes neither sum, until one of them is settled; at most two stay open.
    """
    out = chance.copy()
    draws = iter(rng.random(len(out)).tolist())
    held: list[tuple[int, float, float]] = []
    for k, p, x in zip(range(len(out)), out.tolist(), size.tolist()):
        held.append((k, p, x))
        if len(held) < 3:
            continue
        (i, a, x), (j, b, y), (k, c, z) = held
        u = (y - z, z - x, x - y)
        if not any(u):
            u = (1.0, -1.0, 0.0)
        ps = (a, b, c)
        up = min((1 - q) / v if v > 0 else -q / v for q, v in zip(ps, u) if v)
        down = min(q / v if v > 0 else (q - 1) / v for q, v in zip(ps, u) if v)
        step = up if next(draws) * (up + down) < down else -down
        held = []
        for n, q, v, s in zip((i, j, k), ps, u, (x, y, z)):
            q += step * v
            if _EPS < q < 1 - _EPS:
                held.append((n, q, s))
            else:
                out[n] = round(q)
    for n, q, _ in held:
        out[n] = q
    return out


def _fly(rows: pd.DataFrame) -> pd.DataFrame:
    """Balance a block, long documents first, so that those left open are short."""
    rows = rows.sort_values(["size", "draw"], ascending=[False, True], ignore_index=True)
    rng = np.random.default_rng(abs(int(rows["draw"].iloc[0])))
    rows["chance"] = flight(rows["chance"].to_numpy(), rows["size"].to_numpy(float), rng)
    return rows


def _land(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle the last open units of a source: the choice whose words come nearest."""
    rows = _fly(rows)
    still = rows.index[(rows["chance"] > 0) & (rows["chance"] < 1)]
    want = float((rows.loc[still, "chance"] * rows.loc[still, "size"]).sum())
    best = min(range(1 << len(still)), key=lambda m: (abs(sum(
        rows.at[k, "size"] for n, k in enumerate(still) if m >> n & 1) - want), m))
    for n, k in enumerate(still):
        rows.at[k, "chance"] = float(best >> n & 1)
    return rows


def balanced_sample(units: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Settle ``chance`` of every unit of (source, row, draw, size, chance) to 0 or 1.

    ``draw`` is a hash that orders the units and seeds the draws, so reruns agree.
    Blocks are parted by it, so a large source spreads over many tasks.
    """
    schema = units.schema
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    settled, units = [units.where(~is_open)], units.where(is_open)
    while (most := units.groupBy("source").count().agg(F.max("count")).first()[0] or 0) > block_rows:
        blocks = -(-most // block_rows)
        moved = checkpointed(units.groupBy("source", F.pmod("draw", F.lit(blocks)).alias("block"))
                             .applyInPandas(lambda rows: _fly(rows)[schema.names], schema))
        settled.append(moved.where(~is_open))
        units = moved.where(is_open)
    landed = units.groupBy("source").applyInPandas(lambda rows: _land(rows)[schema.names], schema)
    return reduce(DataFrame.union, settled, landed)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                most: float = MOST_COPIES) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every document.

    ``taken`` is copies * size.  A null source is a source of its own, a null or
    empty text has size 0 and is taken zero times, repeated rows count each.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    # Equal rows are numbered, so that draws depend on what the rows are and not on how the table is split.
    same = ["doc_id", "source", "size"]
    sizes = (documents.select("doc_id", "source", word_count("text").alias("size"))
             .withColumn("copy", F.row_number().over(Window.partitionBy(*same).orderBy(F.lit(0)))))
    sizes = checkpointed(sizes.withColumn("row", F.monotonically_increasing_id()))
    targets = source_targets(sizes, weights, budget, most).withColumnRenamed("source", "_source")
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rated = checkpointed(rated.drop("_source").withColumn("base", F.floor(rate + _EPS))
                         .withColumn("chance", F.when(F.col("size") > 0, F.greatest(rate - F.floor(rate + _EPS), F.lit(0.0)))
                                     .otherwise(0.0)))
    units = rated.select("source", "row", F.xxhash64("doc_id", "source", "size", "copy").alias("draw"), "size", "chance")
    extra = balanced_sample(units).select("row", F.col("chance").alias("extra"))
    copies = F.when(F.col("size") > 0, F.col("base") + F.col("extra").cast("long")).otherwise(0)
    return (rated.join(extra, "row").withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def take_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
             most: float = MOST_COPIES) -> DataFrame:
    """The documents that the mix takes, with all their columns and ``copies``, how often it takes them.

    Rows alike in id, source and size are taken alike.  A column of that name is replaced.
    """
    taken = (mix_sources(documents, weights, budget, most).groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("source").alias("_source"))
             .agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    rows = documents.select(F.struct(*[c for c in documents.columns if c != "copies"]).alias("_row"))
    same = (F.col("_row.doc_id").eqNullSafe(F.col("_id")) & F.col("_row.source").eqNullSafe(F.col("_source"))
            & (word_count("_row.text") == F.col("_size")))
    return rows.join(taken, same).select("_row.*", F.col("_copies").alias("copies"))


def mix_sources_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
