"""Link near-duplicate embeddings by int8 tile products with rigorous error bounds.

Equal vectors of a label are compared once.  The others are dealt into blocks, and every
pair of blocks of a label is one tile.  In a tile, vectors are scaled to length 1 and
rounded to int8; the length of each vector's rounding error bounds how far the product of
two rounded vectors can be off.  Pairs whose bounds lie on either side of the threshold are
computed again in double precision.  A tile returns the number of links and the least linked
vector of each of its rows, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.operators.graph import connected_components
from reviewforge.session import checkpointed

THRESHOLD = 0.93
#: Vectors of a block; a tile compares two blocks.
BLOCK = 2048
#: Allows for rounding in double precision.
_SLACK = 1e-9


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rounded, scale, error) of rows of length 1: whole numbers from -127 to 127, the step
    between them, and the length of what rounding took away."""
    scale = np.abs(units).max(axis=1) / 127
    rounded = np.rint(units / scale[:, None])
    error = np.linalg.norm(units - rounded * scale[:, None], axis=1)
    return rounded.astype(np.int8), scale, error


def linked_pairs(units: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs from left x right with a cosine of ``threshold`` or more."""
    rounded, scale, error = quantise(units)
    # Sums of int8 products are whole numbers, which float32 holds exactly below 2 ** 24.
    exact = np.float32 if 127 * 127 * units.shape[1] < 1 << 24 else np.float64
    columns, found = rounded[right].T.astype(exact), []
    for start in range(0, len(left), 256):
        rows = left[start:start + 256]
        near = (rounded[rows].astype(exact) @ columns) * np.outer(scale[rows], scale[right])
        e, f = error[rows][:, None], error[right][None, :]
        bound = e + f + 3 * e * f + _SLACK
        i, j = np.nonzero(near + bound >= threshold)
        sure = near[i, j] - bound[i, j] >= threshold
        for part in np.array_split(np.flatnonzero(~sure), 1 + (~sure).sum() // 50_000):
            sure[part] = np.einsum("ij,ij->i", units[rows[i[part]]], units[right[j[part]]]) >= threshold
        found.append((rows[i[sure]], right[j[sure]]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _tile(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    rows = rows.sort_values("vec_id", ignore_index=True)
    units = np.stack(rows["embedding"].to_numpy()).astype(float)
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    low = rows["block"].to_numpy() == rows["low"].iloc[0]
    same = rows["low"].iloc[0] == rows["high"].iloc[0]
    a, b = linked_pairs(units, np.flatnonzero(low), np.flatnonzero(low if same else ~low), threshold)
    if same:
        a, b = a[a < b], b[a < b]
    copies = rows["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    least, before = np.arange(len(rows)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
    ids = rows["vec_id"].to_numpy()
    return pd.DataFrame({"vec_id": ids, "links": links.astype(np.int64), "least": ids[least]})[links > 0]


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors are compared if their labels are equal and not null and they have as many
    components.  Null, empty and zero vectors, and those with null or non-finite
    components, have no links.  ``component_id`` is the least vec_id that links lead to.
    Rows that share an id are one node; rows without an id have no links.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    same = ["label", "embedding"]
    first = vectors.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies"))
    first = checkpointed(first.withColumn("size", F.size("embedding")))
    groups = (first.groupBy("label", "size").count()
              .select("label", "size", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own, other = F.col("block"), F.col("other")
    dealt = (first.join(groups, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "size", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "block",
                     F.col("first").alias("vec_id"), "copies", F.col("embedding").cast("array<double>").alias("embedding")))
    tiles = checkpointed(dealt.groupBy("label", "size", "low", "high").applyInPandas(
        lambda rows: _tile(rows, threshold), "vec_id long, links long, least long"))
    links = tiles.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    members = checkpointed(vectors.join(first.drop("size"), same).select("vec_id", "first", "copies").distinct())
    counts = (members.join(links, "first", "left").groupBy("vec_id")
              .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    edges = tiles.select("vec_id", F.col("least").alias("other")).union(members.select("vec_id", "first"))
    parts = connected_components(edges, "vec_id", "other").withColumnRenamed("node", "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return (embeddings.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left").join(parts, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    component.eqNullSafe(F.col("vec_id")).alias("kept")))


def near_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """The links and group of every embedding."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
