"""Link documents that share at least 75 of 100 distinct five-word shingles.

A document's shingles are XOR-hashed into a bit sketch: each flips one bit, so the Hamming
distance of two sketches never exceeds the number of shingles that only one of the texts
has.  Pairs whose sketches lie further apart than linked texts of their sizes can are
dropped; the shingle sets verify the rest.

Pairs are proposed by the pigeonhole principle.  A linked text lacks at most a quarter of
a document's n shingles, so of any n // 4 + 1 of them it has one.  Each document offers its
first n // 4 + 1 in an order that all documents share and that puts frequent shingles last,
so passages common to many texts propose no pairs unless most of a text is made of them.

All offers are shuffled once, as narrow rows, to find the shingles that two texts offer; these are few.

Large groups of near copies are not expanded into pairs.  All that share a shingle are first
compared with one of them; only those that remain in another component are then
compared with the others, in tiles, so that a passage common to many unlike texts spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewforge.llm.words import shingle_hashes, slices, word_hashes
from reviewforge.operators.graph import connected_components
from reviewforge.session import checkpointed, stored

SHINGLE = 5
SKETCH_BITS = 512
#: Shingles that occur so often are frequent.  Which ones count as frequent, and how many
#: of them are known, changes the cost of the join but not its result.
FREQUENT_COUNT, FREQUENT_MOST = 20, 1 << 17
#: Texts of a tile, when those that share a shingle are compared with each other.
TILE = 500
#: Bits of the map of ids whose shingle sets are compared.
BITMAP_BITS = 1 << 24
_FREQUENT = np.uint64(1 << 63)


def _shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, ends = shingle_hashes(*word_hashes(batch.column("text")), SHINGLE)
    return hashes & ~_FREQUENT, ends


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the shingles that occur more than once in some four million of a task's."""
    held: list[np.ndarray] = []

    def counts() -> pa.RecordBatch:
        values, numbers = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values[numbers > 1].view(np.int64)), pa.array(numbers[numbers > 1])],
                                          ["shingle", "n"])

    for batch in slices(batches):
        held.append(_shingles(batch)[0])
        if sum(map(len, held)) > 4_000_000:
            yield counts()
            held.clear()
    if held:
        yield counts()


def frequent_shingles(documents: DataFrame) -> np.ndarray:
    """The most frequent shingles, sorted; at most FREQUENT_MOST."""
    counts = documents.select("text").mapInArrow(_repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= FREQUENT_COUNT).orderBy(F.desc("n"), "shingle").limit(FREQUENT_MOST).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def summarise(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(id, n, rare, content, sketch, wide, offers) of every row of (id, text).

    ``n`` counts distinct shingles and ``rare`` those not frequent; texts with equal ``content``
    have the same shingles.  ``wide`` is a sketch with at least two bits a shingle, and ``sketch`` the
    same folded to SKETCH_BITS.
    """
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, ends = _shingles(batch)
            if len(frequent):
                known = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes
                hashes = np.where(known, hashes | _FREQUENT, hashes)
            columns: list[list] = [[], [], [], [], [], []]
            for start, end in zip(ends[:-1], ends[1:]):
                own = np.unique(hashes[start:end])
                n, rare = len(own), int(np.searchsorted(own, _FREQUENT))
                size = max(SKETCH_BITS, 1 << (2 * n - 1).bit_length()) if n else SKETCH_BITS
                bits = np.bincount((own % np.uint64(size)).astype(np.int64), minlength=size) & 1
                wide = np.packbits(bits.astype(np.uint8)).view(np.int64)
                plain = own & ~_FREQUENT
                content = [n, int(np.bitwise_xor.reduce(plain).view(np.int64)), int(plain.sum(dtype=np.uint64).view(np.int64))] if n else [0]
                short = np.bitwise_xor.reduce(wide.reshape(-1, SKETCH_BITS // 64), axis=0)
                for column, value in zip(columns, (n, rare, content, short, wide, own[:n // 4 + 1].view(np.int64))):
                    column.append(value)
            lists = [pa.array(values, pa.list_(pa.int64())) for values in columns[2:]]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              *lists], ["id", "n", "rare", "content", "sketch", "wide", "offers"])

    return documents.mapInArrow(summary, 
        "id long, n long, rare long, content array<long>, sketch array<long>, wide array<long>, offers array<long>")


def id_bitmap(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bit of every id's hash set."""
    bit = F.pmod(F.hash("id"), F.lit(BITMAP_BITS)).cast("long")
    rows = (ids.select((bit / 64).cast("int").alias("word"), (bit % 64).cast("int").alias("at"))
            .groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).alias("bits")).toArrow())
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out


def shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, shingles): the distinct shingle hashes of the rows of (id, text) with one of the ids,
    and of some others: a bitmap of the ids picks the rows, which spares a shuffle of all texts.
    """
    bitmap = id_bitmap(ids)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            wanted = (bitmap[bit // 64] >> (bit % 64)) & 1 == 1
            for part in slices(iter([batch.filter(pa.array(wanted))])):
                hashes, ends = _shingles(part)
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    bit = F.pmod(F.hash("id"), F.lit(BITMAP_BITS)).cast("long").alias("bit")
    return documents.select("id", "text", bit).mapInArrow(distinct, "id long, shingles array<long>")


def _linked(near: DataFrame, summaries: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b, n_a, n_b) that share enough shingles.

    Wide sketches judge them first.  Sizes of a pair are alike, so one of its sketches is at most
    twice as wide as the other and is folded to fit.
    """
    width = F.least(F.size("wide_a"), F.size("wide_b"))
    fitting = [F.when(F.size(wide) > width, F.zip_with(F.slice(wide, 1, width), F.slice(wide, width + 1, width), lambda x, y: x.bitwiseXOR(y)))
               .otherwise(F.col(wide)) for wide in ("wide_a", "wide_b")]
    apart = F.aggregate(F.zip_with(*fitting, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    for side in "ab":
        near = near.join(summaries.select(F.col("id").alias(side), F.col("wide").alias(f"wide_{side}")), side)
    near = checkpointed(near.where(7 * apart <= F.col("n_a") + F.col("n_b")).select("a", "b").distinct())
    sets = checkpointed(shingle_sets(texts, near.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    both = (near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return checkpointed(both.where(100 * shared >= 75 * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _may_link(a: str, b: str) -> F.Column:
    """Whether two texts that offer the same shingle can be linked.

    Linked texts have similar sizes, and at most a seventh of the sum of their sizes are shingles
    that only one of them has.  Those offered before the first common one are such, and each
    bit in which their sketches differ stands for one.
    """
    n_a, n_b, place_a, place_b = (F.col(f"{name}_{side}") for name in ("n", "place") for side in (a, b))
    apart = reduce(add, (F.bit_count(F.col(f"sketch_{a}")[k].bitwiseXOR(F.col(f"sketch_{b}")[k])) for k in range(SKETCH_BITS // 64)))
    return ((4 * F.least(n_a, n_b) >= 3 * F.greatest(n_a, n_b)) & (7 * (place_a + place_b) <= n_a + n_b) & (7 * apart <= n_a + n_b))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    ``component_id`` is the least doc_id that links lead to, the own one included.  Null and
    empty texts have no shingles and no links.  Rows that share an id are one node of the graph;
    rows without an id stand alone with a null component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    every = stored(summarise(texts, frequent_shingles(texts)), "summaries")
    filled = every.where("n > 0 and id is not null")
    copies = filled.groupBy("content").agg(F.min("id").alias("first"))
    copies = checkpointed(filled.join(copies, "content").select("id", "first"))
    summaries = filled.join(copies.where("id = first").select("id").distinct(), "id", "left_semi")

    offers = summaries.select("id", F.posexplode("offers").alias("place", "shingle"))
    times = F.count("*").over(Window.partitionBy("shingle"))
    shared = stored(offers.withColumn("times", times).where("times > 1"), "shared-shingles")
    # Only what the texts of shared shingles need is joined from here on.
    sketches = checkpointed(summaries.select("id", "n", "rare", "sketch").join(shared.select("id").distinct(), "id", "left_semi"))
    offers = shared.join(sketches.select("id", "n", "rare"), "id")
    # The most typical text of those that share a shingle has the fewest rare ones.
    hubs = (offers.groupBy("shingle").agg(F.min(F.struct("rare", "id", "n", "place")).alias("hub"))
            .select("shingle", *(F.col(f"hub.{name}").alias(f"{name}_hub") for name in ("id", "n", "place"))))
    sketches = sketches.select("id", "sketch")
    sides = ("id", "n", "place", "sketch")
    offers = (offers.join(hubs, "shingle").join(sketches, "id").join(sketches.toDF("id_hub", "sketch_hub"), "id_hub")
              .select("shingle", "times", *(F.col(name).alias(f"{name}_a") for name in sides), *(f"{name}_hub" for name in sides)))
    first = (offers.where((F.col("id_a") != F.col("id_hub")) & _may_link("hub", "a"))
             .select(F.col("id_hub").alias("a"), F.col("id_a").alias("b"), F.col("n_hub").alias("n_a"), F.col("n_a").alias("n_b")).distinct())
    links = _linked(first, summaries, texts)

    found = connected_components(links, "a", "b")
    parts = [found.select(F.col("node").alias(f"id_{side}"), F.col("component_id").alias(f"part_{side}")) for side in ("a", "hub")]
    rows = checkpointed(offers.join(parts[0], "id_a", "left").join(parts[1], "id_hub", "left").select(
        "shingle", F.ceil(F.col("times") / TILE).alias("tiles"), *(f"{name}_a" for name in sides), F.coalesce("part_a", "id_a").alias("part_a"), F.coalesce("part_hub", "id_hub").alias("part_hub")))
    others = rows.select("shingle", F.explode(F.sequence(F.lit(1).cast("long"), "tiles")).alias("tile"),
                         *(F.col(f"{name}_a").alias(f"{name}_b") for name in (*sides, "part")))
    apart = rows.where("part_a <> part_hub").withColumn("tile", F.pmod(F.xxhash64("id_a"), F.col("tiles")) + 1)
    second = (apart.join(others, ["shingle", "tile"])
              .where((F.col("part_a") != F.col("part_b")) & ((F.col("part_b") == F.col("part_hub")) | (F.col("id_a") < F.col("id_b")))
                     & _may_link("a", "b"))
              .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "n_a", "n_b").distinct())
    links = links.union(_linked(second, summaries, texts)).union(copies.select("id", "first"))
    found = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    return every.join(found, "id", "left").select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                                                  F.coalesce("component_id", "id").alias("component_id"))


def keep_first(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id, with all columns."""
    others = near_duplicates(documents).where("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
