"""Score texts with a smoothed n-gram model, a backoff automaton held as a table.

The model spells a text: its lower-cased words, a space between them, and an end sign.
States are the contexts of up to ORDER - 1 bytes, arcs the bytes seen after them.  An arc's
discounted probability is interpolated with that of the state's context less the oldest byte;
a byte not seen there takes this failure arc alone.

Every training text is counted, and every context and arc counted is kept, so the model
grows with the corpus.  Its arcs are rows of a table, split by context.  The most frequent
arcs, a bounded table, are looked up in the tasks; all others are joined by a shuffle.  The
same is done for the exact word counts of the unigram base score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.llm.words import NON_SPACE, mix, row_of, slices, text_bytes, word_hashes
from reviewforge.session import checkpointed, work_dir

#: Bytes of an n-gram, 7 at most.
ORDER = 7
DISCOUNT = 0.7
#: Words from this share of all upwards, at most 1 / WORD_SHARE, are looked up in the tasks.
WORD_SHARE = 1 / (1 << 20)
#: The same for arcs.  The shares change the cost of scoring but not its result.
ARC_SHARE = 1 / (1 << 24)
#: Orders up to this one have at most 256 ** NEAR arcs and are held in memory; longer
#: contexts are split by their latest NEAR bytes.
NEAR = 3
END, _SPACE = 10, 32

_SIGN = np.arange(256, dtype=np.uint8)
_SIGN[65:91] += 32
_SIGN[0] = 1
_SIGN[~NON_SPACE] = _SPACE


def spelled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The signs of all texts, each closed by END, and row offsets."""
    data, offsets = text_bytes(column)
    word = NON_SPACE[data]
    # A space stands before every word but a text's first.
    after = np.empty(len(data), bool)
    after[1:] = word[1:] & ~word[:-1]
    after[:1] = False
    starts = offsets[:-1][offsets[:-1] < len(data)]
    after[starts] = False
    before = np.concatenate([[0], np.cumsum(word)])
    words_before = before[offsets[row_of(offsets)]] if len(data) else before[:0]
    after &= before[:-1] > words_before
    keep = word.copy()
    keep[:-1] |= after[1:]
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    signs = np.insert(_SIGN[data[keep]], ends[1:], END)
    return signs, ends + np.arange(len(offsets))


def packed_grams(signs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every sign, itself in the lowest byte and those before it above; END stands before the first."""
    grams = signs.astype(np.uint64)
    for back in (1, 2, 4):
        grams[back:] |= grams[:-back] << np.uint64(8 * back)
    grams &= np.uint64(_low_bytes(ORDER))
    for place in range(ORDER - 1):
        at = offsets[:-1][np.diff(offsets) > place] + place
        grams[at] = grams[at] & np.uint64(_low_bytes(place + 1)) | np.uint64(END << 8 * (place + 1))
    return grams


def _low_bytes(count: int) -> int:
    return (1 << 8 * count) - 1


def interpolated(grams: np.ndarray, counts: np.ndarray, lower: np.ndarray, order: int) -> np.ndarray:
    """The probability of each gram's last byte after the ``order`` - 1 before it.

    ``lower`` has it for one byte less.  All grams that share such a context must be given.
    """
    arcs, arc = np.unique(grams & _low_bytes(order), return_inverse=True)
    times = np.bincount(arc, counts, len(arcs))
    contexts, context = np.unique(arcs >> 8, return_inverse=True)
    totals = np.bincount(context, times, len(contexts))[context]
    followers = np.bincount(context, times > 0, len(contexts))[context]
    seen = (totals > 0) & (arcs >> 8 * (order - 1) > 0)
    totals = np.maximum(totals, 1)
    own = np.where(seen, np.maximum(times - DISCOUNT, 0) / totals, 0)
    return own[arc] + np.where(seen, DISCOUNT * followers / totals, 1)[arc] * lower


class FrequentArcs:
    """A hash table of fixed size from grams to values; grams without a free slot are left out.

    Of grams that meet in a slot the last one given stays, so the most frequent ones come last.
    """

    SLOTS_LOG = 22
    _FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)

    def __init__(self, grams: np.ndarray, values: np.ndarray) -> None:
        self.grams, self.values = np.zeros(1 << self.SLOTS_LOG, np.uint64), np.zeros(1 << self.SLOTS_LOG)
        for factor in self._FACTORS:
            slots = self._slots(grams, factor)
            free = self.grams[slots] == 0
            self.grams[slots[free]], self.values[slots[free]] = grams[free], values[free]
            left = self.grams[slots] != grams
            grams, values = grams[left], values[left]

    def _slots(self, grams: np.ndarray, factor: int) -> np.ndarray:
        return (mix(grams * np.uint64(factor)) >> np.uint64(64 - self.SLOTS_LOG)).astype(np.int64)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of every gram, 0 for those left out, and the places of these."""
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        for factor in self._FACTORS:
            slots = self._slots(grams[left], factor)
            found = self.grams[slots] == grams[left]
            out[left[found]] = self.values[slots[found]]
            left = left[~found]
        return out, left


def is_held_out(doc_id: F.Column) -> F.Column:
    """True for the fifth of all ids that the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def _tally(values: np.ndarray) -> pa.RecordBatch:
    found, times = np.unique(values, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["key", "n"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield _tally(packed_grams(*spelled(batch.column("text"))))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield _tally(word_hashes(batch.column("text"))[0])


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.Table]:
    """Join sorted batches to tables of about ``size`` rows that never part equal values of a column."""
    held, rows, enough = [], 0, size
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= enough:
            table = pa.Table.from_batches(held)
            values = table[column].to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), rows - cut
            enough = max(size, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, read from Parquet files, which take less room than a checkpoint."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def count_arcs(training: DataFrame) -> DataFrame:
    """(key, n) for every n-gram of the texts."""
    return _stored(training.select("text").mapInArrow(_count_grams, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "arcs")


def weigh_arcs(grams: DataFrame) -> DataFrame:
    """(key, n, value) for every row of (key, n), the n-grams of the training texts and any others with a
    count of 0: the log10 probability of its last byte."""
    short = grams.groupBy(F.col("key").bitwiseAND(_low_bytes(NEAR)).alias("key")).agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    known, counts = short["key"].to_numpy(), short["n"].to_numpy()
    signs = np.bincount(known & 255, counts, 256) + 0.5
    chance = (signs / signs.sum())[known & 255]
    for order in range(2, NEAR + 1):
        chance = interpolated(known, counts, chance, order)
    shared = grams.sparkSession.sparkContext.broadcast((known, chance))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chance = shared.value
        for table in _whole_groups(batches, "near"):
            keys, counts = table["key"].to_numpy(), table["n"].to_numpy()
            chances = chance[np.searchsorted(known, keys & _low_bytes(NEAR))]
            for order in range(NEAR + 1, ORDER + 1):
                chances = interpolated(keys, counts, chances, order)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts), pa.array(np.log10(chances))], ["key", "n", "value"])

    near = F.shiftright("key", 8).bitwiseAND(_low_bytes(NEAR)).alias("near")
    return (grams.select("key", "n", near).repartition("near").sortWithinPartitions("near")
            .mapInArrow(value, "key long, n long, value double"))


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of (doc_id, text) with models learnt from ``training``.

    (doc_id, n_tokens, n_known, train_tokens, base_score, score): tokens are words and one end a text;
    ``n_known`` of them occur in training.  ``base_score`` is the log10 probability under unigrams with 0.5
    added to every count, ``score`` that of the automaton.  A null or empty text is an end
    alone; repeated rows are scored alike.  Without training rows all signs are equally likely.
    """
    spark = documents.sparkSession
    counts = checkpointed(training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    total, distinct = words + ends, distinct + (ends > 0)
    scale = total + 0.5 * (distinct + 1)
    top = counts.where(F.col("n") >= WORD_SHARE * words).toArrow()
    order = np.argsort(top["word"].to_numpy())
    frequent, times = top["word"].to_numpy()[order], top["n"].to_numpy()[order]
    arcs = count_arcs(training)
    signs = arcs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = weigh_arcs(arcs).where(F.col("n") >= ARC_SHARE * signs).toArrow().sort_by("n")
    common = FrequentArcs(common["key"].to_numpy().view(np.uint64), common["value"].to_numpy())
    shared = spark.sparkContext.broadcast((common.grams, common.values, frequent, np.log10((times + 0.5) / scale)))
    end_score = float(np.log10((ends + 0.5) / scale))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = object.__new__(FrequentArcs)
        common.grams, common.values, frequent, worth = shared.value
        for batch in slices(batches, size=1 << 20):
            hashes, offsets = word_hashes(batch.column("text"))
            hashes, rows = hashes.view(np.int64), row_of(offsets)
            place = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
            known = frequent[place] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            base = np.bincount(rows[known], worth[place[known]], batch.num_rows) + end_score
            rest = np.concatenate([[0], np.cumsum(~known)])[offsets]
            signs, bounds = spelled(batch.column("text"))
            grams = packed_grams(signs, bounds)
            values, left = common.look_up(grams)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets) + 1), pa.array(np.diff(offsets) - np.diff(rest) + (ends > 0)), pa.array(base),
                 pa.array(np.add.reduceat(values, bounds[:-1])),
                 pa.ListArray.from_arrays(rest.astype(np.int32), hashes[~known]),
                 pa.ListArray.from_arrays(np.searchsorted(left, bounds).astype(np.int32), grams[left].view(np.int64))],
                ["doc_id", "n_tokens", "known", "base", "score", "rest", "arcs"])

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, known long, base double, score double, rest array<long>, arcs array<long>")
    scored = _stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rest = (scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("more"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / scale)).alias("rest_score")))
    rare = scored.select("row", F.explode("arcs").alias("key"))
    arcs = weigh_arcs(_stored(arcs.union(rare.select("key", F.lit(0).cast("long"))).groupBy("key").agg(F.sum("n").alias("n")), "arcs"))
    rare = (rare.join(arcs.select("key", "value"), "key").groupBy("row")
            .agg(F.sum("value").alias("rare_score")))
    return (scored.drop("rest", "arcs").join(rest, "row", "left").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rest_score", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))


def score_texts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents; a fifth of them is held out from training."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"))
    scored = score_texts(documents, documents.where(~held_out))
    return scored.withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                                                          "base_score", "score")
