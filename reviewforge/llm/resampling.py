"""Draw the documents that resemble a target corpus (importance resampling).

Texts become bags of hashed runs of words.  A bucket's gain says how much more frequent it is in
the target than in the documents; a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and taking the highest sums draws documents without
replacement in proportion to their importance.

Words are split, encoded and looked up by Arrow kernels over whole batches: a word is a number
in the batch's dictionary, a longer run is a pair of a shorter run and a word, and only distinct
runs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewforge.llm.words import slices, text_bytes
from reviewforge.session import checkpointed

#: What parts words, once A-Z is lower-cased: all of ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Words of the longest features.
LONGEST = 1
#: Documents of fewer words are never drawn; of the others, so many per cent are.
LEAST_WORDS, PERCENT = 20, 10
SEED = 2024


def word_codes(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a text column, the number of each word in it, and each word's row."""
    # The kernels need a column whose bytes begin at its first row.
    data, offsets = text_bytes(column)
    texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(data))
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    words, rows = pc.list_flatten(pieces), pc.list_parent_indices(pieces)
    filled = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(filled).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), rows.filter(filled).to_numpy()


def feature_buckets(column: pa.Array, longest: int = LONGEST, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all runs of 1, 2, ... ``longest`` words, and each run's row.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    distinct, words, rows = word_codes(column)
    spelled = [word.encode() for word in distinct.to_pylist()]
    sums = np.array([zlib.crc32(word) for word in spelled], np.int64)
    runs = words
    for size in range(1, longest + 1):
        if size > 1:
            # A run of this size is the one a word shorter that starts there, and the word behind it.
            inside = rows[:-(size - 1)] == rows[size - 1:]
            pairs, runs = np.unique(runs[:len(inside)] * len(spelled) + words[size - 1:], return_inverse=True)
            sums = np.array([zlib.crc32(b" " + spelled[word], int(sums[run])) for run, word in zip(*divmod(pairs, len(spelled)))], np.int64)
            yield sums[runs[inside]] % buckets, rows[:len(inside)][inside]
        else:
            yield sums[runs] % buckets, rows
        if len(runs) <= 1:
            return


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of (text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for found, _ in feature_buckets(batch.column("text"), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    # One row for each bucket comes back, however large the table.
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target, rounded down.

    Every bucket counts one feature more than it has, so none is missing from either side.
    """
    own_all, target_all = int(own.sum()) + len(own), int(target.sum()) + len(own)
    return np.array([math.floor(1000 * math.log((t + 1) * own_all / ((s + 1) * target_all)))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row of (doc_id, text); ``weight`` is the mean gain, rounded down."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ends = np.arange(batch.num_rows + 1)
            n_words = None
            number, total = np.zeros((2, batch.num_rows), np.int64)
            for found, rows in feature_buckets(batch.column("text"), longest, len(gains)):
                cuts = np.searchsorted(rows, ends)
                total += np.diff(np.concatenate([[0], np.cumsum(gains[found])])[cuts])
                number += np.diff(cuts)
                n_words = number.copy() if n_words is None else n_words
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(number), pa.array(total // np.maximum(number, 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def add_noise(weighted: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight plus Gumbel noise in thousandths, drawn from a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def draw_highest(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank``: the place of each drawn row by score, ties by id; null for the others.

    ``percent`` of the rows with enough words are drawn, rounded down.  Scores are whole numbers in
    a range of some ten thousand, so a count of each gives the places before it; only rows
    whose score is high enough are sorted, each score apart.
    """
    enough = F.col("n_words") >= least_words
    counts = scored.where(enough).groupBy("score").agg(F.count("*").alias("n"))
    before = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("score", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn")).where("before < drawn")
    marked = scored.join(F.broadcast(places), "score", "left")
    may = enough & F.col("before").isNotNull()
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = marked.where(may).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    rest = marked.where(~may).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(*scored.columns, "rank")


def resample(documents: DataFrame, target: DataFrame, longest: int = LONGEST, percent: int = PERCENT, seed: int = SEED,
             buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank, n_words) for every row of (doc_id, text), drawn to resemble the texts of ``target``.

    A null or empty text has no features and weight 0, and is never drawn.  Repeated rows count and
    are ranked each; rows without an id share one draw and come last in a tie.  An empty
    target leaves the rarest buckets ahead; empty documents give an empty result.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    scored = checkpointed(add_noise(weigh_documents(documents, gains, longest), seed))
    return draw_highest(scored, percent).select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample_job(spark: SparkSession, tables: str) -> DataFrame:
    """The tenth of the documents most like the benchmark, by place, and the weights of all."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
