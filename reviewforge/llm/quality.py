"""Quality classifier: votes of the nearest labelled documents in a latent semantic space.

Terms are hashed words, and hashed runs of three characters by kind (lower case,
upper case, digit or the sign itself), which show layout and junk.  A bounded sample of
labelled documents gives the latent space (a truncated singular value decomposition of
their weighted term counts) and the reference vectors.  Every document is compared with
all reference vectors by exact blocked cosine products; the nearest ones vote, weighted
by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.llm.words import NON_SPACE, row_of, slices, text_bytes, word_hashes

#: Labelled documents that the model holds at most, drawn by a hash of their id.
SAMPLE = 4096
#: Hashed terms of either kind, latent dimensions and voting neighbours.
TERMS, DIMENSIONS, NEIGHBOURS = 1024, 64, 15
#: Documents that score less are rejected.
THRESHOLD = 0.3
_KIND = np.arange(256, dtype=np.uint64)
_KIND[97:123] = _KIND[128:] = 97
_KIND[65:91] = 65
_KIND[48:58] = 48


def term_counts(column: pa.Array) -> np.ndarray:
    """Rows of counts: hashed words, runs of three characters by kind, repeated neighbours."""
    words, ends = word_hashes(column, NON_SPACE)
    rows, n = row_of(ends), len(column)
    width = 2 * TERMS + 1
    cells = [rows * width + (words % np.uint64(TERMS)).astype(np.int64)]
    data, offsets = text_bytes(column)
    if len(data) > 2:
        kind = _KIND[data]
        runs = (kind[:-2] * np.uint64(65537) + kind[1:-1] * np.uint64(257) + kind[2:]) * np.uint64(0x9E3779B97F4A7C15)
        cells.append(row_of(offsets)[:-2] * width + TERMS + (runs >> np.uint64(54)).astype(np.int64))
    again = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1]))
    cells.append(rows[again] * width + width - 1)
    return np.bincount(np.concatenate(cells), minlength=n * width).reshape(n, width).astype(np.float32)


class LatentVotes:
    """Reference vectors, the projection to their space, and their labels."""

    PARTS = ("weight", "axes", "vectors", "labels")

    def __init__(self, weight: np.ndarray, axes: np.ndarray | None = None, vectors: np.ndarray | None = None, labels: np.ndarray | None = None) -> None:
        self.weight, self.axes, self.vectors, self.labels = weight, axes, vectors, labels

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> LatentVotes:
        """Learn from the term counts of labelled documents."""
        model = cls(np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1)
        terms = model._weigh(counts)
        values, vectors = np.linalg.eigh(terms.T @ terms)
        model.axes = np.ascontiguousarray(vectors[:, np.argsort(-values)[:DIMENSIONS]], np.float32)
        model.vectors, model.labels = cls._unit(terms @ model.axes), labels.astype(np.float32)
        return model

    def _weigh(self, counts: np.ndarray) -> np.ndarray:
        out = np.empty_like(counts)
        for part in (slice(0, TERMS), slice(TERMS, None)):
            block = np.sqrt(counts[:, part]) * self.weight[part]
            out[:, part] = self._unit(block)
        return out

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among each row's nearest labelled vectors, by similarity.

        A row that is like none of them gets the share of label 1 among all.
        """
        near = self._unit(self._weigh(counts) @ self.axes) @ self.vectors.T
        count = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(near, best, 1), 0).astype(float) ** 8
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[best]).sum(1) / np.maximum(total, 1e-300), self.labels.mean())


def is_held_out(doc_id: F.Column) -> F.Column:
    """True for the fifth of all ids whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LatentVotes | None:
    """Learn from up to ``sample`` labelled documents that are not held out.

    Ids without a label or text do not count, nor do ids with both labels.  None is returned
    where nothing is left to learn from.
    """
    known = (labels.where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
             .where("doc_id is not null and label = other").select("doc_id", "label")
             .join(documents.where("text is not null").select("doc_id"), "doc_id", "left_semi")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(term_counts(batch.column("text")), batch.column("label").to_numpy()) for batch in slices(batches)]
        if found:
            model = LatentVotes.fit(*map(np.concatenate, zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array([getattr(model, part).tobytes()]) for part in LatentVotes.PARTS], list(LatentVotes.PARTS))

    # One task fits the model to the bounded sample; only the model itself comes back.
    rows = (documents.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "text", F.col("label").cast("int").alias("label")).repartition(1).sortWithinPartitions("doc_id")
            .mapInArrow(fit, ", ".join(f"{part} binary" for part in LatentVotes.PARTS)).first())
    if rows is None:
        return None
    weight, axes, vectors, labels = (np.frombuffer(part, np.float32) for part in rows)
    return LatentVotes(weight, axes.reshape(len(weight), -1), vectors.reshape(len(labels), -1), labels)


def _scores(model: LatentVotes | None, column: pa.Array) -> np.ndarray:
    return np.full(len(column), 0.5) if model is None else model.score(term_counts(column)).astype(float)


def score_quality(documents: DataFrame, model: LatentVotes | None) -> DataFrame:
    """(doc_id, score) for every row, from its whole text alone.

    ``score`` lies between 0 and 1 and grows with quality.  A null or empty text is scored
    like one without terms, repeated rows alike; without a model all scores are 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, batch.column("text")))],
                                             ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(documents: DataFrame, model: LatentVotes | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose texts score ``threshold`` or more, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_scores(model, batch.column("text")) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def score_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document and the decision on it."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    scored = score_quality(documents, fit_quality(documents, spark.read.parquet(f"{tables}/labels.parquet")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
