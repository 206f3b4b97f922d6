"""Find benchmark texts in training documents with a positional inverted index.

Every run of ten benchmark words (a window) is looked up by its two rarest words.
Their postings, (word, document, position), are stored as a table; each posting minus
the word's place in a window is a possible start, and starts that both lists agree on
are candidates.  The words of the candidate documents then confirm exact phrases.  The
same index answers proximity searches.

Words are compared by 64-bit hashes of their lower-cased text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.llm.words import ALPHANUMERIC, row_of, slices, word_hashes
from reviewforge.session import checkpointed, work_dir

#: Words of a window; shorter items are one window.
WINDOW = 10
#: A proximity match has all words of a window within this many times its length.
REACH = 2
#: Benchmark words that one pass over the documents looks for at most.
BLOCK_WORDS = 1_000_000


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(ends.astype(np.int32), values.view(np.int64))


def hashed_words(texts: DataFrame, key: str) -> DataFrame:
    """(key, words): the hashes of every text's words in order."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(key), _lists(*word_hashes(batch.column("text"), ALPHANUMERIC))],
                                             [key, "words"])

    return texts.select(key, "text").mapInArrow(hashed, f"{key} {texts.schema[key].dataType.simpleString()}, words array<long>")


def item_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """(item_id, words): the distinct windows of every item."""
    items = hashed_words(benchmark, "item_id").where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start") + 1, F.lit(size)).alias("words")).distinct())


def _found(batch: pa.RecordBatch, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of a batch that the sorted vocabulary holds, their rows and positions."""
    words, ends = word_hashes(batch.column("text"), ALPHANUMERIC)
    words = words.view(np.int64)
    if not len(vocabulary):
        return words[:0], words[:0], words[:0]
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[place] == words)
    rows = row_of(ends)[hit]
    return words[hit], rows, hit - ends[rows]


def _count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, counts = np.unique(_found(batch, vocabulary)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])


def _post(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, rows, positions = _found(batch, vocabulary)
        yield pa.RecordBatch.from_arrays([pa.array(words), batch.column("doc_id").take(pa.array(rows)), pa.array(positions)],
                                         ["word", "doc_id", "position"])


def vocabulary_of(words: DataFrame) -> np.ndarray:
    """The distinct words of a bounded table of (word), sorted."""
    return np.unique(words.select("word").distinct().toArrow()["word"].to_numpy())


def word_frequencies(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(word, n): occurrences of every vocabulary word in all documents."""
    return (documents.select("text").mapInArrow(partial(_count, vocabulary=vocabulary), "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def build_index(documents: DataFrame, vocabulary: np.ndarray, path: str) -> DataFrame:
    """Store the postings (word, doc_id, position) of the vocabulary under ``path``."""
    rows = documents.select("doc_id", "text").mapInArrow(partial(_post, vocabulary=vocabulary),
                                                         "word long, doc_id long, position long")
    rows.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def rarest_words(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(window, words, first, first_at, second, second_at): each window's two rarest words.

    A window of one distinct word has it twice; windows with a word that no document
    holds are left out.
    """
    placed = (windows.select("window", F.posexplode("words").alias("place", "word"))
              .groupBy("window", "word").agg(F.min("place").alias("place")))
    ranked = (placed.join(frequencies, "word", "left").groupBy("window")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place"))).alias("rare")))
    first, second = F.get("rare", F.lit(0)), F.coalesce(F.get("rare", F.lit(1)), F.get("rare", F.lit(0)))
    return (windows.join(ranked, "window").where(first["n"] > 0)
            .select("window", "words", first["word"].alias("first"), first["place"].alias("first_at"),
                    second["word"].alias("second"), second["place"].alias("second_at")))


def phrase_candidates(index: DataFrame, rare: DataFrame) -> DataFrame:
    """(doc_id, window, start) where both rare words stand at the window's distance."""
    lists = [index.join(rare.select("window", F.col(word).alias("word"), F.col(f"{word}_at").alias("place")), "word")
             .select("doc_id", "window", (F.col("position") - F.col("place")).alias("start")) for word in ("first", "second")]
    return lists[0].join(lists[1], ["doc_id", "window", "start"]).where("start >= 0").distinct()


def near_candidates(index: DataFrame, rare: DataFrame, reach: int = REACH * WINDOW) -> DataFrame:
    """(doc_id, window, words, start, left, right) where both rare words stand fewer than ``reach`` words apart.

    ``left`` and ``right`` are their positions in the order of the text; ``start`` is where the window would
    begin if both stand at its distance, else null.  Neighbouring windows mostly have the same rare words, so
    postings are joined per pair of words, not per window.
    """
    ends = [F.struct(F.col(word).alias("word"), F.col(f"{word}_at").alias("at")) for word in ("first", "second")]
    rare = rare.select("window", "words", F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
    rare = rare.withColumn("pair", F.xxhash64("low.word", "high.word"))
    pairs = rare.select("pair", F.col("low.word").alias("low"), F.col("high.word").alias("high")).distinct()
    low, high = (index.join(pairs.select("pair", F.col(end).alias("word"), (F.col("low") == F.col("high")).alias("same")), "word")
                 .select("doc_id", "pair", "same", F.col("position").alias(f"{end}_place")) for end in ("low", "high"))
    # Words less than a reach apart are in the same or in neighbouring stretches of that length.
    stretch = F.floor(F.col("low_place") / reach)
    low = low.withColumn("stretch", F.explode(F.when(F.col("same"), F.array("low_place")).otherwise(F.array(stretch - 1, stretch, stretch + 1))))
    high = high.withColumn("stretch", F.when(F.col("same"), F.col("high_place")).otherwise(F.floor(F.col("high_place") / reach))).drop("same")
    gap, start = F.col("high_place") - F.col("low_place"), F.col("low_place") - F.col("low.at")
    return (low.join(high, ["doc_id", "pair", "stretch"]).where(F.abs(gap) < reach).join(rare, "pair")
            .where(F.abs(gap) < REACH * F.size("words"))
            .select("doc_id", "window", "words", F.when((gap == F.col("high.at") - F.col("low.at")) & (start >= 0), start).alias("start"),
                    F.least("low_place", "high_place").alias("left"), F.greatest("low_place", "high_place").alias("right")))


def _index_of(documents: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The postings of the windows' two rarest words, and :func:`rarest_words`."""
    frequencies = checkpointed(word_frequencies(documents, vocabulary_of(windows.select(F.explode("words").alias("word")))))
    rare = checkpointed(rarest_words(windows, frequencies))
    anchors = vocabulary_of(rare.select(F.explode(F.array("first", "second")).alias("word")))
    return build_index(documents, anchors, work_dir(documents.sparkSession, "postings")), rare


def _beside_texts(documents: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, text_words, found): the words of every document with candidates, and those candidates."""
    per_document = found.groupBy("doc_id").agg(F.collect_list(F.struct(*(c for c in found.columns if c != "doc_id"))).alias("found"))
    texts = hashed_words(documents.join(found.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id")
    return texts.withColumnRenamed("words", "text_words").join(per_document, "doc_id")


def _stands_at(match: F.Column) -> F.Column:
    """Whether the text has the words of a candidate from its start on."""
    return F.slice(F.col("text_words"), match["start"].cast("int") + 1, F.size(match["words"])) == match["words"]


def _stands_near(match: F.Column) -> F.Column:
    """Whether a stretch of REACH times as many words, the rare ones included, holds all words of a candidate."""
    length = REACH * F.size(match["words"])
    first, last = F.greatest(match["right"] - length + 1, F.lit(0)).cast("int"), match["left"].cast("int")

    def holds(start: F.Column, size: F.Column) -> F.Column:
        return F.size(F.array_except(match["words"], F.slice(F.col("text_words"), start + 1, size))) == 0

    # Most candidates lack a word in all stretches together.
    return holds(first, last - first + length) & F.exists(F.sequence(first, last), lambda start: holds(start, length))


def phrase_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, window, start, words) of every occurrence of a window in a document.

    ``windows`` has a number and word hashes for each; it is bounded by BLOCK_WORDS.
    """
    index, rare = _index_of(documents, windows)
    found = phrase_candidates(index, rare).join(rare.select("window", "words"), "window")
    return (_beside_texts(documents, found).select("doc_id", F.explode(F.filter("found", _stands_at)).alias("match"))
            .select("doc_id", "match.window", F.col("match.start").cast("int").alias("start"), F.size("match.words").alias("words")).distinct())


def near_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """The rows of :func:`phrase_matches`, and one with a null ``start`` for every document and window
    whose words all stand close together, in any order: within REACH times as many words."""
    found = near_candidates(*_index_of(documents, windows))
    judged = F.transform("found", lambda m: F.struct(
        m["window"].alias("window"), F.when(_stands_at(m), m["start"]).cast("int").alias("start"), F.size(m["words"]).alias("words"),
        (F.coalesce(_stands_at(m), F.lit(False)) | _stands_near(m)).alias("near")))
    rows = _beside_texts(documents, found).select("doc_id", F.explode(F.filter(judged, lambda m: m["near"])).alias("match"))
    return rows.select("doc_id", "match.window", "match.start", "match.words").distinct()


def _identified(documents: DataFrame) -> DataFrame:
    """(doc_id, text), with a hash of the text where the id is null."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc_id"), "text")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, block_words: int = BLOCK_WORDS,
                      search: Callable[[DataFrame, DataFrame], DataFrame] = phrase_matches) -> tuple[DataFrame, DataFrame]:
    """What ``search`` finds, (doc_id, window, start, words), and (item_id, window) of all items.

    The benchmark is looked up in blocks of items with about ``block_words`` words of
    windows, so what a task holds of it is bounded.
    """
    items = checkpointed(item_windows(benchmark, size).withColumn("window", F.xxhash64("words")))
    windows = items.select("window", "words").dropDuplicates(["window"])
    blocks = 1 + (windows.agg(F.sum(F.size("words"))).first()[0] or 0) // block_words
    documents, found = _identified(documents), None
    for block in range(blocks):
        part = search(documents, checkpointed(windows.where(F.pmod("window", F.lit(blocks)) == block)))
        found = part if found is None else found.union(part)
    return checkpointed(found), items.select("item_id", "window")


def report_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """What every document shares with the benchmark.

    (doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items): its words, those inside an
    occurrence of a window, the items with such windows, and the SHA-256 of their ids, sorted as strings
    and joined by commas.  ``n_near_items`` counts the items of which it has a window word by word or with all
    its words close together, as :func:`near_matches` finds them: reordered or padded passages.  Texts without words match nothing.  Rows that share an id are
    judged as one document but keep their own ``n_words``; a null item id does not count as an item.
    """
    near, items = benchmark_matches(documents, benchmark, size, search=near_matches)
    found = near.where("start IS NOT NULL")
    places = F.explode(F.expr("sequence(start, start + words - 1)")).alias("place")
    hits = found.select("doc_id", places).groupBy("doc_id").agg(F.count_distinct("place").alias("n_hit"))
    listed = (found.select("doc_id", "window").distinct().join(items, "window").groupBy("doc_id")
              .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    close = near.select("doc_id", "window").distinct().join(items, "window").groupBy("doc_id").agg(F.count_distinct("item_id").alias("n_near_items"))
    hits = close.join(hits, "doc_id", "left").join(listed, "doc_id", "left").withColumnRenamed("doc_id", "_key")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")
    rows = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("_key"), words.alias("n_words"))
    names = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (rows.join(hits, "_key", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                    F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    found = benchmark_matches(documents, benchmark, size)[0].select(F.col("doc_id").alias("_found")).distinct()
    rows = documents.select(F.struct("*").alias("_row"))
    key = F.coalesce(F.col("_row.doc_id").cast("long"), F.xxhash64("_row.text"))
    return rows.join(found, key == F.col("_found"), "left_anti").select("_row.*")


def report_contamination_job(spark: SparkSession, tables: str) -> DataFrame:
    """What every document shares with the benchmark."""
    return report_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
