"""Delete repeated runs of lines, found with a suffix array built by prefix doubling.

Every document is a sequence of line ids.  Suffixes are ranked by their first line, then
by their first 2, 4, 8 ... lines: the rank of a pair of ranks, half a length apart, gives
the next order.  Suffixes of equal rank form an interval of the suffix array whose
longest common prefix has at least that many lines, so a run of any length is named by the
ranks of the two overlapping halves that cover it.  The first copy of a run stays and
the lines of later copies are deleted.

Only lines that occur more than once are ranked, and a run needs ``min_words`` words, so
short boilerplate lines stay and the doubling ends after log2(min_words) steps.  All of it
runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewforge.session import checkpointed

#: Words of the shortest run that is deleted.
MIN_WORDS = 40
_KEY = ["doc", "version"]


def _with_key(documents: DataFrame) -> DataFrame:
    return documents.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)),
                                  "_version": F.xxhash64("text")})


def numbered_lines(documents: DataFrame) -> DataFrame:
    """(doc, version, line, id, words): every line that has words, numbered as in the text."""
    lines = (_with_key(documents.select("doc_id", "text"))
             .select(F.col("_doc").alias("doc"), F.col("_version").alias("version"),
                     F.posexplode(F.split("text", "\n")).alias("line", "content")))
    return (lines.select(*_KEY, "line", F.xxhash64(F.trim("content")).alias("id"),
                         F.regexp_count("content", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
            .where("words > 0"))


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc, version, start, length, first_line, last_line): runs that just reach ``min_words``.

    There is one from every line onwards and one from every line backwards; ``lines`` has
    ``place``, the number of a line among those with words, and ``before``, the words above it.
    The runs inside a longer repeated run cover all of it.
    """
    inside = Window.partitionBy(*_KEY).orderBy("before")
    ahead = inside.rangeBetween(min_words, Window.unboundedFollowing)
    behind = inside.rangeBetween(Window.unboundedPreceding, -min_words)
    # A closing row stands below the last line, as runs end above a row.
    closing = (lines.groupBy(*_KEY).agg((F.max("place") + 1).alias("place"), F.max(F.col("before") + F.col("words")).alias("before"),
                                        (F.max("line") + 1).alias("line")))
    rows = lines.select(*_KEY, "place", "before", "line").unionByName(closing.select(*_KEY, "place", "before", "line"))
    here = F.struct("place", "line")
    rows = rows.select(*_KEY, here.alias("here"), F.min(here).over(ahead).alias("end"), F.max(here).over(behind).alias("start"))
    def run(start: F.Column, end: F.Column) -> F.Column:
        return F.struct(start["place"].alias("start"), (end["place"] - start["place"]).alias("length"),
                                      start["line"].alias("first_line"), (end["line"] - 1).alias("last_line"))
    both = F.array(F.when(F.col("end").isNotNull(), run(F.col("here"), F.col("end"))),
                   F.when(F.col("start").isNotNull(), run(F.col("start"), F.col("here"))))
    return rows.select(*_KEY, F.inline(F.filter(both, lambda r: r.isNotNull()))).distinct()


def double_ranks(ranks: DataFrame, half: int) -> DataFrame:
    """Rank suffixes by twice as many lines; those whose run is unique drop out."""
    order = Window.partitionBy(*_KEY).orderBy("place")
    pairs = (ranks.withColumns({"next": F.lead("rank", half).over(order), "at": F.lead("place", half).over(order)})
             .where(F.col("at") == F.col("place") + half).drop("at"))
    ordered = (pairs.groupBy("rank", "next").count().where("count > 1").orderBy("rank", "next")
               .select("rank", "next", F.monotonically_increasing_id().alias("doubled")))
    # The new ranks must not change when a task runs again.
    return checkpointed(pairs.join(checkpointed(ordered), ["rank", "next"]).select(*_KEY, "place", F.col("doubled").alias("rank")))


def later_copies(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, version, first_line, last_line): disjoint line ranges that repeat an earlier run."""
    inside = Window.partitionBy(*_KEY).orderBy("line")
    lines = numbered_lines(documents).distinct()
    lines = checkpointed(lines.withColumns({
        "place": F.row_number().over(inside),
        "before": F.sum("words").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("words")}))
    repeated = lines.groupBy("id").count().where("count > 1").select("id")
    ranks = checkpointed(lines.join(repeated, "id").select(*_KEY, "place", F.col("id").alias("rank")))
    touched = ranks.select(*_KEY).distinct()
    runs = checkpointed(shortest_runs(lines.join(touched, _KEY, "left_semi"), min_words))
    named, half = [], 1
    while half <= min_words:
        level = runs.where((F.col("length") >= half) & (F.col("length") < 2 * half))
        head = ranks.select(*_KEY, F.col("place").alias("start"), F.col("rank").alias("head"))
        tail = ranks.select(*_KEY, F.col("place").alias("_tail"), F.col("rank").alias("tail"))
        named.append(level.join(head, [*_KEY, "start"]).withColumn("_tail", F.col("start") + F.col("length") - half)
                     .join(tail, [*_KEY, "_tail"]).drop("_tail"))
        if 2 * half <= min_words:
            ranks = double_ranks(ranks, half)
        half *= 2
    named = checkpointed(reduce(DataFrame.union, named))
    place = F.struct(*_KEY, "start")
    first = named.groupBy("length", "head", "tail").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = named.join(first, ["length", "head", "tail"]).where(place > F.col("first")).select(*_KEY, "first_line", "last_line")
    order = Window.partitionBy(*_KEY).orderBy("first_line", "last_line")
    reached = F.max("last_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_line") <= reached + 1, 0).otherwise(1)
    return (later.distinct().withColumn("opens", opens).withColumn("range", F.sum("opens").over(order))
            .groupBy(*_KEY, "range").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")).drop("range"))


def delete_later_copies(documents: DataFrame, min_words: int = MIN_WORDS, drop_emptied: bool = False) -> DataFrame:
    """All rows and columns of ``documents``, with the lines of later copies cut from ``text``.

    Documents count in the order of doc_id, null first; rows alike in id and text are one document.
    Lines are compared without the spaces around them; blank lines between a cut line and the next go too.  ``n_chars``, where there is such a
    column, follows the text.  Null and empty texts stay as they are.  ``drop_emptied`` leaves out
    documents that lost all their words.
    """
    cut = (later_copies(documents, min_words).groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
           .agg(F.collect_list(F.struct("first_line", "last_line")).alias("_cut")))
    text = F.col("_row.text")
    kept = F.filter(F.split(text, "\n"), lambda _, n: ~F.exists("_cut", lambda r: n.between(r["first_line"], r["last_line"])))
    # The row travels as one value, so no column of its own can clash with the key.
    rows = _with_key(documents.select("doc_id", "text", F.struct("*").alias("_row"))).select("_doc", "_version", "_row")
    rows = rows.join(cut, ["_doc", "_version"], "left")
    shorter = F.col("_row").withField("text", F.array_join(kept, "\n"))
    rows = rows.withColumn("_row", F.when(F.col("_cut").isNull(), F.col("_row")).otherwise(shorter))
    if "n_chars" in documents.columns:
        longer = F.when(F.col("_cut").isNull(), F.col("_row.n_chars")).otherwise(F.length(text).cast("long"))
        rows = rows.withColumn("_row", F.col("_row").withField("n_chars", longer))
    if drop_emptied:
        rows = rows.where(F.col("_cut").isNull() | text.rlike(r"[^\x20\x09-\x0D]"))
    return rows.select("_row.*")


def delete_later_copies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document has."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return delete_later_copies(documents).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
