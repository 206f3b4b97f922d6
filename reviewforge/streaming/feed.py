"""Continuous ingestion and monitoring of the review feed.

Review lines land as files in a folder, either as Parquet rows of the feed
table (:func:`feed_stream`) or as raw JSON-lines files
(:func:`json_feed_stream`, which takes the file name and arrival time from
the file itself).  Each job reads them as a stream with a declared schema
and a checkpoint, so a stopped job resumes where it
left off: a micro-batch that was written but not committed is replayed with
the same files and the same batch id, and every sink here is idempotent per
batch id.

* :func:`start_ingest` appends each micro-batch's distinct reviews (typed and
  sanitised) to a reviews table, one folder per batch id, together with a
  hash of the raw review and the position of its first copy; the batch's
  file names go to a small files table beside it.  Repeats across
  batches are resolved when the table is read (:func:`read_ingested`): one
  row per raw review, whose category is that of the file holding its first
  copy in (file name, line number) order.
* :func:`start_feed_monitor` keeps lines, late lines and mean rating per file
  and arrival day.
* :func:`start_daily_ratings` keeps lines and mean rating per category and
  review day; late lines land in their own review day, so no watermark drops
  them and state is kept for every day.

The two aggregations run in complete mode: their results are small (files or
categories times days) and each trigger replaces the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewforge.functions.text import (category_from_filename, epoch_seconds_ntz, parse_votes,
                                        sanitize_text, utc_date_of_epoch)
from reviewforge.sources.feeds import REVIEW_LINE_SCHEMA
from reviewforge.sources.tables import REVIEW_FEED_SCHEMA

REVIEW_FIELDS = ["asin", "reviewerID", "unixReviewTime", "reviewText", "summary", "overall", "vote"]
TEXT_FIELDS = ["asin", "reviewerID", "reviewText", "summary", "vote"]
LATE_AFTER_SECONDS = 30 * 24 * 3600


def feed_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Review lines landing under ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(REVIEW_FEED_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source_dir)


def json_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review lines landing as JSON-lines files under ``source_dir``.

    The file name comes from the file source's metadata and the arrival time
    is the file's modification time (as UTC wall time).  Each line also
    carries its file split's start offset, from which :func:`with_line_order`
    derives a line order inside a micro-batch.
    """
    reader = spark.readStream.schema(REVIEW_LINE_SCHEMA).format("json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(source_dir)
    arrived = F.expr("timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), "
                     "TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return lines.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_split_start"),
                        arrived.alias("arrived_at"), *REVIEW_LINE_SCHEMA.fieldNames())


def with_line_order(batch: DataFrame) -> DataFrame:
    """Give lines read from JSON files a ``line_no`` that orders the lines of
    a file: split start offset, then position inside the split (files are
    read in order within a split).  Feeds that carry line numbers pass through."""
    if "line_no" in batch.columns or "_split_start" not in batch.columns:
        return batch
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    order = F.col("_split_start") * F.lit(1 << 24) + position
    return batch.withColumn("line_no", order.cast("bigint")).drop("_split_start")


def _review_key(df: DataFrame):
    """SHA-256 of the raw seven review fields, with NULL distinct from any text."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in REVIEW_FIELDS]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def _typed(df: DataFrame) -> list:
    out = []
    for c in REVIEW_FIELDS:
        if c == "vote":
            out.append(F.when(F.col("vote").isNull(), F.lit(0).cast("bigint"))
                       .otherwise(parse_votes(sanitize_text("vote"))).alias("vote"))
        elif c == "overall":
            out.append(F.col("overall").cast("int").alias("overall"))
        elif c in TEXT_FIELDS:
            out.append(sanitize_text(c).alias(c))
        else:
            out.append(F.col(c))
    return out


def ingest_batch(batch: DataFrame) -> DataFrame:
    """One micro-batch reduced to its distinct raw reviews, typed and
    sanitised, with the raw-review hash and the first copy's position."""
    firsts = (batch.groupBy(*REVIEW_FIELDS)
              .agg(F.min(F.struct("file_name", "line_no")).alias("_first")))
    return firsts.select(_review_key(firsts).alias("review_key"), *_typed(firsts),
                         F.col("_first.file_name").alias("first_file"),
                         F.col("_first.line_no").alias("first_line"))


def start_ingest(lines: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Start appending distinct reviews of each micro-batch to ``table_path``."""
    root = table_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = with_line_order(batch).persist()
        ingest_batch(batch).write.mode("overwrite").parquet(f"{root}/reviews/batch_id={batch_id}")
        (batch.select("file_name").distinct()
         .write.mode("overwrite").parquet(f"{root}/files/batch_id={batch_id}"))
        batch.unpersist()

    return (lines.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_path).start())


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested reviews: one row per raw review over all batches, with the
    category id of the file holding its first copy (files numbered in byte
    order of name, as the category table does)."""
    root = table_path.rstrip("/")
    rows = spark.read.parquet(f"{root}/reviews")
    # A stored row's (first_file, first_line) names one feed line, which is
    # read in exactly one batch, so it identifies the row: pick the earliest
    # position per review with a narrow aggregate and fetch the rows by it.
    firsts = (rows.groupBy("review_key")
              .agg(F.min(F.struct("first_file", "first_line")).alias("_f"))
              .select(F.col("_f.first_file").alias("first_file"), F.col("_f.first_line").alias("first_line")))
    best = rows.join(firsts, ["first_file", "first_line"], "left_semi")
    flat = best.select(*REVIEW_FIELDS, F.col("first_file").alias("file_name"))
    from reviewforge.operators.ids import ordered_ids

    files = ordered_ids(spark.read.parquet(f"{root}/files").select("file_name"), ["file_name"], "category_id")
    return flat.join(files, "file_name").select(*REVIEW_FIELDS, "category_id")


def compact_ingested(spark: SparkSession, table_path: str, output_path: str) -> DataFrame:
    """Write the deduplicated ingested reviews to ``output_path`` (replacing
    it) and return them as read back, so readers of a long-running ingest need
    not resolve repeats across every batch on each read.  Safe to run while
    the stream keeps appending: it reads the batches committed so far."""
    read_ingested(spark, table_path).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def monitor_counts(lines: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per file and UTC arrival day: lines, late lines, rated lines, rating sum."""
    lag = epoch_seconds_ntz("arrived_at") - F.col("unixReviewTime")
    return (lines.groupBy("file_name", F.to_date(F.col("arrived_at")).alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("unixReviewTime").isNotNull() & (lag > late_after)).alias("late_lines"),
                 F.count("overall").alias("rated_lines"),
                 F.sum("overall").alias("_sum_overall")))


def daily_counts(lines: DataFrame) -> DataFrame:
    """Per category and UTC review day: lines, rated lines, rating sum."""
    return (lines.where(F.col("unixReviewTime").isNotNull())
            .groupBy(category_from_filename("file_name").alias("category"),
                     utc_date_of_epoch("unixReviewTime").alias("review_day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count("overall").alias("_rated"),
                 F.sum("overall").alias("_sum_overall")))


def _start_complete(agg: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (agg.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint_path).start())


def start_feed_monitor(lines: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    return _start_complete(monitor_counts(lines), table_path, checkpoint_path)


def start_daily_ratings(lines: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    return _start_complete(daily_counts(lines), table_path, checkpoint_path)


def read_feed_monitor(spark: SparkSession, table_path: str) -> DataFrame:
    df = spark.read.parquet(table_path)
    return df.select("file_name", "arrival_day", "lines", "late_lines", "rated_lines",
                     F.try_divide(F.col("_sum_overall"), F.col("rated_lines").cast("double")).alias("avg_overall"))


def read_daily_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    df = spark.read.parquet(table_path)
    return df.select("category", "review_day", "lines",
                     F.try_divide(F.col("_sum_overall"), F.col("_rated").cast("double")).alias("avg_overall"))


# reference SQL (DuckDB) over the whole feed

INGEST_REVIEW_STREAM_SQL = r"""
WITH cats AS (
  SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) - 1 AS BIGINT) AS category_id
  FROM (SELECT DISTINCT file_name FROM review_feed)),
firsts AS (
  SELECT asin, reviewerID, unixReviewTime, reviewText, summary, overall, vote,
         min(file_name) AS first_file
  FROM review_feed GROUP BY ALL),
s AS (
  SELECT CASE WHEN asin = '\' THEN '|' ELSE replace(asin, '"', '''') END AS asin,
         CASE WHEN reviewerID = '\' THEN '|' ELSE replace(reviewerID, '"', '''') END AS reviewerID,
         unixReviewTime,
         CASE WHEN reviewText = '\' THEN '|' ELSE replace(reviewText, '"', '''') END AS reviewText,
         CASE WHEN summary = '\' THEN '|' ELSE replace(summary, '"', '''') END AS summary,
         CAST(trunc(overall) AS INTEGER) AS overall,
         vote AS raw_vote,
         trim(replace(CASE WHEN vote = '\' THEN '|' ELSE replace(vote, '"', '''') END, ',', ''),
              ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS vtxt,
         first_file
  FROM firsts)
SELECT asin, reviewerID, unixReviewTime, reviewText, summary, overall,
       CASE WHEN raw_vote IS NULL THEN 0
            WHEN regexp_matches(vtxt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trunc(CAST(vtxt AS DOUBLE)) AS BIGINT) END AS vote,
       c.category_id
FROM s JOIN cats c ON c.file_name = s.first_file
"""

STREAM_FEED_MONITOR_SQL = """
SELECT file_name, CAST(arrived_at AS DATE) AS arrival_day, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE unixReviewTime IS NOT NULL
                        AND CAST(floor(epoch(arrived_at)) AS BIGINT) - unixReviewTime > 2592000) AS late_lines,
       COUNT(overall) AS rated_lines, AVG(overall) AS avg_overall
FROM review_feed GROUP BY 1, 2
"""

STREAM_DAILY_RATINGS_SQL = """
SELECT regexp_replace(lower(split_part(file_name, '.', 1)), '_5$', '') AS category,
       CAST(make_timestamp(unixReviewTime * 1000000) AS DATE) AS review_day,
       COUNT(*) AS lines, AVG(overall) AS avg_overall
FROM review_feed WHERE unixReviewTime IS NOT NULL GROUP BY 1, 2
"""
