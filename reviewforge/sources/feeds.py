"""Readers for the raw feeds as files: JSON-lines review and metadata dumps and
the older tab-separated export.

Each reader declares its schema.  Review lines carry the name of their
source file (the category lives only there) and their line number within
it, recovered from the scan order: rows are counted per file split, and each
split's count offsets the lines of the splits after it, so a file split
across many tasks is numbered without gathering it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_LINE_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("vote", T.StringType()),
])

META_LINE_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("price", T.StringType()),
    T.StructField("brand", T.StringType()),
])

LEGACY_TSV_COLUMNS = ["marketplace", "customer_id", "review_id", "product_id", "product_parent",
                      "product_title", "product_category", "star_rating", "helpful_votes",
                      "total_votes", "verified_purchase", "review_headline", "review_body",
                      "review_date"]


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``file_name`` and 1-based ``line_no`` without a window over a file.

    A file is read as one or more splits; each split is read in order by a
    single task, so its rows carry consecutive scan positions.  Rows are
    counted per (file, split); a running total over those counts, one row per
    split, gives each split's first line number; a row's line number is that
    plus its offset inside the split.  No task ever holds more than one split,
    however large a file is.
    """
    scanned = df.select("*", F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_path").alias("_path"),
                        F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_pos"))
    chunks = scanned.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_rows"),
                                                        F.min("_pos").alias("_first_pos"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = scanned.join(chunks.select("_path", "_split", "_first_pos", "_before"),
                            ["_path", "_split"])
    line = F.col("_before") + (F.col("_pos") - F.col("_first_pos")) + F.lit(1)
    return numbered.withColumn("line_no", line.cast("bigint")).drop("_path", "_split", "_pos", "_first_pos", "_before")


def read_review_lines(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """JSON-lines review files under ``path``: file_name, line_no and the
    eight review fields.  ``path_glob`` (such as ``*_5.json``) selects files
    by name before any is opened."""
    reader = spark.read.schema(REVIEW_LINE_SCHEMA).option("mode", "PERMISSIVE")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = _with_line_numbers(reader.json(path))
    return df.select("file_name", "line_no", *REVIEW_LINE_SCHEMA.fieldNames())


def read_metadata_lines(spark: SparkSession, path: str) -> DataFrame:
    """The JSON-lines metadata dump: asin, line_no and four text fields."""
    df = _with_line_numbers(spark.read.schema(META_LINE_SCHEMA).json(path))
    return df.select("asin", "line_no", "title", "description", "price", "brand")


def read_legacy_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headered tab-separated export files with quoting off, so ``"`` is data.

    Columns are read as text and cast by name, because the files' column
    order is not trusted; the source file name is kept.
    """
    raw = (spark.read.option("header", True).option("sep", "\t").option("quote", "")
           .option("escape", "").option("multiLine", False).csv(path))
    # Files staged under file_name=<name>/ folders carry the name as a
    # partition column; otherwise the file's own name is the source.
    source_name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    typed = raw.select(
        *[F.col(c) for c in ["marketplace", "customer_id", "review_id", "product_id", "product_parent",
                             "product_title", "product_category"]],
        F.col("star_rating").try_cast("int").alias("star_rating"),
        F.col("helpful_votes").try_cast("bigint").alias("helpful_votes"),
        F.col("total_votes").try_cast("bigint").alias("total_votes"),
        F.col("verified_purchase"), F.col("review_headline"), F.col("review_body"),
        F.col("review_date"),
        source_name.alias("file_name"))
    return typed
