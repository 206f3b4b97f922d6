"""Writers and read-back for CSV shards and JDBC tables.

CSV uses one dialect in both directions: double quotes around fields that
need them, a doubled quote inside, no whitespace trimming, an unquoted empty
field for NULL and a quoted empty field for the empty string.  Files are read
with ``multiLine`` so newlines inside quoted text survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Writing: NULL is an unquoted empty field, the empty string a quoted one.
CSV_WRITE_ONLY = {"emptyValue": '""'}
# Reading: the parser hands an unquoted empty field over as ``nullValue`` and
# a quoted one as ``emptyValue``; a marker that never occurs in a file keeps
# the two apart, where ``nullValue=""`` would turn both into NULL.
CSV_READ_ONLY = {"nullValue": "\u0000null\u0000", "emptyValue": ""}


def write_csv_shards(df: DataFrame, path: str, shard_rows: int = 5_000_000) -> None:
    """Write headered CSV files under ``path`` (replacing it), none holding
    more than ``shard_rows`` rows."""
    (df.write.mode("overwrite").options(**CSV_DIALECT).options(**CSV_WRITE_ONLY)
     .option("maxRecordsPerFile", int(shard_rows)).csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV into ``schema``, matching columns by header name.

    Every column is read as text and then cast by name (``try_cast``, so a
    malformed number becomes NULL instead of failing the job), because a
    declared CSV schema binds by position and hand-off files do not all share
    one column order.  Text columns keep the empty-versus-NULL distinction.
    """
    raw = (spark.read.options(**CSV_DIALECT).options(**CSV_READ_ONLY).option("multiLine", "true")
           .option("inferSchema", "false").csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[F.col(f.name) if isinstance(f.dataType, T.StringType)
                        else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, batch_rows: int = 50_000,
               properties: dict[str, str] | None = None) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``df``,
    inserted in batches of ``batch_rows``; each task writes its partition."""
    (df.write.mode("overwrite").format("jdbc")
     .option("url", url).option("dbtable", table).option("batchsize", int(batch_rows))
     .options(**(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a database table, optionally split into ranges of a numeric column."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**(properties or {})))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


# The cleaned tables as written for a CSV hand-off, in file column order
# (brands are name-first).
HANDOFF_SCHEMAS = {
    "brands": T.StructType([T.StructField("brand_name", T.StringType()), T.StructField("brand_id", T.LongType())]),
    "categories": T.StructType([T.StructField("category_id", T.LongType()),
                                T.StructField("category", T.StringType())]),
    "customers": T.StructType([T.StructField("reviewerID", T.StringType()),
                               T.StructField("reviewerName", T.StringType())]),
    "products": T.StructType([T.StructField("asin", T.StringType()), T.StructField("category_id", T.LongType()),
                              T.StructField("title", T.StringType()), T.StructField("description", T.StringType()),
                              T.StructField("price", T.DoubleType()), T.StructField("brand_id", T.LongType())]),
    "reviews": T.StructType([T.StructField("asin", T.StringType()), T.StructField("reviewerID", T.StringType()),
                             T.StructField("unixReviewTime", T.LongType()),
                             T.StructField("reviewText", T.StringType()), T.StructField("summary", T.StringType()),
                             T.StructField("overall", T.IntegerType()), T.StructField("vote", T.LongType())]),
}


def write_handoff_csv(tables_by_name: dict[str, DataFrame], folder: str, shard_rows: int = 5_000_000) -> None:
    """Write cleaned tables as headered CSV, one sub-folder per table."""
    for name, df in tables_by_name.items():
        write_csv_shards(df.select(*HANDOFF_SCHEMAS[name].fieldNames()), f"{folder.rstrip('/')}/{name}",
                         shard_rows)


def read_handoff_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the CSV hand-off tables under ``folder`` with their declared types."""
    return {name: read_csv_table(spark, f"{folder.rstrip('/')}/{name}", schema)
            for name, schema in HANDOFF_SCHEMAS.items()}
