"""Normalise the raw JSON feeds into the five warehouse tables.

Inputs are the review lines (file_name, line_no and the review fields; the
category exists only in the file name) and the metadata dump (asin, line_no,
title, description list, price text, brand text).  The job:

1. names and numbers the category files (byte order of file name);
2. pairs every reviewed (asin, category) with every metadata line of that
   asin, drops pairs with missing or unusable title, description, price or
   brand, parses the price and cleans the brand;
3. numbers the surviving brand names densely;
4. keeps one product per asin: the pair whose first review line comes
   first, then the lowest metadata line;
5. removes repeated reviews (all seven fields equal), sanitises their text,
   parses votes and keeps reviews of surviving products;
6. keeps customers who still have a review, with their first name seen.

"First" is always an explicit order (file name, line number), never the
order rows happen to arrive in, so results do not depend on partitioning.
Per-key choices are grouped minima over structs (partial aggregation), and
the review dedupe is a distinct over the seven fields, which also collapses
copies map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.functions.text import (DEFAULT_MISSING_TOKENS, category_from_filename, clean_brand_name,
                                        is_missing, parse_price, parse_votes, sanitize_text)
from reviewforge.operators.dedupe import first_per_key
from reviewforge.operators.ids import dense_ids, ordered_ids
from reviewforge.session import checkpointed, work_dir
from reviewforge.sources import tables

REVIEW_FIELDS = ["asin", "reviewerID", "unixReviewTime", "reviewText", "summary", "overall", "vote"]
REVIEW_TEXT_FIELDS = ["asin", "reviewerID", "reviewText", "summary", "vote"]
PRODUCT_COLUMNS = ["asin", "category_id", "title", "description", "price", "brand_id"]


def kept_lines(feed: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    skip = list(skip)
    return feed.where(~F.col("file_name").isin(skip)) if skip else feed


def file_categories(feed: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """file_name, category_id (0.. in byte order of file name) and category."""
    files = ordered_ids(kept_lines(feed, skip).select("file_name"), ["file_name"], "category_id")
    return files.select("file_name", "category_id", category_from_filename("file_name").alias("category"))


def clean_categories(feed: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """One category per source file; two files may share a name, each keeps its id."""
    return file_categories(feed, skip).select("category_id", "category")


def tag_source_category(feed: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Feed lines of the kept files with their file's ``category_id``.

    The file table has one row per feed file, so the join is planned as a
    broadcast when it is small and never gathers a large file in one task.
    """
    cats = file_categories(feed, skip).select("file_name", "category_id")
    return kept_lines(feed, skip).join(cats, "file_name")


def split_entities(lines: DataFrame) -> dict[str, DataFrame]:
    """Customer, product and review rows of one feed scan, each keeping the
    line position it came from (for first-seen choices later)."""
    return {
        "customers": lines.select("reviewerID", "reviewerName", "file_name", "line_no"),
        "products": lines.select("asin", "category_id", "file_name", "line_no"),
        "reviews": lines.select(*REVIEW_FIELDS),
    }


def usable_metadata(meta: DataFrame, missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """The metadata lines that say everything about a product: asin, meta_line, title, description (compact
    JSON array text), price (parsed) and brand_name (tabs and newlines removed)."""
    rows = meta.select("asin", F.col("line_no").alias("meta_line"), "title", F.to_json(F.col("description")).alias("description"),
                       F.col("price").alias("price_text"), F.col("brand").alias("brand_text"))
    usable = ~(is_missing("title", missing_tokens) | is_missing("description", missing_tokens)
               | is_missing("price_text", missing_tokens) | is_missing("brand_text", missing_tokens))
    typed = rows.where(usable).select("asin", "meta_line", "title", "description", parse_price("price_text").alias("price"),
                                      clean_brand_name("brand_text").alias("brand_name"))
    return typed.where(F.col("price").isNotNull() & (F.length("brand_name") > 0))


def product_candidates(feed: DataFrame, meta: DataFrame, skip: Iterable[str] = (),
                       missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Reviewed (asin, category_id) pairs joined to every usable metadata line of
    the asin, with the first review line of the pair."""
    lines = split_entities(tag_source_category(feed, skip))["products"].where(F.col("asin").isNotNull())
    pairs = (lines.groupBy("asin", "category_id")
             .agg(F.min(F.struct("file_name", "line_no")).alias("first_line")))
    return pairs.join(usable_metadata(meta, missing_tokens), "asin").select(
        "asin", "category_id", "title", "description", "price", "brand_name", "first_line", "meta_line")


def clean_brands(candidates: DataFrame) -> DataFrame:
    """brand_name, brand_id: dense ids over the distinct cleaned brand names."""
    return dense_ids(candidates.select("brand_name"), ["brand_name"], "brand_id").select(
        "brand_name", "brand_id")


def clean_products(candidates: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per asin: the candidate whose first review line comes first,
    then the lowest metadata line; the brand name replaced by its id."""
    # A candidate is identified by (asin, category_id, meta_line), so the
    # winner is chosen by a narrow aggregate over the order fields and the
    # text columns are fetched by a semi-join instead of riding in the sort.
    order = F.struct(F.col("first_line.file_name"), F.col("first_line.line_no"), F.col("meta_line"),
                     F.col("category_id"))
    winners = (candidates.groupBy("asin").agg(F.min(order).alias("_o"))
               .select("asin", F.col("_o.category_id").alias("category_id"),
                       F.col("_o.meta_line").alias("meta_line")))
    best = candidates.join(winners, ["asin", "category_id", "meta_line"], "left_semi")
    return best.join(brands, "brand_name").select(*PRODUCT_COLUMNS)


def lines_of_products(feed: DataFrame, products: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Feed lines whose sanitised asin is a surviving product's."""
    lines = kept_lines(feed, skip).withColumn("_asin", sanitize_text("asin"))
    return lines.join(products.select(F.col("asin").alias("_asin")), "_asin", "left_semi").drop("_asin")


def clean_reviews(feed: DataFrame, products: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Distinct reviews (all seven fields, NULLs equal), sanitised, typed and
    restricted to surviving products; a missing vote count becomes 0.

    Lines of lost products go first, so the review text is shuffled once, to find
    the distinct rows.
    """
    distinct = lines_of_products(feed, products, skip).select(*REVIEW_FIELDS).distinct()
    cleaned = distinct.select(
        *[sanitize_text(c).alias(c) if c in REVIEW_TEXT_FIELDS else F.col(c) for c in REVIEW_FIELDS])
    return cleaned.select(
        "asin", "reviewerID", "unixReviewTime", "reviewText", "summary",
        F.col("overall").cast("int").alias("overall"),
        F.when(F.col("vote").isNull(), F.lit(0).cast("bigint")).otherwise(parse_votes("vote")).alias("vote"))


def clean_customers(feed: DataFrame, reviews: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Reviewers with at least one cleaned review, named as on their earliest
    line (file name byte order, then line number)."""
    lines = (kept_lines(feed, skip).where(F.col("reviewerID").isNotNull())
             .select(sanitize_text("reviewerID").alias("reviewerID"),
                     sanitize_text("reviewerName").alias("reviewerName"), "file_name", "line_no"))
    kept = lines.join(reviews.select("reviewerID"), "reviewerID", "left_semi")
    return first_per_key(kept, ["reviewerID"], ["file_name", "line_no"],
                         keep=["reviewerID", "reviewerName", "file_name", "line_no"]).select(
        "reviewerID", "reviewerName")


def normalized_tables(feed: DataFrame, meta: DataFrame, skip: Iterable[str] = (),
                      missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> dict[str, DataFrame]:
    """The five cleaned tables as lazy DataFrames."""
    skip = list(skip)
    candidates = product_candidates(feed, meta, skip, missing_tokens)
    brands = clean_brands(candidates)
    products = clean_products(candidates, brands)
    reviews = clean_reviews(feed, products, skip)
    customers = clean_customers(feed, reviews, skip)
    return {"categories": clean_categories(feed, skip), "brands": brands, "products": products,
            "reviews": reviews, "customers": customers}


TABLE_ORDER = ["categories", "brands", "products", "reviews", "customers"]


def write_normalized(feed: DataFrame, meta: DataFrame, output_dir: str, skip: Iterable[str] = (),
                     missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> dict[str, DataFrame]:
    """Write the five cleaned tables under ``output_dir`` (replacing earlier
    outputs) and return them as read back.

    Brands and products are written before reviews and customers, and the
    later tables are computed from the written ones, so each step reads its
    inputs once and lineage stays short.
    """
    spark = feed.sparkSession
    skip = list(skip)
    out = output_dir.rstrip("/")
    # Brands and products both derive from the candidates; checkpointing them
    # once saves a second scan of the feed and metadata and cuts the lineage.
    candidates = checkpointed(product_candidates(feed, meta, skip, missing_tokens))
    clean_categories(feed, skip).write.mode("overwrite").parquet(f"{out}/categories")
    clean_brands(candidates).write.mode("overwrite").parquet(f"{out}/brands")
    brands = spark.read.parquet(f"{out}/brands")
    clean_products(candidates, brands).write.mode("overwrite").parquet(f"{out}/products")
    products = spark.read.parquet(f"{out}/products")
    clean_reviews(feed, products, skip).write.mode("overwrite").parquet(f"{out}/reviews")
    reviews = spark.read.parquet(f"{out}/reviews")
    clean_customers(feed, reviews, skip).write.mode("overwrite").parquet(f"{out}/customers")
    return {name: spark.read.parquet(f"{out}/{name}") for name in TABLE_ORDER}


def table_counts(written: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for each written table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_json_feeds(feed: DataFrame, meta: DataFrame, output_dir: str, skip: Iterable[str] = (),
                         missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Write the five cleaned tables and report their row counts."""
    return table_counts(write_normalized(feed, meta, output_dir, skip, missing_tokens))


def feed_top_reviewed_price(feed: DataFrame, meta: DataFrame, output_dir: str, n: int = 5) -> DataFrame:
    """From raw feeds to answer: clean the feeds (writing the cleaned tables on
    the way), then the mean price of each category's most-reviewed products."""
    from reviewforge.plans.analytics import top_reviewed_price

    written = write_normalized(feed, meta, output_dir)
    return top_reviewed_price(written["reviews"], written["products"], written["categories"], n=n)


# reference SQL (DuckDB): the cleaned tables whose ids are fixed by the data

CLEAN_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_name) - 1 AS BIGINT) AS category_id,
       regexp_replace(lower(split_part(file_name, '.', 1)), '_5$', '') AS category
FROM (SELECT DISTINCT file_name FROM review_feed)
"""

_MISSING_SQL = ", ".join(f"'{token}'" for token in DEFAULT_MISSING_TOKENS)

USABLE_METADATA_SQL = rf"""
SELECT asin, line_no AS meta_line, TRY_CAST(numeral AS DOUBLE) AS price, brand_name
FROM (SELECT asin, line_no, regexp_replace(brand, '[\t\n]', '', 'g') AS brand_name,
             regexp_extract(regexp_replace(split_part(replace(price, '$', ''), '-', 1), '^\s+|\s+$', '', 'g'),
                            '^([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS numeral
      FROM product_meta
      WHERE title NOT IN ({_MISSING_SQL}) AND description IS NOT NULL AND price NOT IN ({_MISSING_SQL}) AND brand NOT IN ({_MISSING_SQL}))
WHERE numeral <> '' AND brand_name <> ''
"""

_CANDIDATES_SQL = r"""
WITH cats AS (
  SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) - 1 AS BIGINT) AS category_id
  FROM (SELECT DISTINCT file_name FROM review_feed)),
pairs AS (
  SELECT f.asin, c.category_id, min(f.file_name) AS first_file
  FROM review_feed f JOIN cats c ON f.file_name = c.file_name
  WHERE f.asin IS NOT NULL GROUP BY f.asin, c.category_id),
pairs2 AS (
  SELECT p.asin, p.category_id, p.first_file, min(f.line_no) AS first_line
  FROM pairs p JOIN review_feed f ON f.asin = p.asin AND f.file_name = p.first_file
  GROUP BY ALL),
m AS (
  SELECT asin, line_no AS meta_line, title, to_json(description)::VARCHAR AS description,
         price AS price_text, brand AS brand_text,
         trim(split_part(replace(price, '$', ''), '-', 1), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS ptxt
  FROM product_meta),
cand AS (
  SELECT p.asin, p.category_id, m.title, m.description,
         CASE WHEN regexp_matches(m.ptxt, '^([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(m.ptxt AS DOUBLE) END AS price,
         regexp_replace(m.brand_text, '[\t\n]', '', 'g') AS brand_name,
         p.first_file, p.first_line, m.meta_line
  FROM pairs2 p JOIN m ON m.asin = p.asin
  WHERE m.title IS NOT NULL AND m.description IS NOT NULL AND m.price_text IS NOT NULL AND m.brand_text IS NOT NULL
    AND m.title NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND m.description NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND m.price_text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND m.brand_text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')),
good AS (SELECT * FROM cand WHERE price IS NOT NULL AND length(brand_name) > 0)
"""

# Products with the brand shown by name, since which name gets which id is open.
CLEAN_PRODUCTS_BY_BRAND_NAME_SQL = _CANDIDATES_SQL + """
SELECT asin, category_id, title, description, price, brand_name FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY first_file, first_line, meta_line) AS rn FROM good)
WHERE rn = 1
"""

CLEAN_BRAND_NAMES_SQL = _CANDIDATES_SQL + "SELECT DISTINCT brand_name FROM good"


def clean_reviews_sql(products_view: str) -> str:
    """Reference SQL for the cleaned reviews given a view of cleaned products."""
    def s(c: str) -> str:
        return f"CASE WHEN {c} = '\\' THEN '|' ELSE replace({c}, '\"', '''') END"
    vote = ("trim(replace(" + s("vote") + ", ',', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))")
    return f"""
WITH d AS (SELECT DISTINCT asin, reviewerID, unixReviewTime, reviewText, summary, overall, vote FROM review_feed),
c AS (SELECT {s('asin')} AS asin, {s('reviewerID')} AS reviewerID, unixReviewTime, {s('reviewText')} AS reviewText,
             {s('summary')} AS summary, CAST(trunc(overall) AS INTEGER) AS overall,
             CASE WHEN vote IS NULL THEN 0
                  WHEN regexp_matches({vote}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN CAST(trunc(CAST({vote} AS DOUBLE)) AS BIGINT) END AS vote
      FROM d)
SELECT * FROM c WHERE asin IN (SELECT asin FROM {products_view})
"""


# runners

def clean_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_categories(tables.review_feed(spark, base_dir))


def _candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return checkpointed(product_candidates(tables.review_feed(spark, base_dir), tables.product_meta(spark, base_dir)))


def clean_brands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_brands(_candidates(spark, base_dir))


def clean_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    candidates = _candidates(spark, base_dir)
    return clean_products(candidates, checkpointed(clean_brands(candidates)))


def clean_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_reviews(tables.review_feed(spark, base_dir), _candidates(spark, base_dir).select("asin").distinct())


def clean_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feed = tables.review_feed(spark, base_dir)
    reviewed = lines_of_products(feed, _candidates(spark, base_dir).select("asin").distinct())
    return clean_customers(feed, reviewed.select(sanitize_text("reviewerID").alias("reviewerID")))


def normalize_json_feeds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_json_feeds(tables.review_feed(spark, base_dir), tables.product_meta(spark, base_dir),
                                work_dir(spark, "normalized"))


def feed_top_reviewed_price_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_top_reviewed_price(tables.review_feed(spark, base_dir), tables.product_meta(spark, base_dir),
                                   work_dir(spark, "normalized"))


CLEAN_REVIEWS_SQL = clean_reviews_sql("(" + CLEAN_PRODUCTS_BY_BRAND_NAME_SQL + ")")

CLEAN_CUSTOMERS_SQL = f"""
WITH l AS (
  SELECT CASE WHEN reviewerID = '\\' THEN '|' ELSE replace(reviewerID, '"', '''') END AS reviewerID,
         CASE WHEN reviewerName = '\\' THEN '|' ELSE replace(reviewerName, '"', '''') END AS reviewerName,
         file_name, line_no
  FROM review_feed WHERE reviewerID IS NOT NULL),
k AS (SELECT * FROM l WHERE reviewerID IN (SELECT reviewerID FROM ({CLEAN_REVIEWS_SQL})))
SELECT reviewerID, reviewerName FROM (
  SELECT *, row_number() OVER (PARTITION BY reviewerID ORDER BY file_name, line_no) AS rn FROM k)
WHERE rn = 1
"""
