"""What reviews say: the words of complaints, and a search over all review texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewforge.operators.ranking import top_n_per_group
from reviewforge.plans.staged import PRODUCTS_FIRST_SQL, staged_warehouse
from reviewforge.session import work_dir
from reviewforge.sources import tables

#: A word is a letter and the letters and combining marks behind it, in any script.
WORD = r"\p{L}[\p{L}\p{M}]*"
#: How much a word's repetition in a review counts, and how much the review's length.
REPETITION, LENGTH = 1.2, 0.75


def words_of(text: Column | str) -> Column:
    """The lower-cased words of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def complaint_words(reviews: DataFrame, products: DataFrame, categories: DataFrame, min_reviews: int = 20, n: int = 10) -> DataFrame:
    """Per category name, the ``n`` words whose reviews have the lowest mean rating, of those in at least ``min_reviews`` reviews.

    Reviews without a rating or text, and those of unknown products, are left out.  A review counts once for
    each of its words.  Texts are matched to their category first: counts of a category's words then add up before
    the shuffle, so a frequent word or a dominant product is one row a task.
    """
    named = (products.where("asin is not null").select("asin", "category_id")
             .join(categories.select("category_id", "category").where("category_id is not null"), "category_id").select("asin", "category"))
    said = reviews.where("overall is not null and reviewText is not null").select("asin", "overall", "reviewText").join(named, "asin")
    words = said.select("category", "overall", F.explode(F.array_distinct(words_of("reviewText"))).alias("word"))
    counts = (words.groupBy("category", "word").agg(F.count("*").alias("review_count"), F.sum(F.col("overall").cast("bigint")).alias("stars"))
              .where(F.col("review_count") >= min_reviews)
              .select("category", "word", "review_count", (F.col("stars").cast("double") / F.col("review_count")).alias("avg_rating")))
    return top_n_per_group(counts, ["category"], [F.col("avg_rating"), F.col("word")], n).select("category", "rank", "word", "review_count", "avg_rating")


def write_word_index(reviews: DataFrame, path: str, files: int = 64) -> None:
    """Index the words of all distinct reviews with text under ``path``.

    ``documents`` numbers the reviews and holds their lengths in words; ``postings`` has one row for each word of a review
    with its count, sorted by word, so that a search reads only the files of its words; ``totals`` has the number
    of reviews and of words.  Frequent words spread over several files.
    """
    spark = reviews.sparkSession
    texts = reviews.where("reviewText is not null").distinct()
    (texts.withColumn("length", F.size(words_of("reviewText")).cast("long")).withColumn("document", F.monotonically_increasing_id())
     .write.parquet(f"{path}/documents"))
    documents = spark.read.parquet(f"{path}/documents")
    postings = (documents.select("document", "length", F.explode(words_of("reviewText")).alias("word"))
                .groupBy("word", "document", "length").agg(F.count("*").alias("times")))
    postings.repartitionByRange(files, "word", "document").sortWithinPartitions("word").write.parquet(f"{path}/postings")
    documents.agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).write.parquet(f"{path}/totals")


def search_word_index(spark: SparkSession, path: str, phrase: str, limit: int | None = 10) -> DataFrame:
    """The reviews that best match the distinct words of ``phrase`` (BM25 ranking), from an index that ``write_word_index`` wrote."""
    wanted = [row.word for row in spark.range(1).select(F.explode(F.array_distinct(words_of(F.lit(phrase)))).alias("word")).collect()]
    postings = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(wanted))
    counts = postings.groupBy("word").agg(F.count("*").alias("d"))
    totals = spark.read.parquet(f"{path}/totals").first()
    n, mean = totals["documents"], totals["words"] / max(totals["documents"], 1)
    rarity = F.log(1 + (n - F.col("d") + 0.5) / (F.col("d") + 0.5))
    weight = F.col("times") * (1 + REPETITION) / (F.col("times") + REPETITION * (1 - LENGTH + LENGTH * F.col("length") / F.lit(mean)))
    # One row for each word of the phrase is broadcast.
    scores = (postings.join(F.broadcast(counts), "word").groupBy("document").agg(F.round(F.sum(rarity * weight), 6).alias("score")))
    order = [F.desc("score"), *(F.col(name).asc_nulls_first() for name in ("asin", "reviewerID", "unixReviewTime", "reviewText"))]
    if limit is not None:
        # Ties at the end of the list are told apart by columns of the reviews, so all of them stay until then.
        least = scores.orderBy(F.desc("score")).limit(limit).select(F.min("score")).scalar()
        scores = scores.where(F.col("score") >= least)
    found = spark.read.parquet(f"{path}/documents").join(scores, "document").orderBy(*order)
    found = found if limit is None else found.limit(limit)
    return found.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "asin", "reviewerID", "unixReviewTime", "reviewText", "score")


def complaint_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = staged_warehouse(spark, base_dir)
    return complaint_words(w.reviews, w.products, w.categories)


def search_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index all reviews, then search them for complaints about batteries."""
    path = work_dir(spark, "word-index")
    write_word_index(tables.review_fact(spark, base_dir), path)
    return search_word_index(spark, path, "battery stopped working")


# Reference SQL (DuckDB, over the staged tables).
COMPLAINT_WORDS_SQL = f"""
WITH products AS {PRODUCTS_FIRST_SQL},
     said AS (SELECT c.category, r.overall, list_distinct(regexp_extract_all(lower(r.reviewText), '{WORD}')) AS words
              FROM review_fact r JOIN products p ON p.asin = r.asin JOIN category_dim c ON c.category_id = p.category_id
              WHERE r.overall IS NOT NULL AND r.reviewText IS NOT NULL),
     counts AS (SELECT category, word, count(*) AS review_count, avg(overall) AS avg_rating
                FROM (SELECT category, overall, unnest(words) AS word FROM said) GROUP BY ALL HAVING count(*) >= 20)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY avg_rating, word) AS rank, word, review_count, avg_rating
FROM counts QUALIFY rank <= 10
"""

SEARCH_REVIEWS_SQL = f"""
WITH docs AS (SELECT *, regexp_extract_all(lower(reviewText), '{WORD}') AS words FROM (SELECT DISTINCT * FROM review_fact WHERE reviewText IS NOT NULL)),
     totals AS (SELECT count(*) AS n, avg(len(words)) AS m FROM docs),
     phrase AS (SELECT unnest(['battery', 'stopped', 'working']) AS word),
     found AS (SELECT docs.*, word, len(list_filter(words, lambda w: w = word)) AS f FROM docs, phrase WHERE list_contains(words, word)),
     seen AS (SELECT word, count(*) AS d FROM found GROUP BY word),
     scored AS (SELECT asin, reviewerID, unixReviewTime, reviewText, summary, overall, vote,
                       round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / m))), 6) AS score
                FROM found JOIN seen USING (word), totals GROUP BY ALL)
SELECT row_number() OVER (ORDER BY score DESC, asin, reviewerID, unixReviewTime, reviewText) AS rank, asin, reviewerID, unixReviewTime, reviewText, score
FROM scored QUALIFY rank <= 10
"""
