"""Reviews over time: what was known before each review, and how long reviewers keep writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewforge.functions.text import utc_date_of_epoch
from reviewforge.sources import tables

DAY, MONTH = 86_400, 30 * 86_400


def _with_history(rows: DataFrame, key: str, name: str, recent: bool = False) -> DataFrame:
    """Add ``name``_reviews and ``name``_rating: the number and mean rating of earlier rows with the same ``key``.

    ``recent`` adds ``name``_reviews_30d, which leaves out those more than 30 days earlier: every row is
    taken back by a second event 30 days later.  Sums up to the day before come from one row a day, and only
    a key's rows of one day are sorted together, so a product with a large share of all rows spreads over many tasks.
    """
    known = F.col(key).isNotNull() & F.col("unixReviewTime").isNotNull()
    events = rows.where(known).withColumn("_at", F.col("unixReviewTime")).withColumn("_change", F.lit(1))
    if recent:
        ends = events.select(*(F.col(c) if c == key else F.lit(None).cast(kind).alias(c) for c, kind in rows.dtypes),
                             (F.col("_at") + MONTH).alias("_at"), F.lit(-1).alias("_change"))
        events = events.union(ends)
    events = events.withColumn("_day", F.floor(F.col("_at") / DAY))
    own = F.col("_change") == 1
    sums = {"_n": F.count_if(own), "_rated": F.count(F.when(own, F.col("overall"))), "_stars": F.sum(F.when(own, F.col("overall"))), "_open": F.sum("_change")}
    days = events.groupBy(key, "_day").agg(*(value.alias(column) for column, value in sums.items()))
    before_day = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col(key).alias("_key"), F.col("_day").alias("_on"), *(F.sum(column).over(before_day).alias(f"{column}_before") for column in sums))
    same_day = Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = (events.select("*", *(value.over(same_day).alias(column) for column, value in sums.items())).where(own)
             .join(days, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on"))))
    n, rated, stars, still_open = (F.coalesce(column, F.lit(0)) + F.coalesce(f"{column}_before", F.lit(0)) for column in sums)
    made = {f"{name}_reviews": n, f"{name}_rating": F.try_divide(stars.cast("double"), rated)} | ({f"{name}_reviews_30d": still_open} if recent else {})
    blank = rows.where(~known).select("*", *(F.lit(None if column.endswith("rating") else 0).alias(column) for column in made))
    return found.select(*rows.columns, *(value.alias(column) for column, value in made.items())).union(blank)


def review_history_features(reviews: DataFrame) -> DataFrame:
    """Every review row with what was known before its second about its product and its reviewer.

    A row without a time, or without the id in question, has no history.  Rows of the same second do not
    count, so later reviews change nothing.
    """
    rows = reviews.select("asin", "reviewerID", "unixReviewTime", "overall")
    rows = _with_history(_with_history(rows, "asin", "product", recent=True), "reviewerID", "reviewer")
    first = F.min("unixReviewTime").over(Window.partitionBy("asin", "reviewerID"))
    again = F.coalesce(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & (first < F.col("unixReviewTime")), F.lit(False))
    return rows.select("asin", "reviewerID", "unixReviewTime", "overall", "product_reviews", "product_rating", "product_reviews_30d",
                       "reviewer_reviews", "reviewer_rating", again.alias("reviewed_before"))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Per month of first reviews (UTC): how many of those reviewers wrote again so many calendar months later.

    A reviewer's months are one set, so a busy reviewer is one row; months without an active reviewer have no row.
    """
    day = utc_date_of_epoch("unixReviewTime")
    months = (reviews.where("reviewerID is not null and unixReviewTime is not null")
              .groupBy("reviewerID").agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months")))
    since = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    active = since.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("active_reviewers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_reviewers"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return active.select(cohort.alias("cohort"), "months_since", size.alias("cohort_size"), "active_reviewers",
                         (100.0 * F.col("active_reviewers") / size).alias("retention_pct"))


def review_history_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_history_features(tables.review_fact(spark, base_dir))


def reviewer_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviewer_retention(tables.review_fact(spark, base_dir))


# Reference SQL (DuckDB, over the staged tables).
REVIEW_HISTORY_FEATURES_SQL = """
SELECT asin, reviewerID, unixReviewTime, overall,
       CASE WHEN asin IS NULL OR unixReviewTime IS NULL THEN 0 ELSE count(*) OVER product END AS product_reviews,
       CASE WHEN asin IS NOT NULL AND unixReviewTime IS NOT NULL THEN avg(overall) OVER product END AS product_rating,
       CASE WHEN asin IS NULL OR unixReviewTime IS NULL THEN 0 ELSE count(*) OVER recent END AS product_reviews_30d,
       CASE WHEN reviewerID IS NULL OR unixReviewTime IS NULL THEN 0 ELSE count(*) OVER reviewer END AS reviewer_reviews,
       CASE WHEN reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL THEN avg(overall) OVER reviewer END AS reviewer_rating,
       coalesce(asin IS NOT NULL AND reviewerID IS NOT NULL AND min(unixReviewTime) OVER (PARTITION BY asin, reviewerID) < unixReviewTime, false) AS reviewed_before
FROM review_fact
WINDOW product AS (PARTITION BY asin ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (PARTITION BY asin ORDER BY unixReviewTime RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING),
       reviewer AS (PARTITION BY reviewerID ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

REVIEWER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT reviewerID, date_trunc('month', make_timestamp(unixReviewTime * 1000000)) AS month
                FROM review_fact WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL),
     first AS (SELECT reviewerID, min(month) AS start FROM active GROUP BY reviewerID),
     sizes AS (SELECT start, count(*) AS n FROM first GROUP BY start)
SELECT strftime(start, '%Y-%m') AS cohort, datediff('month', start, month)::INTEGER AS months_since, n AS cohort_size,
       count(*) AS active_reviewers, 100.0 * count(*) / n AS retention_pct
FROM active JOIN first USING (reviewerID) JOIN sizes USING (start) GROUP BY start, month, n
"""
