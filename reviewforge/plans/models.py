"""Learned models over the reviews.

* :func:`rating_factor_model` learns a global mean plus regularised reviewer
  and product effects from past ratings (alternating least squares on the
  biases, each half-step one grouped aggregation and one join) and predicts
  held-out ratings; unseen reviewers or products fall back to zero effect.
* :func:`rating_text_classifier` learns positive versus negative reviews
  from review text and summary with hashed term frequencies, IDF weights and
  logistic regression (Spark ML), and classifies held-out reviews.

Both split by review time: training rows before ``split_time``, held-out
rows at or after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.session import checkpointed
from reviewforge.sources import tables

SPLIT_TIME = 1514764800  # 2018-01-01 00:00:00 UTC


def fit_rating_effects(train: DataFrame, rounds: int = 3, reg_user: float = 10.0,
                       reg_item: float = 5.0) -> tuple[float, DataFrame, DataFrame]:
    """(mean, reviewer effects, product effects) fitted on (reviewerID, asin, overall)."""
    mu = train.agg(F.avg(F.col("overall").cast("double"))).first()[0] or 0.0
    rows = checkpointed(train.select("reviewerID", "asin", F.col("overall").cast("double").alias("r")))
    users = rows.select("reviewerID").distinct().withColumn("bu", F.lit(0.0))
    items = None
    for _ in range(rounds):
        items = checkpointed(rows.join(users, "reviewerID", "left")
                             .groupBy("asin")
                             .agg((F.sum(F.col("r") - mu - F.coalesce(F.col("bu"), F.lit(0.0))) /
                                   (F.count(F.lit(1)) + reg_item)).alias("bi")))
        users = checkpointed(rows.join(items, "asin", "left")
                             .groupBy("reviewerID")
                             .agg((F.sum(F.col("r") - mu - F.coalesce(F.col("bi"), F.lit(0.0))) /
                                   (F.count(F.lit(1)) + reg_user)).alias("bu")))
    return mu, users, items


def predict_ratings(rows: DataFrame, mu: float, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``prediction``: mean plus effects, clipped to the 1..5 star range."""
    raw = F.lit(mu) + F.coalesce(F.col("bu"), F.lit(0.0)) + F.coalesce(F.col("bi"), F.lit(0.0))
    return (rows.join(users, "reviewerID", "left").join(items, "asin", "left")
            .withColumn("prediction", F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw)))
            .drop("bu", "bi"))


def rating_factor_model(reviews: DataFrame, split_time: int = SPLIT_TIME) -> DataFrame:
    """Held-out rated reviews with the model's predicted rating."""
    rated = reviews.where(F.col("overall").isNotNull())
    train = rated.where(F.col("unixReviewTime") < split_time)
    held = rated.where(F.col("unixReviewTime") >= split_time).select(
        "reviewerID", "asin", "unixReviewTime", "overall")
    mu, users, items = fit_rating_effects(train)
    return predict_ratings(held, mu, users, items).select(
        "reviewerID", "asin", "unixReviewTime", "overall", "prediction")


def fair_product_ratings(reviews: DataFrame, shrink: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """Per product: its reviews, their mean rating, and the rating that is left after correcting for its reviewers.

    A rating is the mean of all, an effect of the product and one of the reviewer.  The effects make least the squared
    errors plus ``shrink`` times their own squares, which draws those with few reviews to zero.  Fitting either side in turn comes
    closer to the one solution by about the same factor each round; rounds end when what is left, judged by
    that factor, is less than ``tolerance``.
    """
    rated = reviews.where("asin is not null and reviewerID is not null and overall is not null")
    mean = rated.agg(F.avg("overall")).first()[0] or 0.0
    rows = checkpointed(rated.groupBy("asin", "reviewerID").agg(F.count("*").alias("n"), F.sum(F.col("overall") - F.lit(mean)).alias("above")))
    items = checkpointed(rows.groupBy("asin").agg((F.sum("above") / (F.sum("n") + shrink)).alias("q")))
    last = None
    while True:
        users = (rows.join(items, "asin").groupBy("reviewerID")
                 .agg((F.sum(F.col("above") - F.col("n") * F.col("q")) / (F.sum("n") + shrink)).alias("b")))
        new = rows.join(users, "reviewerID").groupBy("asin").agg((F.sum(F.col("above") - F.col("n") * F.col("b")) / (F.sum("n") + shrink)).alias("new"))
        both = checkpointed(items.join(new, "asin"))
        step = both.agg(F.max(F.abs(F.col("new") - F.col("q")))).first()[0] or 0.0
        items = both.select("asin", F.col("new").alias("q"))
        factor = min(step / last, 0.999) if last else 0.999
        if step * factor / (1 - factor) < tolerance:
            break
        last = step
    counts = rows.groupBy("asin").agg(F.sum("n").alias("review_count"), (F.sum("above") / F.sum("n") + mean).alias("avg_rating"))
    return counts.join(items, "asin").select("asin", "review_count", "avg_rating", (F.col("q") + mean).alias("fair_rating"))


def text_pipeline(num_features: int = 1 << 18) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[tokens, tf, idf, lr])


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.concat_ws(" ", F.coalesce(F.col("summary"), F.lit("")),
                                             F.coalesce(F.col("reviewText"), F.lit(""))))


def rating_text_classifier(reviews: DataFrame, split_time: int = SPLIT_TIME) -> DataFrame:
    """Held-out reviews with text, classified as positive (4 or 5 stars) or not."""
    rows = reviews.where(F.col("overall").isNotNull() & F.col("reviewText").isNotNull())
    rows = _with_text(rows).withColumn("label", (F.col("overall") >= 4).cast("double"))
    train = rows.where(F.col("unixReviewTime") < split_time)
    held = rows.where(F.col("unixReviewTime") >= split_time)
    model = text_pipeline().fit(train.select("text", "label"))
    scored = model.transform(held)
    return scored.select("asin", "reviewerID", "unixReviewTime", "overall",
                         (F.col("prediction") == 1.0).alias("positive"))


def rating_factor_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_factor_model(tables.review_fact(spark, base_dir))


def rating_text_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_text_classifier(tables.review_fact(spark, base_dir))


def fair_product_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fair_product_ratings(tables.review_fact(spark, base_dir))
