"""Filter URLs by a tree of path templates for each host.

Paths of a host are generalised from the root down: at every level a segment that
holds enough of its branch's URLs stays a branch, all others become the wildcard
``*``.  Sibling branches whose share of blocked labels does not differ
significantly from that of all labelled siblings are merged.  A template is rejected
when the smoothed share of blocked URLs among its labelled ones is high; templates
without labels are allowed.  All of it runs as DataFrame operations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.session import checkpointed

#: (host, path, verdict): the listed host and its subdomains, for paths that start so.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: F.Column) -> F.Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _LOWER)


def url_path(url: F.Column) -> F.Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: F.Column, path: F.Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> F.Column:
    """struct(rule, verdict) of the longest fitting rule; null where none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return F.coalesce(*fits)


def path_templates(urls: DataFrame, depth: int = 4, min_urls: int = 5, min_share: float = 0.02) -> DataFrame:
    """Add ``template`` to rows of (host, path, ...).

    A segment is constant if it holds ``min_urls`` URLs and ``min_share`` of those
    that share its parent template, so a template has at most 1 / min_share constant
    children.  From ``depth`` levels on, the first level without a constant segment and all below it are one wildcard ``**``.
    """
    parts = F.filter(F.split("path", "/"), lambda part: part != "")
    urls = urls.withColumn("_parts", parts).withColumn("template", F.lit(""))
    for level in count():
        part = F.get("_parts", F.lit(level))
        counts = urls.where(part.isNotNull()).groupBy("host", "template", part.alias("_part")).agg(F.count("*").alias("n"))
        totals = counts.groupBy("host", "template").agg(F.sum("n").alias("total"))
        constant = (counts.where(F.col("n") >= min_urls).join(totals, ["host", "template"])
                    .where(F.col("n") >= min_share * F.col("total"))
                    .groupBy("host", "template").agg(F.collect_list("_part").alias("_constant")))
        if level >= depth and constant.isEmpty():
            break
        name = F.when(F.array_contains("_constant", part), part).otherwise(F.lit("*"))
        urls = urls.join(constant, ["host", "template"], "left")
        urls = checkpointed(urls.withColumn("template", F.when(part.isNull(), F.col("template"))
                                            .otherwise(F.concat("template", F.lit("/"), name))).drop("_constant"))
    deeper = F.size("_parts") > level
    return urls.withColumn("template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))
                           ).drop("_parts")


def judge_templates(urls: DataFrame, threshold: float = 0.8, prior: float = 1.0, critical: float = 1.96) -> DataFrame:
    """(host, template, purity, rejected) from rows of (host, template, label).

    ``label`` is allow, block or null.  Templates with the same parent are merged when
    their share of blocked labels is within ``critical`` standard errors of that of all
    the parent's labelled URLs.  ``purity`` is that share with ``prior`` labels of either kind
    added, so a template without labels has 0.5.
    """
    parent = F.regexp_replace("template", r"/[^/]*$", "")
    counts = (urls.groupBy("host", "template")
              .agg(F.count("label").alias("labels"), F.count_if(F.col("label") == "block").alias("blocked"))
              .withColumn("parent", F.when(F.col("template").endswith("/*"), F.regexp_replace(parent, r"/[^/]*$", ""))
                          .otherwise(parent)))
    pools = counts.groupBy("host", "parent").agg(F.sum("labels").alias("all_labels"), F.sum("blocked").alias("all_blocked"))
    share = F.try_divide("all_blocked", "all_labels")
    near = F.abs(F.col("blocked") - F.col("labels") * share) <= critical * F.sqrt(F.col("labels") * share * (1 - share))
    counts = (counts.join(pools, ["host", "parent"])
              .withColumn("branch", F.when((F.col("labels") > 0) & near, F.lit("*")).otherwise(F.col("template"))))
    merged = counts.groupBy("host", "parent", "branch").agg(
        ((F.sum("blocked") + prior) / (F.sum("labels") + 2 * prior)).alias("purity"))
    return (counts.join(merged, ["host", "parent", "branch"])
            .select("host", "template", "purity", (F.col("purity") >= threshold).alias("rejected")))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, **template_options) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for every row of (page_id, url).

    Rules label the URLs that they fit and decide them; the templates learnt from these
    labels decide the rest.  A null URL, or one without ``://``, has an empty host and path
    and is judged like any other.  Repeated rows are kept; other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("_fit", rule_of(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("_fit.rule").alias("rule"), F.col("_fit.verdict").alias("label")))
    urls = path_templates(urls, **template_options)
    judged = judge_templates(urls)
    method = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return (urls.join(judged, ["host", "template"])
            .select("page_id", "host", "path", "rule", F.coalesce("label", method).alias("verdict"), "template", "purity"))


def filter_urls_job(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(spark.read.parquet(f"{tables}/pages.parquet"))
