"""reviewforge: product-review analytics on Spark.

The package turns raw review feeds and a product-metadata dump into a clean
warehouse (categories, brands, products, reviews, customers), audits that
warehouse for missing and orphaned keys, and answers analytical questions
about reviewers, brands, prices and categories.  Every job is a DataFrame
function: inputs are DataFrames (or table folders), outputs are DataFrames,
and all heavy work runs as Spark joins, aggregations, windows and shuffles.

Layout:
    sources/    readers for the staged tables, the raw JSON and TSV feeds,
                CSV shards and JDBC tables
    functions/  column expressions: price and vote parsing, text sanitising,
                category names from file names
    operators/  reusable relational building blocks: first-row dedupe,
                dense ids, NULL-aware anti joins, order statistics, top-n,
                heavy hitters, connected components
    plans/      the jobs: analytical questions, audits, normalisation of the
                JSON and TSV feeds, warehouse loading, physical layouts,
                learned models
    streaming/  Structured Streaming ingestion and monitoring of the feed
"""

__version__ = "0.1.0"
