"""Keep one row per key, chosen by an explicit order.

``dropDuplicates`` keeps an arbitrary row; these helpers keep the row that
comes first in a stated order (hand-off line, file and line, ...).  They are
written as a grouped ``min`` over a struct that leads with the order columns,
so Spark plans a partial aggregation: each map task collapses its own copies
of a key before the shuffle, and a hot key never sends all its rows to one
reducer, as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group): the row that
    is least by ``order`` (ascending, NULLs first).

    ``keep`` lists the output columns (default: all of ``df`` in its order).
    The order columns should make rows unique within a key, otherwise ties are
    broken by the remaining kept columns.
    """
    keys = list(keys)
    order = list(order)
    keep = list(keep) if keep is not None else list(df.columns)
    payload = [c for c in keep if c not in keys and c not in order]
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    outs = []
    for c in keep:
        if c in keys:
            outs.append(F.col(c))
        elif c in order:
            outs.append(F.col(f"_first.o{order.index(c)}").alias(c))
        else:
            outs.append(F.col(f"_first.p{payload.index(c)}").alias(c))
    return best.select(*outs)


def first_rows_by_unique_order(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows of ``df`` that are first per ``keys`` when ``order`` is a column
    that identifies rows (unique, never NULL), all columns kept.

    The least ``order`` per key is a narrow hash aggregation; the winning
    rows are then picked with a left-semi join on ``order``.  Because the
    payload never passes through an aggregate, Spark prunes it to the columns
    a caller selects, all the way down to the scan.
    """
    winners = df.groupBy(*keys).agg(F.min(order).alias(order)).select(order)
    return df.join(winners, order, "left_semi")


def first_products(product_dim: DataFrame) -> DataFrame:
    """Staged products made unique by asin, the lowest hand-off line winning.

    All NULL asins count as one asin.  The ``line_no`` column (unique per
    staged row) is dropped.
    """
    cols = ["asin", "category_id", "title", "description", "price", "brand_id"]
    return first_rows_by_unique_order(product_dim, ["asin"], "line_no").select(*cols)


def first_customers(customer_dim: DataFrame) -> DataFrame:
    """Staged customers made unique by reviewerID, the lowest line winning."""
    return first_rows_by_unique_order(customer_dim, ["reviewerID"], "line_no").select(
        "reviewerID", "reviewerName")
