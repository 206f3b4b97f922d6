"""Key membership tests between a child table and a parent table.

``NOT IN (subquery)`` follows SQL three-valued logic: it is true for every
row when the parent is empty, unknown for a NULL child key, and never true
when the parent holds a NULL.  Spark plans a literal ``NOT IN`` as a
broadcast nested-loop join; here it is an equi-join against the distinct
non-NULL parent keys plus two one-row aggregates (parent size and parent
NULL count) used as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parent_keys(parent: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct non-NULL keys of ``parent`` under the name ``alias``."""
    return parent.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def with_match_flag(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                    flag: str) -> DataFrame:
    """Add boolean ``flag``: the child key equals some non-NULL parent key."""
    alias = f"_{flag}_key"
    keys = parent_keys(parent, parent_key, alias)
    joined = child.join(keys, child[child_key] == keys[alias], "left")
    return joined.withColumn(flag, F.col(alias).isNotNull()).drop(alias)


def _size_and_nulls(parent: DataFrame, key: str) -> tuple[Column, Column]:
    """Rows of ``parent`` and those with a null key, counted in one pass."""
    both = parent.select(F.struct(F.count(F.lit(1)).alias("size"), F.count_if(F.col(key).isNull()).alias("nulls"))).scalar()
    return both["size"], both["nulls"]


def not_in_condition(child_key: Column, matched: Column, parent: DataFrame,
                     parent_key: str) -> Column:
    """The SQL truth of ``child_key NOT IN (SELECT parent_key FROM parent)``,
    as a Column that is true only where SQL would keep the row."""
    size, nulls = _size_and_nulls(parent, parent_key)
    return (size == 0) | (child_key.isNotNull() & ~matched & (nulls == 0))


def rows_not_in(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows (duplicates kept) for which ``child_key NOT IN parent`` is true."""
    keys = parent.select(F.col(parent_key).alias(child_key))
    unmatched = child.join(keys, child_key, "left_anti")
    size, nulls = _size_and_nulls(parent, parent_key)
    return unmatched.where((size == 0) | (F.col(child_key).isNotNull() & (nulls == 0)))


def rows_without_match(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key equals no non-NULL parent key; NULL child keys included."""
    keys = parent.select(F.col(parent_key).alias(child_key))
    return child.join(keys, child_key, "left_anti")
