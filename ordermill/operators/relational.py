"""Relational building blocks the reports share.

Joins are written as plain equi-joins; Spark picks broadcast or sort-merge from table
statistics (``spark.sql.autoBroadcastJoinThreshold``) and adaptive execution revisits the
choice with measured stage sizes, splitting skewed partitions of hot keys. Helpers here
cover the cases where semantics, not strategy, need care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(col: str | Column, subquery: DataFrame) -> Column:
    """SQL ``col NOT IN (subquery)`` with its NULL rules.

    One NULL in the subquery makes the predicate unknown for every row, so nothing passes;
    a plain left-anti join would keep rows. Spark plans this as a null-aware anti join.
    """
    c = F.col(col) if isinstance(col, str) else col
    return ~c.isin(subquery)


def anti_join_not_in(df: DataFrame, col: str, subquery: DataFrame, sub_col: str) -> DataFrame:
    """Rows of ``df`` where ``col NOT IN (SELECT sub_col FROM subquery)``, SQL NULL rules kept.

    Spark's null-aware anti join needs the subquery broadcast; this form stays a plain
    equi anti join (sort-merge at scale, over de-duplicated keys) with two scalar guards:
    a NULL in the subquery empties the result, and a NULL ``col`` passes only when the
    subquery is empty.
    """
    keys = subquery.select(F.col(sub_col).alias("__key"))
    guard = keys.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count("__key").alias("non_null"))).scalar()
    no_null_in_subquery = guard["n"] == guard["non_null"]
    subquery_empty = guard["n"] == 0
    kept = df.where(no_null_in_subquery & (F.col(col).isNotNull() | subquery_empty))
    return kept.join(keys.where(F.col("__key").isNotNull()).distinct(), F.col(col) == F.col("__key"), "left_anti")


def semi_join(df: DataFrame, other: DataFrame, on, distinct_first: bool = False) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (EXISTS / IN), each kept once.

    ``distinct_first`` de-duplicates the probe keys with a partial (map-side) aggregate
    before the shuffle, so a hot key that holds a large share of ``other`` sends one row
    per task instead of all its copies.
    """
    if distinct_first and isinstance(on, (list, tuple)) and all(isinstance(c, str) for c in on):
        other = other.select(*on).distinct()
    return df.join(other, on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on, distinct_first: bool = False) -> DataFrame:
    """Rows of ``df`` with no match in ``other`` (NOT EXISTS)."""
    if distinct_first and isinstance(on, (list, tuple)) and all(isinstance(c, str) for c in on):
        other = other.select(*on).distinct()
    return df.join(other, on, "left_anti")


def top_k(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """``ORDER BY ... LIMIT k``; Spark runs it as a per-partition top-k, not a full sort.

    ``k`` of None (or negative) keeps every row in order.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None or k < 0 else ordered.limit(k)
