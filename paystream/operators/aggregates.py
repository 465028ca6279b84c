"""Grouped counts and totals.

Grouping keys are few (card types) or skewed (one hot account); grouped
aggregates combine partially before the shuffle, so only one partial row per
key and task crosses the network whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded_total(col: str) -> Column:
    """``0.0`` plus the sum of a column: nulls skipped, 0.0 when all are null,
    NaN propagates."""
    return F.lit(0.0) + F.coalesce(F.sum(F.col(col)), F.lit(0.0))


def count_by(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def total_by(df: DataFrame, key: str, col: str, name: str = "total") -> DataFrame:
    """Folded total of ``col`` per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(folded_total(col).alias(name))
