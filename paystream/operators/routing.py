"""Stateless record operators: filter, value mapping, branching, re-keying, observing."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


UNDEFINED = "undefined"


def keep_above(df: DataFrame, col: str, limit: float) -> DataFrame:
    """Rows whose ``col`` is a real number strictly above ``limit``.

    Written as a bare comparison (a null result drops the row) so the
    ``> limit`` part reaches the Parquet scan as a pushed filter.
    """
    c = F.col(col)
    return df.where((c > F.lit(limit)) & ~F.isnan(c))


def map_values(df: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """Rewrite payload columns, keeping the key and column order."""
    return df.withColumns(changes)


def first_match(branches: list[tuple[str, Column]], default: str = UNDEFINED) -> Column:
    """Name of the first branch whose predicate is true; ``default`` otherwise.

    A null predicate counts as false, so a null field falls to ``default``.
    """
    expr = None
    for name, pred in branches:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def card_branches(card_type: Column) -> list[tuple[str, Column]]:
    """Debit, then Credit: exact, case- and space-sensitive matches."""
    return [("debit", card_type == F.lit("Debit")), ("credit", card_type == F.lit("Credit"))]


def rekey(df: DataFrame, key: Column, partitions: int | None = None) -> DataFrame:
    """Put ``key`` in front as the record key, optionally hash-partitioned by it.

    Hash-partitioning puts each key in one task; with a key holding a large
    share of the rows prefer a bucketed write, which spreads the writing.
    """
    out = df.select(key.alias("key"), *df.columns)
    return out.repartition(partitions, "key") if partitions else out


def observe_flow(df: DataFrame, name: str = "payment_flow") -> tuple[DataFrame, Observation]:
    """Count rows and tombstones and track the newest event time as rows pass.

    Returns the unchanged rows and an ``Observation`` whose values are ready
    after the first action on them.  No row is changed, collected or logged.
    """
    obs = Observation(name)
    observed = df.observe(obs, *flow_metrics())
    return observed, obs


def flow_metrics() -> list[Column]:
    """Row count, tombstone count and newest event time, as aggregate columns."""
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("deleted")).alias("tombstones"),
            F.max("event_ts").alias("max_event_ts")]


def log_sample(df: DataFrame, what: str, n: int = 5,
               logger: logging.Logger | None = None) -> None:
    """Log at most ``n`` rows of ``df`` - a bounded peek, never the whole data."""
    log = logger or logging.getLogger("paystream")
    if log.isEnabledFor(logging.INFO):
        for row in df.limit(n).collect():
            log.info("%s: %s", what, row.asDict())
