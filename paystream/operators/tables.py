"""Changelog to table: latest row per key, compaction and retention.

A keyed changelog holds successive versions of each key; a tombstone
(``deleted`` true) removes the key and a later row re-creates it.  All rows of
one key share a log partition, so the log offset orders a key's versions: the
last arrival wins even when its event time is older.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: str = "log_offset") -> DataFrame:
    """The row with the largest ``order`` per ``key``, tombstones included.

    One grouped ``max_by`` over a struct of the row: partial aggregation runs
    before the shuffle, so each task ships at most one version per key it
    has seen.  Exact copies tie on ``order`` and are interchangeable.  Rows
    with a null key are dropped.
    """
    cols = [c for c in df.columns if c != key]
    latest = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row")))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def current_table(df: DataFrame, key: str, order: str = "log_offset") -> DataFrame:
    """Latest state per key with deleted keys removed and ``deleted`` dropped.

    The tombstone test runs after the latest row is chosen; filtering before
    would revive the version a tombstone removed.  A table without ``deleted``
    is current already and comes back as it is.
    """
    if "deleted" not in df.columns:
        return df
    latest = latest_by_key(df, key, order)
    return latest.where(~F.col("deleted")).drop("deleted")


def compact_log(df: DataFrame, key: str, order: str = "log_offset") -> DataFrame:
    """Shrink a keyed log to its last record per key, keeping tombstones.

    Compacting twice changes nothing, and the current table of the output
    equals that of the input.
    """
    return latest_by_key(df, key, order).select(*df.columns)


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_micros(text: str) -> int:
    """Microseconds of a duration such as ``"5 minutes"`` or ``"7 days"`` (fixed-length days)."""
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*", text.lower())
    if not m:
        raise ValueError(f"unsupported duration {text!r}")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)] * 1_000_000


def expire_by_age(df: DataFrame, as_of: Column, horizon: str = "5 minutes",
                  ts: str = "event_ts") -> DataFrame:
    """Keep records whose time is at or after ``as_of - horizon``.

    ``as_of`` is a Column (a literal or a scalar subquery).  The bound is
    computed in epoch microseconds, so it does not depend on the session
    time zone.
    """
    bound = F.timestamp_micros(F.unix_micros(as_of) - F.lit(duration_micros(horizon)))
    return df.where(F.col(ts) >= bound)
