"""Joins that survive a hot key.

Payments cluster on a few accounts: one account can hold a large share of all
payments.  A plain shuffle join sends every row of a key to one task, so a
key holding a third of the data makes one task do a third of the work.  The
joins here split such keys ("salting"): the large side spreads a hot key's
rows over several sub-keys and the small side repeats its matching rows once
per sub-key.  Only keys found hot are split; there are fewer of them than
shuffle partitions, so the map shipped with the plan stays small.

Broadcasting is never forced.  Adaptive execution turns a shuffle join into
a broadcast join at run time when the measured size of a side is under
``spark.sql.autoBroadcastJoinThreshold``; beyond it the shuffle join stays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.operators.ordered import ROWS_PER_RANGE, running_aggregates

SALT = "_salt"
BUCKET = "_band"


def hot_keys(df: DataFrame, key: str, rows_per_task: int = 2_000_000, partitions: int | None = None) -> dict:
    """Keys with more rows than a task should handle, with a split factor each.

    A key is hot if it has more than ``rows_per_task`` rows and more than an
    even share of all rows for one of ``partitions`` tasks (by default the
    shuffle partitions).  Fewer keys than partitions can have that, so all of
    them fit on the driver.  Runs one grouped count over the key column
    (pruned scan, partial aggregation).
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > rows_per_task)
    share = df.count() / partitions if not counts.isEmpty() else 0
    return {r[0]: int(math.ceil(r[1] / max(rows_per_task, share)))
            for r in counts.where(F.col("count") > share).collect()}


def _parts_of(key_col: Column, hot: dict) -> Column:
    if not hot:
        return F.lit(1)
    pairs = []
    for k, n in hot.items():
        pairs += [F.lit(k), F.lit(int(n))]
    return F.coalesce(F.element_at(F.create_map(*pairs), key_col), F.lit(1))


def salt_large_side(df: DataFrame, key: str, hot: dict, spread_by: list[str]) -> DataFrame:
    """Add ``_salt``: 0 for ordinary keys, a hash of ``spread_by`` mod parts for hot keys."""
    parts = _parts_of(F.col(key), hot)
    return df.withColumn(SALT, F.pmod(F.xxhash64(*spread_by), parts).cast("int"))


def repeat_small_side(df: DataFrame, key: str, hot: dict) -> DataFrame:
    """Add ``_salt``: one copy of each row per sub-key of its key (one for ordinary keys)."""
    parts = _parts_of(F.col(key), hot)
    return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), parts - 1)))


def fk_join(facts: DataFrame, dims: DataFrame, fact_key: str, dim_key: str,
            how: str = "inner", hot: dict | None = None,
            spread_by: list[str] | None = None) -> DataFrame:
    """Many-to-one equi-join of ``facts`` to ``dims`` with hot keys split.

    Column names of the two sides must be disjoint.  A null key matches
    nothing.  With ``hot`` empty this is a plain equi-join.
    """
    if not hot:
        return facts.join(dims, F.col(fact_key) == F.col(dim_key), how)
    f = salt_large_side(facts, fact_key, hot, spread_by or facts.columns)
    d = repeat_small_side(dims, dim_key, hot).withColumnRenamed(SALT, "_dim_salt")
    cond = (F.col(fact_key) == F.col(dim_key)) & (F.col(SALT) == F.col("_dim_salt"))
    return f.join(d, cond, how).drop(SALT, "_dim_salt")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, within_seconds: int,
                  how: str = "inner", hot: dict | None = None,
                  spread_by: list[str] | None = None) -> DataFrame:
    """Equi-join on the key for rows at most ``within_seconds`` apart, ends included.

    Both sides get a time band of width ``within_seconds``; two rows that can
    match lie in the same or neighbouring bands.  The right side repeats each
    row into its band and both neighbours, and the join key becomes
    (key, band): a key's rows spread over its bands instead of one task, and
    only rows of nearby times are compared.  Each matching pair is produced
    exactly once, so ``how="left"`` keeps left-outer semantics (an unmatched
    left row gives one row with null right columns).  Column names of the two
    sides must be disjoint.
    """
    width_us = int(within_seconds) * 1_000_000
    band_l = F.floor(F.unix_micros(F.col(left_ts)) / F.lit(width_us))
    band_r = F.floor(F.unix_micros(F.col(right_ts)) / F.lit(width_us))
    lft = left.withColumn(BUCKET, band_l)
    rgt = (right.withColumn("_rband", F.explode(F.array(band_r - 1, band_r, band_r + 1))))
    # Compared in epoch microseconds: Spark adds the day part of an interval
    # in the session time zone, which would bend the bound across DST changes.
    gap = F.abs(F.unix_micros(F.col(right_ts)) - F.unix_micros(F.col(left_ts)))
    cond = ((F.col(left_key) == F.col(right_key))
            & (F.col(BUCKET) == F.col("_rband"))
            & (gap <= F.lit(width_us)))
    if hot:
        lft = salt_large_side(lft, left_key, hot, spread_by or left.columns)
        rgt = repeat_small_side(rgt, right_key, hot).withColumnRenamed(SALT, "_rsalt")
        cond = cond & (F.col(SALT) == F.col("_rsalt"))
        return lft.join(rgt, cond, how).drop(BUCKET, "_rband", SALT, "_rsalt")
    return lft.join(rgt, cond, how).drop(BUCKET, "_rband")


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, ts: str, version_order: str,
               rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Every fact with the version of its ``key`` that held at its time ``ts``.

    Both sides have the columns ``key`` and ``ts``.  The version is the newest one
    at or before the fact's time; of several with one time, the one with the
    largest ``version_order`` holds.  It is added as the struct ``version``, null
    if there is none or the key is null.

    Facts and versions are merged in time order, and the last version seen is
    carried along, also from one range of rows to the next.  A key with many
    facts is therefore spread over as many tasks as its rows need.
    """
    changes = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(ts).alias("_at"), F.lit(0).alias("_side"), F.col(version_order).alias("_nth"),
        F.lit(None).cast(facts.select(F.struct("*").alias("f")).schema["f"].dataType).alias("_fact"),
        F.struct(*versions.columns).alias("version"))
    asked = facts.select(
        F.col(key).alias("_key"), F.col(ts).alias("_at"), F.lit(1).alias("_side"), F.xxhash64(*facts.columns).alias("_nth"),
        F.struct(*facts.columns).alias("_fact"), F.lit(None).cast(changes.schema["version"].dataType).alias("version"))
    merged = running_aggregates(asked.unionByName(changes), ["_key"], ["_at", "_side", "_nth"],
                                {"_held": ("last", "version")}, rows_per_range=rows_per_range)
    return merged.where("_side = 1").select("_fact.*", F.col("_held").alias("version"))
