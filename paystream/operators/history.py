"""From versions to periods: when which values of a key held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_at(df: DataFrame, key: str, at: str, order: str = "log_offset") -> DataFrame:
    """One row per ``key`` and ``at``: the one with the largest ``order``.

    All rows of a key come together, so :func:`periods` needs no further shuffle.
    """
    rest = [c for c in df.columns if c not in (key, at)]
    newest = df.repartition(key).groupBy(key, at).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
    return newest.select(key, at, "_row.*")


def periods(versions: DataFrame, key: str, at: str, values: list[str], live: Column) -> DataFrame:
    """The periods in which a key's ``values`` held, from ``valid_from`` up to ``valid_to`` (null: still).

    ``versions`` has one row per ``key`` and ``at``.  A version holds until the
    next one; successive versions with equal values form one period.  Versions that
    are not ``live`` end a period and have none of their own.
    """
    by_time = Window.partitionBy(key).orderBy("valid_from")
    state = F.when(live, F.struct(*values))
    return (versions.select(key, F.col(at).alias("valid_from"), state.alias("_state"))
            .withColumn("_before", F.lag("_state").over(by_time))
            .where(~F.col("_state").eqNullSafe(F.col("_before")))
            .withColumn("valid_to", F.lead("valid_from").over(by_time))
            .where("_state is not null").select(key, "_state.*", "valid_from", "valid_to"))
