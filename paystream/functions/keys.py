"""Record keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_missing_key(key: Column) -> Column:
    """Keep a present key; give a missing one a fresh random version-4 UUID.

    ``uuid()`` is non-deterministic: a recomputed partition gets new keys, so
    persist or write the result before using it twice.
    """
    return F.coalesce(key, F.expr("uuid()"))


def string_key(col: Column) -> Column:
    """A field as the record's string key."""
    return col.cast("string")


def stable_key(*cols: Column) -> Column:
    """A key that a rerun reproduces: the MD5 of the identifying columns.

    Unlike a random UUID, the same input row always gets the same key, so a
    retried or replayed job does not create new keys.
    """
    return F.md5(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]))
