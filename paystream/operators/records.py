"""Turning raw log rows into records.

A message log may hold exact copies of a row (a producer retry stored twice).
Rows that share their position in the log, ``(log_partition, log_offset)``,
are copies of one record and count once.  Re-sends with a new offset are new
records and count again, as they would in a stream fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from paystream.sources.schemas import RECORD_ID


def unique_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per log position (``id_cols``, by default partition and offset).

    Rows sharing a position are identical copies, so on a batch table this
    groups by every column and keeps the floating-point columns with ``max``
    (identical values, sign of zero and NaN kept): a hash aggregate with a
    map-side partial step, where ``dropDuplicates`` would sort.  On a stream
    the session setting ``paystream.stream.dedup`` chooses how (see
    :func:`_unique_in_stream`).  Project the columns you need first: the
    shuffle then carries only those.
    """
    ids = id_cols or RECORD_ID
    if df.isStreaming:
        return _unique_in_stream(df, ids)
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    keys = [c for c in df.columns if c not in floats]
    if not floats:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in floats]).select(*df.columns)


def live_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Non-tombstone records, one row per log position."""
    return unique_records(df.where(~F.col("deleted")), id_cols)


def is_number_above(col: Column, limit: float) -> Column:
    """True for a real number strictly above ``limit``; false for NaN and null.

    Spark orders NaN above every number, so ``NaN > 500`` is true there; the
    explicit NaN test keeps NaN out.
    """
    return F.coalesce((col > F.lit(limit)) & ~F.isnan(col), F.lit(False))


DEDUP_SETTING = "paystream.stream.dedup"


def _unique_in_stream(df: DataFrame, ids: list[str]) -> DataFrame:
    """Copies dropped on a stream; every seen position is kept in state.

    Where the source never stores a copy, as a Kafka topic, the session
    setting ``paystream.stream.dedup`` = ``none`` saves that state.
    """
    mode = df.sparkSession.conf.get(DEDUP_SETTING, "state").strip().lower()
    if mode not in ("state", "none"):
        raise ValueError(f"{DEDUP_SETTING} is {mode!r}; it can be 'state' or 'none'")
    return df if mode == "none" else df.dropDuplicates(ids)
