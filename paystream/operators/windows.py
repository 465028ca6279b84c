"""Event-time windows and freshness counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling_counts(df: DataFrame, key: str, ts: str = "event_ts",
                    size: str = "1 minute", name: str = "payment_count") -> DataFrame:
    """Rows per non-null key and epoch-aligned ``[start, end)`` window.

    Works on a batch table and on a stream (add ``withWatermark`` first to
    bound the state).
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key, F.window(F.col(ts), size))
            .agg(F.count(F.lit(1)).alias(name))
            .select(key, F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), name))


def fresh_rows(df: DataFrame, as_of: Column, seconds: int = 60, ts: str = "event_ts") -> DataFrame:
    """Rows with ``as_of - seconds < ts <= as_of``, compared in milliseconds.

    A row exactly ``seconds`` old is not fresh.
    """
    t = F.unix_millis(F.col(ts))
    now = F.unix_millis(as_of)
    # A coarse bound on the raw column (one extra second of slack) that folds
    # to a literal when as_of is one, so the scan can skip old row groups.
    coarse = ((F.col(ts) >= F.timestamp_micros(F.unix_micros(as_of) - F.lit((seconds + 1) * 1_000_000)))
              & (F.col(ts) <= F.timestamp_micros(F.unix_micros(as_of) + F.lit(1_000))))
    return df.where(coarse & (t > now - F.lit(seconds * 1000)) & (t <= now))
