"""Counts, totals, windows and running totals over payment records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators.aggregates import count_by, folded_total, total_by
from paystream.operators.ordered import ROWS_PER_RANGE, running_aggregates
from paystream.operators.windows import fresh_rows, tumbling_counts
from paystream.plans.payments import payment_records
from paystream.plans.tables import latest_event_time
from paystream.sources.logs import read_table

EVENT_ORDER = ["event_ts", "log_partition", "log_offset"]


def card_type_counts(payments: DataFrame) -> DataFrame:
    """All-time record count per card type, taken as is (null dropped)."""
    recs = payment_records(payments, "card_type", "log_partition", "log_offset")
    return count_by(recs, "card_type", "payment_count")


def card_type_totals(payments: DataFrame) -> DataFrame:
    """All-time total per card type, folded from 0.0."""
    recs = payment_records(payments, "card_type", "amount", "log_partition", "log_offset")
    return total_by(recs, "card_type", "amount", "total")


def account_totals(payments: DataFrame) -> DataFrame:
    """Record count and folded total per account id (exact string)."""
    recs = payment_records(payments, "account_id", "amount", "log_partition", "log_offset")
    return (recs.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 folded_total("amount").alias("total_amount")))


def minute_counts(payments: DataFrame, size: str = "1 minute") -> DataFrame:
    """Records per card type per epoch-aligned tumbling window; late rows count."""
    recs = payment_records(payments, "card_type", "event_ts", "log_partition", "log_offset")
    return tumbling_counts(recs, "card_type", "event_ts", size)


def minute_counts_no_grace(payments: DataFrame, size_seconds: int = 60,
                           offsets_per_range: int = 1_000_000) -> DataFrame:
    """Tumbling counts that drop a record once its window has closed.

    Stream time is kept per (card type, log partition) in offset order: a
    record is dropped when an earlier record of the same card type and
    partition has an event time at or after the end of the record's window.
    The running maximum is computed in two passes (see
    :mod:`paystream.operators.ordered`), so a busy card type is not one task.
    """
    recs = payment_records(payments, "card_type", "event_ts", "log_partition", "log_offset")
    recs = recs.where(F.col("card_type").isNotNull()).withColumn(
        "_us", F.unix_micros("event_ts"))
    clocked = running_aggregates(
        recs, by=["card_type", "log_partition"], order=["log_offset"],
        range_col=F.col("log_offset"), aggs={"_clock": ("max", "_us")},
        inclusive=False, width=offsets_per_range)
    width = size_seconds * 1_000_000
    window_end = (F.floor(F.col("_us") / F.lit(width)) + 1) * F.lit(width)
    kept = clocked.where(F.col("_clock").isNull() | (F.col("_clock") < window_end))
    return tumbling_counts(kept, "card_type", "event_ts", f"{size_seconds} seconds")


def last_minute(payments: DataFrame, as_of: Column | None = None, seconds: int = 60) -> DataFrame:
    """Records per card type with ``as_of - seconds < event_ts <= as_of``.

    ``as_of`` defaults to the newest record's event time.
    """
    recs = payment_records(payments, "card_type", "event_ts", "log_partition", "log_offset")
    if as_of is None:
        as_of = latest_event_time(payments.where(~F.col("deleted")))
    return count_by(fresh_rows(recs, as_of, seconds), "card_type", "payment_count")


def running_totals(payments: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Count and total of the record's card type after each record, in event order."""
    recs = payment_records(payments, "card_type", "amount", "event_ts",
                           "log_partition", "log_offset")
    recs = recs.where(F.col("card_type").isNotNull())
    out = running_aggregates(
        recs, by=["card_type"], order=EVENT_ORDER, rows_per_range=rows_per_range,
        aggs={"running_count": ("count", "amount"), "running_total": ("sum", "amount")})
    return out.select("log_partition", "log_offset", "card_type", "running_count", "running_total")


def counts_with_payments(payments: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Raw payment rows and running card-type counts in one output.

    Payment rows: kind ``payment``, key payment id, amount.  Count rows:
    kind ``count``, key card type, the running count in event order.
    """
    recs = payment_records(payments, "payment_id", "card_type", "amount", "event_ts",
                           "log_partition", "log_offset")
    pay_rows = recs.select(F.lit("payment").alias("kind"), F.col("payment_id").alias("key"),
                           "log_partition", "log_offset", "amount",
                           F.lit(None).cast("bigint").alias("payment_count"))
    counted = running_aggregates(
        recs.where(F.col("card_type").isNotNull()), by=["card_type"], order=EVENT_ORDER,
        rows_per_range=rows_per_range, aggs={"payment_count": ("count", "card_type")})
    count_rows = counted.select(F.lit("count").alias("kind"), F.col("card_type").alias("key"),
                                "log_partition", "log_offset",
                                F.lit(None).cast("double").alias("amount"), "payment_count")
    return pay_rows.unionByName(count_rows)


# ---------------------------------------------------------------- jobs

def payment_count_by_card_type(spark: SparkSession, folder: str) -> DataFrame:
    """All-time payment record count per card type, card types taken as written."""
    return card_type_counts(read_table(spark, folder, "card_payments"))


def payment_total_by_card_type(spark: SparkSession, folder: str) -> DataFrame:
    """All-time amount total per card type, folded from 0.0 (NaN propagates, nulls skipped)."""
    return card_type_totals(read_table(spark, folder, "card_payments"))


def payment_total_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Record count and amount total per account id, every re-send counted as in a stream fold."""
    return account_totals(read_table(spark, folder, "card_payments"))


def per_minute_card_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per card type in one-minute epoch-aligned windows; late records still count."""
    return minute_counts(read_table(spark, folder, "card_payments"))


def per_minute_counts_no_grace(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute counts that drop a record once its window closed, clock per card type and partition."""
    return minute_counts_no_grace(read_table(spark, folder, "card_payments"))


def last_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per card type in the minute before the newest record (exactly 60 s old excluded)."""
    return last_minute(read_table(spark, folder, "card_payments"))


def running_card_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and total of the card type after each record, in event order (a table's changelog)."""
    return running_totals(read_table(spark, folder, "card_payments"))


def counts_mixed_with_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment records and running card-type counts in one output, as one shared topic would hold them."""
    return counts_with_payments(read_table(spark, folder, "card_payments"))


# Reference SQL (DuckDB, over views named like the tables).

_RECORDS = "WITH r AS (SELECT DISTINCT * FROM card_payments WHERE NOT deleted)\n"

PAYMENT_COUNT_BY_CARD_TYPE_SQL = _RECORDS + """
SELECT card_type, count(*) AS payment_count FROM r WHERE card_type IS NOT NULL GROUP BY card_type
"""

PAYMENT_TOTAL_BY_CARD_TYPE_SQL = _RECORDS + """
SELECT card_type, 0.0 + coalesce(sum(amount), 0.0) AS total
FROM r WHERE card_type IS NOT NULL GROUP BY card_type
"""

PAYMENT_TOTAL_BY_ACCOUNT_SQL = _RECORDS + """
SELECT account_id, count(*) AS payment_count, 0.0 + coalesce(sum(amount), 0.0) AS total_amount
FROM r WHERE account_id IS NOT NULL GROUP BY account_id
"""

PER_MINUTE_CARD_TYPE_COUNTS_SQL = _RECORDS + """
SELECT card_type, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS payment_count
FROM r WHERE card_type IS NOT NULL GROUP BY ALL
"""

PER_MINUTE_COUNTS_NO_GRACE_SQL = _RECORDS + """,
c AS (SELECT *, max(event_ts) OVER (PARTITION BY card_type, log_partition ORDER BY log_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
             time_bucket(INTERVAL 1 MINUTE, event_ts) AS ws
      FROM r WHERE card_type IS NOT NULL)
SELECT card_type, ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, count(*) AS payment_count
FROM c WHERE clock IS NULL OR clock < ws + INTERVAL 1 MINUTE
GROUP BY ALL
"""

LAST_MINUTE_COUNTS_SQL = _RECORDS + """,
m AS (SELECT epoch_us(max(event_ts)) // 1000 AS now FROM r)
SELECT card_type, count(*) AS payment_count
FROM r, m
WHERE card_type IS NOT NULL AND epoch_us(event_ts) // 1000 > now - 60000
  AND epoch_us(event_ts) // 1000 <= now
GROUP BY card_type
"""

RUNNING_CARD_TYPE_TOTALS_SQL = _RECORDS + """
SELECT log_partition, log_offset, card_type,
       count(*) OVER w AS running_count,
       0.0 + coalesce(sum(amount) OVER w, 0.0) AS running_total
FROM r WHERE card_type IS NOT NULL
WINDOW w AS (PARTITION BY card_type ORDER BY event_ts, log_partition, log_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COUNTS_MIXED_WITH_PAYMENTS_SQL = _RECORDS + """
SELECT 'payment' AS kind, payment_id AS key, log_partition, log_offset, amount,
       CAST(NULL AS BIGINT) AS payment_count
FROM r
UNION ALL
SELECT 'count', card_type, log_partition, log_offset, CAST(NULL AS DOUBLE),
       count(*) OVER (PARTITION BY card_type ORDER BY event_ts, log_partition, log_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
FROM r WHERE card_type IS NOT NULL
"""
