"""Jobs over the payment log: filter, round up, split, fan-out, re-key,
validation and flow metrics.

A payment *record* is a non-tombstone row, counted once per log position;
re-sends and corrections with new offsets are further records, as a
stream consumer would see them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.numeric import ceil_whole
from paystream.functions.time import epoch_millis
from paystream.operators.records import is_number_above, live_records, unique_records
from paystream.operators.routing import (card_branches, first_match, flow_metrics,
                                         keep_above, rekey)
from paystream.plans.tables import latest_event_time
from paystream.sources.logs import read_table
from paystream.sources.schemas import PAYMENT_COLUMNS

HIGH_VALUE_LIMIT = 500.0


def payment_records(payments: DataFrame, *cols: str) -> DataFrame:
    """Non-tombstone payment rows, once per log position, with ``cols`` (default all)."""
    keep = list(cols) if cols else PAYMENT_COLUMNS
    needed = list(dict.fromkeys([*keep, "log_partition", "log_offset", "deleted"]))
    return live_records(payments.select(*needed)).select(*keep)


def high_value(payments: DataFrame, limit: float = HIGH_VALUE_LIMIT) -> DataFrame:
    """Payment records with an amount strictly above ``limit`` (NaN and null excluded).

    Copies of a record are identical, so the filter runs before copies are
    removed: it reaches the Parquet scan and only kept rows are shuffled.
    """
    return payment_records(keep_above(payments, "amount", limit))


def rounded(payments: DataFrame) -> DataFrame:
    """Payment records with the amount rounded up to a whole number."""
    return payment_records(payments).withColumn("amount", ceil_whole(F.col("amount")))


def branched(payments: DataFrame) -> DataFrame:
    """Payment records tagged with their branch: debit, credit or undefined."""
    recs = payment_records(payments, "payment_id", "card_type", "amount",
                           "log_partition", "log_offset")
    return recs.select(first_match(card_branches(F.col("card_type"))).alias("branch"),
                       "payment_id", "card_type", "amount", "log_partition", "log_offset")


def fanned_out(payments: DataFrame, limit: float = HIGH_VALUE_LIMIT) -> DataFrame:
    """One read feeding three outputs: rounded, branch and high-value rows.

    Each record becomes up to three rows through one ``explode``; the target
    column then routes the rows to their outputs (``partitionBy("target")``
    when written).  Rounding builds a new column, so the other targets keep
    the original amount.
    """
    recs = payment_records(payments, "payment_id", "card_type", "amount",
                           "log_partition", "log_offset")
    amount = F.col("amount")
    targets = F.array(
        F.struct(F.lit("rounded").alias("target"), ceil_whole(amount).alias("amount")),
        F.struct(first_match(card_branches(F.col("card_type"))).alias("target"),
                 amount.alias("amount")),
        F.when(is_number_above(amount, limit),
               F.struct(F.lit("high_value").alias("target"), amount.alias("amount"))))
    exploded = recs.select("log_partition", "log_offset", "payment_id",
                           F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("t"))
    return exploded.select(F.col("t.target").alias("target"), "log_partition", "log_offset",
                           "payment_id", F.col("t.amount").alias("amount"))


def rekeyed_by_account(payments: DataFrame) -> DataFrame:
    """Payment records keyed by account id.

    Stored with :func:`paystream.plans.outputs.rekeyed_copy_job`, which
    buckets the copy by the key: all records of one account land in one
    bucket, written in parallel by every task (a busy account is not one
    writer), and later joins by account read co-located buckets.
    """
    recs = payment_records(payments)
    out = rekey(recs, F.col("account_id"))
    return out.select("key", "payment_id", "account_id", "card_number", "card_type", "amount",
                      "event_ts", F.col("log_partition").alias("source_partition"),
                      F.col("log_offset").alias("source_offset"))


# ---------------------------------------------------------------- validation

PAYLOAD_FIELDS = ["account_id", "card_number", "card_type", "amount"]


def validity_reason(df: DataFrame) -> Column:
    """Null when a payment row fits its schema, else why it does not.

    The schema allows no null field: a live payment has all payload fields,
    a tombstone has none.  Only nulls are checked.
    """
    nulls = [F.col(c).isNull() for c in PAYLOAD_FIELDS]
    any_null = nulls[0] | nulls[1] | nulls[2] | nulls[3]
    all_null = nulls[0] & nulls[1] & nulls[2] & nulls[3]
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in PAYLOAD_FIELDS])
    return (F.when(F.col("deleted").isNull(), F.lit("deleted flag is null"))
            .when(~F.col("deleted") & any_null, F.concat(F.lit("null field(s): "), missing))
            .when(F.col("deleted") & ~all_null, F.lit("tombstone carries a payload")))


def checked(payments: DataFrame) -> DataFrame:
    """All payment records (tombstones included) with a ``reason`` column (null = valid)."""
    return unique_records(payments).withColumn("reason", validity_reason(payments))


def valid_payments(payments: DataFrame) -> DataFrame:
    """Payment records that fit the schema (live with all fields, or an empty tombstone)."""
    return checked(payments).where(F.col("reason").isNull()).drop("reason")


def quarantined_payments(payments: DataFrame) -> DataFrame:
    """Payment records that break the schema, with the reason."""
    return checked(payments).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- jobs

def high_value_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Filter job: payment records with an amount strictly above 500."""
    return high_value(read_table(spark, folder, "card_payments"))


def rounded_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Map job: payment records with the amount rounded up to a whole number."""
    return rounded(read_table(spark, folder, "card_payments"))


def payments_by_card_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Split job: each payment record tagged debit, credit or undefined by its card type."""
    return branched(read_table(spark, folder, "card_payments"))


def payment_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """One read feeding the rounded, branch and high-value outputs."""
    return fanned_out(read_table(spark, folder, "card_payments"))


def payments_rekeyed_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Payment records keyed and hash-partitioned by account id."""
    return rekeyed_by_account(read_table(spark, folder, "card_payments"))


def validated_payment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Payment records that fit the declared schema (the others go to quarantine)."""
    return valid_payments(read_table(spark, folder, "card_payments"))


def payment_flow_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, tombstones and newest event time over every row as read."""
    return read_table(spark, folder, "card_payments").agg(*flow_metrics())


def record_ages(payments: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Event time and age relative to ``as_of``, both in epoch milliseconds.

    ``as_of`` defaults to the newest record's event time (a scalar subquery).
    """
    recs = payment_records(payments, "event_ts", "log_partition", "log_offset")
    if as_of is None:
        as_of = latest_event_time(payments.where(~F.col("deleted")))
    event_ms = epoch_millis(F.col("event_ts"))
    return recs.select("log_partition", "log_offset", event_ms.alias("event_ms"),
                       (epoch_millis(as_of) - event_ms).alias("age_ms"))


def payment_record_age(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment record's event time and age in epoch milliseconds, relative to the newest record."""
    return record_ages(read_table(spark, folder, "card_payments"))


# Reference SQL (DuckDB, over views named like the tables).

_PAYMENT_RECORDS = "WITH r AS (SELECT DISTINCT * FROM card_payments WHERE NOT deleted)\n"

HIGH_VALUE_PAYMENTS_SQL = _PAYMENT_RECORDS + """
SELECT payment_id, account_id, card_number, card_type, amount, event_ts, log_partition, log_offset
FROM r WHERE amount > 500 AND NOT isnan(amount)
"""

ROUNDED_PAYMENTS_SQL = _PAYMENT_RECORDS + """
SELECT payment_id, account_id, card_number, card_type,
       CASE WHEN isnan(amount) OR abs(amount) >= 4503599627370496 THEN amount
            ELSE CAST(ceil(amount) AS DOUBLE) END AS amount,
       event_ts, log_partition, log_offset
FROM r
"""

PAYMENTS_BY_CARD_BRANCH_SQL = _PAYMENT_RECORDS + """
SELECT CASE WHEN card_type = 'Debit' THEN 'debit' WHEN card_type = 'Credit' THEN 'credit'
            ELSE 'undefined' END AS branch,
       payment_id, card_type, amount, log_partition, log_offset
FROM r
"""

PAYMENT_FAN_OUT_SQL = _PAYMENT_RECORDS + """
SELECT 'rounded' AS target, log_partition, log_offset, payment_id,
       CASE WHEN isnan(amount) OR abs(amount) >= 4503599627370496 THEN amount
            ELSE CAST(ceil(amount) AS DOUBLE) END AS amount
FROM r
UNION ALL
SELECT CASE WHEN card_type = 'Debit' THEN 'debit' WHEN card_type = 'Credit' THEN 'credit'
            ELSE 'undefined' END, log_partition, log_offset, payment_id, amount
FROM r
UNION ALL
SELECT 'high_value', log_partition, log_offset, payment_id, amount
FROM r WHERE amount > 500 AND NOT isnan(amount)
"""

PAYMENTS_REKEYED_BY_ACCOUNT_SQL = _PAYMENT_RECORDS + """
SELECT account_id AS key, payment_id, account_id, card_number, card_type, amount, event_ts,
       log_partition AS source_partition, log_offset AS source_offset
FROM r
"""

VALID_PAYMENTS_SQL = """
SELECT DISTINCT * FROM card_payments
WHERE (NOT deleted AND account_id IS NOT NULL AND card_number IS NOT NULL
       AND card_type IS NOT NULL AND amount IS NOT NULL)
   OR (deleted AND account_id IS NULL AND card_number IS NULL
       AND card_type IS NULL AND amount IS NULL)
"""

PAYMENT_FLOW_METRICS_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE deleted) AS tombstones, max(event_ts) AS max_event_ts
FROM card_payments
"""

PAYMENT_RECORD_AGE_SQL = _PAYMENT_RECORDS + """
SELECT log_partition, log_offset, epoch_us(event_ts) // 1000 AS event_ms,
       (SELECT epoch_us(max(event_ts)) // 1000 FROM r) - epoch_us(event_ts) // 1000 AS age_ms
FROM r
"""
