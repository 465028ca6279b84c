"""Current tables, compaction and retention of the two changelogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators.records import unique_records
from paystream.operators.tables import compact_log, current_table, expire_by_age
from paystream.sources.logs import read_table
from paystream.sources.schemas import ACCOUNT_COLUMNS, PAYMENT_COLUMNS


def current_payments_of(payments: DataFrame) -> DataFrame:
    """Latest non-deleted version of every payment (last arrival wins), with the ``PAYMENT_COLUMNS`` that ``payments`` has."""
    return current_table(payments, "payment_id").select(*[c for c in PAYMENT_COLUMNS if c in payments.columns])


def current_accounts_of(accounts: DataFrame) -> DataFrame:
    """Latest non-deleted version of every account (last arrival wins)."""
    return current_table(accounts, "account_id").select(*ACCOUNT_COLUMNS)


def current_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The payment changelog reduced to its latest non-deleted version per payment id."""
    return current_payments_of(read_table(spark, folder, "card_payments"))


def current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The account changelog reduced to its latest non-deleted version per account id."""
    return current_accounts_of(read_table(spark, folder, "account_updates"))


def account_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The account log shrunk to its last record per account, tombstones kept."""
    return compact_log(read_table(spark, folder, "account_updates"), "account_id")


def latest_event_time(df: DataFrame, ts: str = "event_ts") -> Column:
    """The largest event time of ``df`` as a literal timestamp Column.

    One small aggregate over the (pruned) time column runs now; the value
    enters the plan as a constant, so filters built on it fold to literals
    and reach the Parquet scan, which then skips row groups by their time
    statistics.  Null when ``df`` is empty.
    """
    micros = df.select(F.unix_micros(F.max(ts))).first()[0]
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(micros)))


def retained_payments(payments: DataFrame, as_of: Column | None = None,
                      horizon: str = "5 minutes") -> DataFrame:
    """Payment log records at or after ``as_of - horizon``, tombstones included."""
    if as_of is None:
        as_of = latest_event_time(payments)
    return unique_records(expire_by_age(payments, as_of, horizon))


def payment_log_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The payment log without records older than 5 minutes before its newest record."""
    return retained_payments(read_table(spark, folder, "card_payments"))


# Reference SQL (DuckDB, over views named like the tables).

CURRENT_PAYMENTS_SQL = """
SELECT payment_id, account_id, card_number, card_type, amount, event_ts, log_partition, log_offset
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY log_offset DESC) AS rn
      FROM card_payments)
WHERE rn = 1 AND NOT deleted
"""

CURRENT_ACCOUNTS_SQL = """
SELECT account_id, surname, lastname, street, city, event_ts, log_partition, log_offset
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY log_offset DESC) AS rn
      FROM account_updates)
WHERE rn = 1 AND NOT deleted
"""

COMPACTED_ACCOUNT_LOG_SQL = """
SELECT account_id, surname, lastname, street, city, event_ts, log_partition, log_offset, deleted
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY log_offset DESC) AS rn
      FROM account_updates)
WHERE rn = 1
"""

RETAINED_PAYMENT_LOG_SQL = """
SELECT DISTINCT payment_id, account_id, card_number, card_type, amount, event_ts,
       log_partition, log_offset, deleted
FROM card_payments
WHERE event_ts >= (SELECT max(event_ts) FROM card_payments) - INTERVAL 5 MINUTE
"""
