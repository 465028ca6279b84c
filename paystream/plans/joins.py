"""Payments joined with accounts: the current-table join and the 7-day interval joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators.joins import as_of_join, fk_join, hot_keys, interval_join
from paystream.operators.ordered import ROWS_PER_RANGE
from paystream.operators.records import live_records
from paystream.operators.tables import current_table, latest_by_key
from paystream.sources.logs import read_table

# Field order of the joined record (account fields, then payment fields).
JOINED_COLUMNS = ["accountId", "surname", "lastname", "street", "city",
                  "transactionId", "cardNumber", "cardType", "amount"]

WEEK_SECONDS = 7 * 24 * 3600

# Rows of one key a single join task should handle before the key is split.
ROWS_PER_TASK = 2_000_000


def join_current_tables(payments: DataFrame, accounts: DataFrame,
                        lastname: str | None = None,
                        rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Current payments joined to current accounts by account id.

    Both logs are first reduced to their current tables, so re-sends,
    corrections, deletes and copies only matter through their final state.
    Either can also be given as its current table, without ``deleted``.
    ``lastname`` keeps only accounts with exactly that last name; the filter
    runs on the current accounts (never on the raw log, which would revive
    an older version of a renamed account).  Accounts holding many payments
    are split across tasks.
    """
    pays = current_table(payments.drop("event_ts", "log_partition"), "payment_id").select(
        F.col("payment_id").alias("transactionId"),
        F.col("account_id").alias("payAccountId"),
        F.col("card_number").alias("cardNumber"),
        F.col("card_type").alias("cardType"),
        "amount")
    accts = current_table(accounts.drop("event_ts", "log_partition"), "account_id").select(
        F.col("account_id").alias("accountId"), "surname", "lastname", "street", "city")
    if lastname is not None:
        accts = accts.where(F.col("lastname") == F.lit(lastname))
    hot = hot_keys(payments.select("account_id"), "account_id", rows_per_task)
    joined = fk_join(pays, accts, "payAccountId", "accountId", "inner", hot,
                     spread_by=["transactionId"])
    return joined.select(*JOINED_COLUMNS)


def payments_without_account(spark: SparkSession, folder: str) -> DataFrame:
    """Current payments that the join with accounts leaves out, each with the reason.

    ``missing``: the payment names no account; ``deleted``: the account was
    deleted; ``unknown``: the account log never had it.
    """
    log = read_table(spark, folder, "card_payments")
    pays = current_table(log.select("payment_id", "account_id", "card_number", "card_type", "amount", "event_ts",
                                    "log_offset", "deleted"), "payment_id")
    accounts = latest_by_key(read_table(spark, folder, "account_updates").select("account_id", "log_offset", "deleted"),
                             "account_id").select(F.col("account_id").alias("known_id"), "deleted")
    hot = hot_keys(log.select("account_id"), "account_id", ROWS_PER_TASK)
    joined = fk_join(pays, accounts, "account_id", "known_id", "left", hot, spread_by=["payment_id"])
    reason = (F.when(F.col("account_id").isNull(), "missing").when(F.col("deleted"), "deleted")
              .when(F.col("known_id").isNull(), "unknown"))
    return joined.withColumn("reason", reason).where("reason is not null").select(
        F.col("payment_id").alias("transactionId"), F.col("account_id").alias("accountId"),
        F.col("card_number").alias("cardNumber"), F.col("card_type").alias("cardType"), "amount", "event_ts", "reason")


def spending_by_customer(payments: DataFrame, accounts: DataFrame, *also: str) -> DataFrame:
    """Number, total and latest time of the current ``payments`` of every current account, and its columns ``also``.

    Payments are totalled per account before the join, so a busy account
    reaches it as one row.
    """
    totals = (payments.where("account_id is not null").groupBy(F.col("account_id").alias("payer"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.max("event_ts").alias("last_payment_ts")))
    return accounts.join(totals, F.col("account_id") == F.col("payer"), "left").select(
        F.col("account_id").alias("accountId"), "surname", "lastname", "city",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("payment_count"),
        (F.lit(0.0) + F.coalesce("total", F.lit(0.0))).alias("total_amount"), "last_payment_ts", *also)


def customer_spending_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Every current customer with the number, total and latest time of the payments that still stand."""
    pays = current_table(read_table(spark, folder, "card_payments").select(
        "payment_id", "account_id", "amount", "event_ts", "log_offset", "deleted"), "payment_id")
    accounts = current_table(read_table(spark, folder, "account_updates").select(
        "account_id", "surname", "lastname", "city", "log_offset", "deleted"), "account_id")
    return spending_by_customer(pays, accounts)


def accounts_at_payment_time(payments: DataFrame, accounts: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Current payments with the account's name and address as they stood at the payment's time.

    A payment stays, with nulls, if its account was deleted or not yet known at that time.
    """
    pays = current_table(payments.select("payment_id", "account_id", "card_number", "card_type", "amount", "event_ts",
                                         "log_offset", "deleted"), "payment_id").drop("log_offset")
    versions = accounts.select("account_id", "event_ts", "log_offset", "surname", "lastname", "street", "city", "deleted")
    joined = as_of_join(pays, versions, "account_id", "event_ts", "log_offset", rows_per_range)
    held = {"surname": "surname", "lastname": "lastname", "street": "street", "city": "city", "account_ts": "event_ts"}
    return joined.select(
        F.col("payment_id").alias("transactionId"), F.col("account_id").alias("accountId"),
        F.col("card_number").alias("cardNumber"), F.col("card_type").alias("cardType"), "amount", "event_ts",
        *[F.when(~F.col("version.deleted"), F.col(f"version.{c}")).alias(name) for name, c in held.items()])


def payments_with_account_at_payment_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every current payment with its customer as known when the payment was made."""
    return accounts_at_payment_time(read_table(spark, folder, "card_payments"), read_table(spark, folder, "account_updates"))


def payments_with_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every current payment with its current account (nine columns)."""
    return join_current_tables(read_table(spark, folder, "card_payments"),
                               read_table(spark, folder, "account_updates"))


def fischer_payments(spark: SparkSession, folder: str, lastname: str = "Fischer") -> DataFrame:
    """Current payments of accounts whose current last name is ``lastname``."""
    return join_current_tables(read_table(spark, folder, "card_payments"),
                               read_table(spark, folder, "account_updates"), lastname)


# ---------------------------------------------------------------- 7-day joins

def _payment_records(payments: DataFrame) -> DataFrame:
    return live_records(payments.select(
        "payment_id", "account_id", "card_number", "card_type", "amount",
        "event_ts", "log_partition", "log_offset", "deleted")).drop("deleted")


def _account_records(accounts: DataFrame) -> DataFrame:
    return live_records(accounts.select(
        "account_id", "lastname", "event_ts", "log_partition", "log_offset", "deleted")).select(
        F.col("account_id").alias("a_account_id"), F.col("lastname").alias("a_lastname"),
        F.col("event_ts").alias("a_event_ts"),
        F.col("log_partition").alias("a_log_partition"),
        F.col("log_offset").alias("a_log_offset"))


def pair_within(payments: DataFrame, accounts: DataFrame, how: str = "inner",
                lastname: str | None = None, within_seconds: int = WEEK_SECONDS,
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Payment records paired with account records of the same account at most
    ``within_seconds`` apart (both ends included); one row per pair.

    Records, not table states: re-sent accounts multiply the pairs, as in a
    stream-stream join.  ``how="left"`` keeps payments without a pair.
    """
    pays = _payment_records(payments)
    accts = _account_records(accounts)
    if lastname is not None:
        accts = accts.where(F.col("a_lastname") == F.lit(lastname))
    hot = hot_keys(payments.select("account_id"), "account_id", rows_per_task)
    return interval_join(pays, accts, "account_id", "a_account_id", "event_ts", "a_event_ts",
                         within_seconds, how, hot, spread_by=["log_partition", "log_offset"])


def payments_accounts_within_7_days(spark: SparkSession, folder: str) -> DataFrame:
    """Left interval join: each payment record with each account record of its
    account within 7 days, or once with null account columns."""
    pairs = pair_within(read_table(spark, folder, "card_payments"),
                        read_table(spark, folder, "account_updates"), how="left")
    return pairs.select(
        "log_partition", "log_offset", "payment_id", "account_id", "amount", "event_ts",
        F.col("a_log_partition").alias("account_log_partition"),
        F.col("a_log_offset").alias("account_log_offset"),
        F.col("a_lastname").alias("lastname"),
        F.col("a_event_ts").alias("account_ts"))


def fischer_payments_within_7_days(spark: SparkSession, folder: str,
                                   lastname: str = "Fischer") -> DataFrame:
    """Payment records once per account record named ``lastname`` within 7 days."""
    pairs = pair_within(read_table(spark, folder, "card_payments"),
                        read_table(spark, folder, "account_updates"), lastname=lastname)
    return pairs.select("payment_id", "account_id", "card_number", "card_type", "amount",
                        "event_ts", "log_partition", "log_offset")


def interval_payment_sums(pairs: DataFrame) -> DataFrame:
    """Sum of payment amounts per account over the pairs (a payment counts per pair)."""
    return pairs.groupBy(F.col("a_account_id").alias("account_id")).agg(
        F.sum("amount").alias("sum_all_transactions"))


def account_interval_payment_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of payment amounts per account over payment/account record pairs at most 7 days apart."""
    pairs = pair_within(read_table(spark, folder, "card_payments"),
                        read_table(spark, folder, "account_updates"))
    return interval_payment_sums(pairs)


# Reference SQL (DuckDB, over views named like the tables).

_CURRENT_TABLES = """
WITH cp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY log_offset DESC) rn
                 FROM card_payments) WHERE rn = 1 AND NOT deleted),
ca AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY log_offset DESC) rn
                 FROM account_updates) WHERE rn = 1 AND NOT deleted)
"""

PAYMENTS_WITH_ACCOUNTS_SQL = _CURRENT_TABLES + """
SELECT ca.account_id AS accountId, ca.surname, ca.lastname, ca.street, ca.city,
       cp.payment_id AS transactionId, cp.card_number AS cardNumber, cp.card_type AS cardType, cp.amount
FROM cp JOIN ca ON cp.account_id = ca.account_id
"""

FISCHER_PAYMENTS_SQL = PAYMENTS_WITH_ACCOUNTS_SQL + " WHERE ca.lastname = 'Fischer'"

_RECORDS = """
WITH p AS (SELECT DISTINCT * FROM card_payments WHERE NOT deleted),
a AS (SELECT DISTINCT * FROM account_updates WHERE NOT deleted)
"""

PAYMENTS_ACCOUNTS_WITHIN_7_DAYS_SQL = _RECORDS + """
SELECT p.log_partition, p.log_offset, p.payment_id, p.account_id, p.amount, p.event_ts,
       a.log_partition AS account_log_partition, a.log_offset AS account_log_offset,
       a.lastname, a.event_ts AS account_ts
FROM p LEFT JOIN a ON p.account_id = a.account_id
  AND abs(epoch_us(a.event_ts) - epoch_us(p.event_ts)) <= 604800000000
"""

FISCHER_PAYMENTS_WITHIN_7_DAYS_SQL = _RECORDS + """
SELECT p.payment_id, p.account_id, p.card_number, p.card_type, p.amount, p.event_ts,
       p.log_partition, p.log_offset
FROM p JOIN a ON p.account_id = a.account_id
  AND abs(epoch_us(a.event_ts) - epoch_us(p.event_ts)) <= 604800000000
WHERE a.lastname = 'Fischer'
"""

ACCOUNT_INTERVAL_PAYMENT_SUMS_SQL = _RECORDS + """
SELECT a.account_id, sum(p.amount) AS sum_all_transactions
FROM p JOIN a ON p.account_id = a.account_id
  AND abs(epoch_us(a.event_ts) - epoch_us(p.event_ts)) <= 604800000000
GROUP BY a.account_id
"""

PAYMENTS_WITHOUT_ACCOUNT_SQL = """
WITH p AS (SELECT DISTINCT * FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY log_offset DESC) = 1),
a AS (SELECT DISTINCT * FROM account_updates QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY log_offset DESC) = 1)
SELECT payment_id AS "transactionId", p.account_id AS "accountId", card_number AS "cardNumber", card_type AS "cardType",
       amount, p.event_ts, CASE WHEN p.account_id IS NULL THEN 'missing' WHEN a.deleted THEN 'deleted' ELSE 'unknown' END AS reason
FROM p LEFT JOIN a ON p.account_id = a.account_id
WHERE NOT p.deleted AND (a.account_id IS NULL OR a.deleted)
"""

CUSTOMER_SPENDING_OVERVIEW_SQL = """
WITH p AS (SELECT DISTINCT * FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY log_offset DESC) = 1),
a AS (SELECT DISTINCT * FROM account_updates QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY log_offset DESC) = 1),
t AS (SELECT account_id, count(*) AS n, sum(amount) AS total, max(event_ts) AS newest FROM p WHERE NOT deleted GROUP BY account_id)
SELECT a.account_id AS "accountId", surname, lastname, city, coalesce(n, 0) AS payment_count,
       0.0 + coalesce(total, 0.0) AS total_amount, newest AS last_payment_ts
FROM a LEFT JOIN t ON a.account_id = t.account_id WHERE NOT a.deleted
"""

PAYMENTS_WITH_ACCOUNT_AT_PAYMENT_TIME_SQL = """
WITH p AS (SELECT DISTINCT * FROM card_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY log_offset DESC) = 1),
a AS (SELECT DISTINCT * FROM account_updates
      QUALIFY row_number() OVER (PARTITION BY account_id, event_ts ORDER BY log_offset DESC) = 1)
SELECT payment_id AS "transactionId", p.account_id AS "accountId", card_number AS "cardNumber", card_type AS "cardType", amount,
       p.event_ts, a.surname, a.lastname, a.street, a.city, CASE WHEN NOT a.deleted THEN a.event_ts END AS account_ts
FROM p ASOF LEFT JOIN a ON p.account_id = a.account_id AND p.event_ts >= a.event_ts
WHERE NOT p.deleted
"""
