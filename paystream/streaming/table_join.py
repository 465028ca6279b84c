"""Payments and accounts as stored tables, and what is derived from both kept current.

Spark joins two streams as events, each row once.  Here both logs are tables
instead: a change of an account reaches all its payments, and a corrected
payment takes back what its old version had added.  One query reads both logs
and, batch by batch,

1. stores the newest version of every payment and account that the batch brings,
2. finds the rows of the result that these changes can reach, and
3. computes just those again, in Spark SQL, and stores how they differ.

All tables are changes by batch over a compacted snapshot, and a step reads them
as they stood before its batch.  A batch that runs again after a stop
therefore replaces its own rows and loses or doubles nothing.  Each batch reads the
keys of the stored tables once, so many changes in one batch cost little more
than few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystream.operators.routing import log_sample
from paystream.operators.tables import latest_by_key
from paystream.plans.joins import JOINED_COLUMNS, spending_by_customer
from paystream.sources.logs import stream_table
from paystream.sources.schemas import ACCOUNT_UPDATES, CARD_PAYMENTS
from paystream.sources.sinks import StoredTable, read_changelog
from paystream.streaming.runner import run

JOIN_EVENT = ("op string, accountId string, surname string, lastname string, street string, "
              "city string, transactionId string, cardNumber bigint, cardType string, "
              "amount double")
OVERVIEW_ROW = ("accountId string, surname string, lastname string, city string, payment_count bigint, "
                "total_amount double, last_payment_ts timestamp, deleted boolean")


class PaymentTables:
    """The current payments and accounts, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.payments = StoredTable(spark, f"{folder}/payments", "payment_id", CARD_PAYMENTS)
        self.accounts = StoredTable(spark, f"{folder}/accounts", "account_id", ACCOUNT_UPDATES)

    def store(self, batch: DataFrame, n: int) -> None:
        """Store the newest version of every key in batch ``n`` of both logs."""
        for table, name in ((self.payments, "payment"), (self.accounts, "account")):
            rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            table.append(latest_by_key(rows, table.key), n)


def both_logs(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """One stream of both logs; a row holds either a ``payment`` or an ``account``."""
    return payments.select(F.struct(*CARD_PAYMENTS.names).alias("payment")).unionByName(
        accounts.select(F.struct(*ACCOUNT_UPDATES.names).alias("account")), allowMissingColumns=True)


def _only(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is in ``ids``, a single column."""
    return rows.join(ids.select(F.col(ids.columns[0]).alias("_id")), F.col(key) == F.col("_id"), "left_semi")


def join_changes(tables: PaymentTables, result: StoredTable, n: int, lastname: str | None = None) -> DataFrame:
    """Upserts and deletes that turn ``result``, as batch ``n - 1`` left it, into the join after batch ``n``."""
    named = F.lit(True) if lastname is None else F.col("lastname") == lastname
    details = ["surname", "lastname", "street", "city"]
    shown = F.when(~F.col("deleted") & F.coalesce(named, F.lit(False)), F.struct(*details))

    def accounts(until: int, name: str) -> DataFrame:
        return tables.accounts.read(until).select(F.col("account_id").alias(f"{name}_id"), shown.alias(name))

    ids = tables.accounts.changed(n).select("account_id")
    old, new = _only(accounts(n, "old"), "old_id", ids), _only(accounts(n + 1, "new"), "new_id", ids)
    moved = (new.join(old, F.col("new_id") == F.col("old_id"), "left").where(~F.col("new").eqNullSafe(F.col("old")))
             .select(F.col("new_id").alias("moved_id")))

    # A payment whose newest version came with an earlier batch is as it was, whatever older version this batch brought.
    known = accounts(n + 1, "held").join(moved, F.col("held_id") == F.col("moved_id"), "left")
    reached = tables.payments.read(n + 1).join(known, F.col("account_id") == F.col("held_id"), "left").where(
        (F.col("batch_id") == n) | F.col("moved_id").isNotNull())
    row = F.struct(F.col("account_id").alias("accountId"), *[F.col(f"held.{c}").alias(c) for c in details],
                   F.col("payment_id").alias("transactionId"), F.col("card_number").alias("cardNumber"),
                   F.col("card_type").alias("cardType"), "amount")
    after = reached.select("payment_id", F.when(~F.col("deleted") & F.col("held").isNotNull(), row).alias("after"))
    before = result.read(n).where("op = 'upsert'").select(F.col("transactionId").alias("before_key"),
                                                          F.struct(*JOINED_COLUMNS).alias("before"))
    differing = after.join(before, F.col("payment_id") == F.col("before_key"), "left").where(
        ~F.col("after").eqNullSafe(F.col("before")))
    return differing.select(
        F.when(F.col("after").isNull(), "delete").otherwise("upsert").alias("op"),
        *[F.col("payment_id" if c == "transactionId" else f"after.{c}").alias(c) for c in JOINED_COLUMNS])


def overview_changes(tables: PaymentTables, n: int) -> DataFrame:
    """The overview's rows of all customers that batch ``n`` can have changed, deleted ones included.

    A payment counts anew for the account that it has now and for the one that it had before.
    """
    corrected = tables.payments.changed(n).select("payment_id")
    touched = tables.accounts.changed(n).select("account_id")
    for until in (n, n + 1):
        touched = touched.union(_only(tables.payments.read(until), "payment_id", corrected).select("account_id"))
    touched = touched.distinct()
    standing = _only(tables.payments.read(n + 1).where("not deleted"), "account_id", touched)
    return spending_by_customer(standing, _only(tables.accounts.read(n + 1), "account_id", touched), "deleted")


def change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every emitted event of the join with the batch that emitted it."""
    return read_changelog(spark, f"{folder}/events")


def result_table(spark: SparkSession, folder: str) -> StoredTable:
    """The join's result as a stored table: its change events, newest per transaction id."""
    return StoredTable(spark, f"{folder}/result", "transactionId", StructType.fromDDL(JOIN_EVENT), order="batch_id",
                       changes=f"{folder}/events")


def folded_result(spark: SparkSession, folder: str, batches: int | None = None) -> DataFrame:
    """The join of the current tables after the last batch, or after the first ``batches``."""
    return result_table(spark, folder).read(batches).where(F.col("op") == "upsert").select(*JOINED_COLUMNS)


def overview_table(spark: SparkSession, folder: str) -> StoredTable:
    """The customer overview as a stored table."""
    return StoredTable(spark, f"{folder}/overview", "accountId", StructType.fromDDL(OVERVIEW_ROW), order="batch_id")


def current_overview(spark: SparkSession, folder: str, batches: int | None = None) -> DataFrame:
    """The customer overview after the last batch, or after the first ``batches``."""
    return overview_table(spark, folder).read(batches).where("not deleted").drop("deleted", "batch_id")


def _run_on_tables(spark: SparkSession, source: str | None, folder: str, write: Callable[[PaymentTables, int], None],
                   max_files_per_trigger: int | None, available_now: bool, payments: DataFrame | None,
                   accounts: DataFrame | None):
    payments = stream_table(spark, source, "card_payments", max_files_per_trigger) if payments is None else payments
    accounts = stream_table(spark, source, "account_updates", max_files_per_trigger) if accounts is None else accounts
    tables = PaymentTables(spark, folder)

    def each(batch: DataFrame, n: int) -> None:
        batch = batch.persist()
        try:
            tables.store(batch, n)
        finally:
            batch.unpersist()
        write(tables, n)

    return run(both_logs(payments, accounts).writeStream.foreachBatch(each), f"{folder}/_checkpoint", available_now)


def run_table_join(spark: SparkSession, source: str | None, folder: str, lastname: str | None = None,
                   max_files_per_trigger: int | None = None, available_now: bool = True, table_name: str | None = None,
                   payments: DataFrame | None = None, accounts: DataFrame | None = None):
    """Keep the join of current payments and accounts; events, tables and checkpoint go under ``folder``.

    The logs are streamed from the tables in ``source``, or given as the
    streams ``payments`` and ``accounts`` (for example decoded from a topic).
    Each batch's net changes go to ``folder/events/batch_id=<n>``; the newest
    event per transaction id is the result, published as the view ``table_name``
    if given.  A job folder belongs to one ``lastname``.
    """
    result = result_table(spark, folder)

    def write(tables: PaymentTables, n: int) -> None:
        result.append(join_changes(tables, result, n, lastname), n)
        if table_name:
            result.publish(table_name, JOINED_COLUMNS, "op = 'upsert'")
        log_sample(result.changed(n), f"join events of batch {n}")

    return _run_on_tables(spark, source, folder, write, max_files_per_trigger, available_now, payments, accounts)


def run_customer_overview(spark: SparkSession, source: str | None, folder: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True, payments: DataFrame | None = None, accounts: DataFrame | None = None):
    """Keep number, total and latest time of every customer's standing payments as either log changes."""
    overview = overview_table(spark, folder)
    return _run_on_tables(spark, source, folder, lambda tables, n: overview.append(overview_changes(tables, n), n),
                          max_files_per_trigger, available_now, payments, accounts)
