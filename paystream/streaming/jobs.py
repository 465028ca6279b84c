"""The payment and account jobs as checkpointed streams.

Each ``*_stream_job`` function starts one streaming job over the tables in
``source`` and writes to ``out`` (checkpoint in ``out/_checkpoint`` unless
given), so a stopped job resumes where it stopped.  The transformations are
the batch ones from :mod:`paystream.plans`; only the sinks differ:

* record jobs append to a file sink (exactly once per record),
* aggregates write each batch's updated rows to a per-batch changelog
  (``update`` mode); folding the changelog gives the current result,
* table jobs append each batch's changes to a stored table (see
  :mod:`.table_join` and ``account_table_stream_job``).

Copies of a record (same log position) are dropped with streaming
deduplication state keyed by the position.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators.records import unique_records
from paystream.operators.routing import flow_metrics, log_sample
from paystream.operators.tables import latest_by_key
from paystream.plans import aggregates, formats, payments
from paystream.sources.logs import read_table, stream_table
from paystream.sources.schemas import ACCOUNT_COLUMNS, ACCOUNT_UPDATES
from paystream.sources.sinks import StoredTable, write_batch
from paystream.streaming.runner import run
from paystream.streaming.table_join import run_table_join


def _checkpoint(out: str, checkpoint: str | None) -> str:
    return checkpoint or f"{out}/_checkpoint"


# ---------------------------------------------------------------- record jobs

def append_stream_job(spark: SparkSession, source: str, out: str,
                      transform: Callable[[DataFrame], DataFrame],
                      table: str = "card_payments", partition_by: list[str] | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True, fmt: str = "parquet",
                      options: dict | None = None):
    """Stream ``table`` through ``transform`` and append the rows to ``out``.

    The default sink is Parquet files under ``out/data`` (exactly once per
    record).  ``fmt="kafka"`` sends to a topic instead (``options`` carry
    ``kafka.bootstrap.servers`` and ``topic``); the transform must then give
    ``key`` and ``value`` columns, for example with
    :func:`paystream.plans.formats.encode_framed`.
    """
    rows = transform(stream_table(spark, source, table, max_files_per_trigger))
    writer = rows.writeStream.format(fmt).outputMode("append").options(**(options or {}))
    if fmt != "kafka":
        writer = writer.option("path", f"{out}/data")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run(writer, _checkpoint(out, checkpoint), available_now)


def high_value_stream_job(spark, source, out, **kw):
    """Filter job: records above 500 appended to the filtered output."""
    return append_stream_job(spark, source, out, payments.high_value, **kw)


def rounded_stream_job(spark, source, out, **kw):
    """Map job: records with the amount rounded up, appended to the rounded output."""
    return append_stream_job(spark, source, out, payments.rounded, **kw)


def branch_stream_job(spark, source, out, **kw):
    """Split job: one output folder per branch (debit, credit, undefined)."""
    return append_stream_job(spark, source, out, payments.branched, partition_by=["branch"], **kw)


def fan_out_stream_job(spark, source, out, **kw):
    """One read of the payment stream feeding the rounded, branch and high-value outputs."""
    return append_stream_job(spark, source, out, payments.fanned_out, partition_by=["target"], **kw)


def rekeyed_stream_job(spark, source, out, partitions: int = 8, **kw):
    """Payments keyed by account id, stored partitioned by a hash of the key."""
    def transform(df: DataFrame) -> DataFrame:
        recs = payments.payment_records(df)
        return recs.select(F.col("account_id").alias("key"), "payment_id", "account_id",
                           "card_number", "card_type", "amount", "event_ts",
                           F.col("log_partition").alias("source_partition"),
                           F.col("log_offset").alias("source_offset"),
                           F.pmod(F.hash("account_id"), F.lit(partitions))
                           .alias("key_bucket"))
    return append_stream_job(spark, source, out, transform, partition_by=["key_bucket"], **kw)


def batch_outputs_job(spark: SparkSession, source: str, out: str, table: str,
                      outputs: Callable[[DataFrame], dict[str, DataFrame]],
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """Per micro-batch, write several outputs derived from the batch
    (``out/<name>/batch_id=<n>``), computing the batch once."""
    stream = stream_table(spark, source, table, max_files_per_trigger)
    if prepare is not None:
        stream = prepare(stream)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, df in outputs(batch).items():
                write_batch(df, f"{out}/{name}", batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each)
    return run(writer, _checkpoint(out, checkpoint), available_now)


def validated_stream_job(spark, source, out, **kw):
    """Valid payment records to ``valid``; the others to ``quarantine`` with a reason."""
    def outputs(batch):
        checked = batch.withColumn("reason", payments.validity_reason(batch))
        return {"valid": checked.where(F.col("reason").isNull()).drop("reason"),
                "quarantine": checked.where(F.col("reason").isNotNull())}
    return batch_outputs_job(spark, source, out, "card_payments", outputs,
                             prepare=unique_records, **kw)


def flow_metrics_stream_job(spark, source, out, **kw):
    """Pass every payment row on unchanged while counting rows and tombstones.

    The counts ride along as observed metrics of each batch (visible in the
    query's progress); the rows are appended to ``out``.
    """
    def transform(df: DataFrame) -> DataFrame:
        return df.observe("payment_flow", *flow_metrics())
    query = append_stream_job(spark, source, out, transform, **kw)
    if kw.get("available_now", True):  # a continuous job has no output yet when it has just started
        log_sample(spark.read.parquet(f"{out}/data"), "payment flow sample")
    return query


# ---------------------------------------------------------------- aggregates

def changelog_stream_job(spark: SparkSession, source: str, out: str,
                         aggregate: Callable[[DataFrame], DataFrame],
                         table: str = "card_payments", checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         output_mode: str = "update"):
    """Write each batch's updated aggregate rows to ``out`` as a changelog."""
    rows = aggregate(stream_table(spark, source, table, max_files_per_trigger))
    writer = (rows.writeStream.outputMode(output_mode)
              .foreachBatch(lambda df, n: write_batch(df, out, n)))
    return run(writer, _checkpoint(out, checkpoint), available_now)


def card_type_count_stream_job(spark, source, out, **kw):
    """Running count per card type; each update keyed by card type."""
    return changelog_stream_job(spark, source, out, aggregates.card_type_counts, **kw)


def card_type_total_stream_job(spark, source, out, **kw):
    """Running total per card type; each update keyed by card type."""
    return changelog_stream_job(spark, source, out, aggregates.card_type_totals, **kw)


def counts_with_payments_stream_job(spark, source, out, **kw):
    """Raw payment records and card-type count updates written into one output.

    Two queries share the output ``out/data``, with one schema and one layout
    (``kind=<kind>/batch_id=<n>``), so it reads as one table: the records as
    they arrive, and each batch's updated counts.
    """
    def mixed(key: str, **values) -> Callable[[DataFrame], DataFrame]:
        types = {"log_partition": "int", "log_offset": "bigint", "amount": "double", "payment_count": "bigint"}
        return lambda df: df.select(F.col(key).alias("key"), *[
            (F.col(c) if c in values else F.lit(None)).cast(t).alias(c) for c, t in types.items()])

    def raw(df: DataFrame) -> DataFrame:
        recs = payments.payment_records(df, "payment_id", "card_type", "amount",
                                        "log_partition", "log_offset")
        return mixed("payment_id", log_partition=1, log_offset=1, amount=1)(recs)
    changelog_stream_job(spark, source, f"{out}/data/kind=payment", raw, output_mode="append",
                         checkpoint=f"{out}/_checkpoint_payments", **kw)
    return changelog_stream_job(spark, source, f"{out}/data/kind=count",
                                lambda df: mixed("card_type", payment_count=1)(aggregates.card_type_counts(df)),
                                checkpoint=f"{out}/_checkpoint_counts", **kw)


def account_total_stream_job(spark, source, out, **kw):
    """Running count and total per account; each update keyed by account id."""
    return changelog_stream_job(spark, source, out, aggregates.account_totals, **kw)


def minute_count_stream_job(spark, source, out, **kw):
    """Per-minute counts per card type, updates keyed by (card type, window start)."""
    return changelog_stream_job(spark, source, out, aggregates.minute_counts, **kw)


def watermark_minute_counts(df: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """One-minute counts that drop records behind the event-time watermark.

    The watermark trails the largest event time seen by ``delay``; it moves
    between micro-batches, so disorder inside a batch is still accepted.
    Copies are removed with deduplication state that the watermark also
    expires (a copy shares its record's event time).
    """
    recs = (df.where(~F.col("deleted")).withWatermark("event_ts", delay)
            .dropDuplicates(["log_partition", "log_offset", "event_ts"]))
    return (recs.where(F.col("card_type").isNotNull())
            .groupBy("card_type", F.window("event_ts", "1 minute"))
            .agg(F.count(F.lit(1)).alias("payment_count"))
            .select("card_type", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "payment_count"))


def watermark_minute_stream_job(spark, source, out, delay: str = "0 seconds", **kw):
    """Final per-minute counts, each written once its window closes (append mode)."""
    return changelog_stream_job(spark, source, out, lambda df: watermark_minute_counts(df, delay),
                                output_mode="append", **kw)


def recent_counts(df: DataFrame, seconds: int = 60) -> DataFrame:
    """Count per card type of records under ``seconds`` old at processing time."""
    recs = payments.payment_records(df, "card_type", "event_ts", "log_partition", "log_offset")
    fresh = recs.where(F.col("event_ts") > F.current_timestamp() - F.expr(f"INTERVAL {seconds} SECONDS"))
    return fresh.where(F.col("card_type").isNotNull()).groupBy("card_type").agg(
        F.count(F.lit(1)).alias("payment_count"))


def recent_count_stream_job(spark, source, out, seconds: int = 60, **kw):
    """Continuously updated freshness counts; on a stream a count never falls."""
    return changelog_stream_job(spark, source, out, lambda df: recent_counts(df, seconds), **kw)


# ---------------------------------------------------------------- stream-stream join

@contextmanager
def utc_session(spark: SparkSession):
    """Run with the session time zone set to UTC, then restore it.

    A stream-stream join needs its time bound as interval arithmetic on the
    event-time columns (that is how Spark finds when state can be dropped),
    and Spark adds an interval's days in the session time zone; in UTC a day
    is always 24 hours.  A streaming query keeps the settings it started with.
    """
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def interval_join_streams(payments_stream: DataFrame, accounts_stream: DataFrame,
                          within: str = "7 days", delay: str = "6 hours",
                          how: str = "left_outer") -> DataFrame:
    """Left join of the payment and account streams within ``within``.

    Both sides carry a watermark (``delay`` behind their largest event
    time); matches are emitted as they are found, and a payment without a
    match is released with null account columns once the watermark has
    passed its time bound.
    """
    p = (payments_stream.where(~F.col("deleted")).withWatermark("event_ts", delay)
         .dropDuplicates(["log_partition", "log_offset", "event_ts"])
         .select("log_partition", "log_offset", "payment_id", "account_id", "amount", "event_ts"))
    a = (accounts_stream.where(~F.col("deleted")).withWatermark("event_ts", delay)
         .dropDuplicates(["log_partition", "log_offset", "event_ts"])
         .select(F.col("account_id").alias("a_account_id"),
                 F.col("log_partition").alias("account_log_partition"),
                 F.col("log_offset").alias("account_log_offset"), "lastname",
                 F.col("event_ts").alias("account_ts")))
    cond = ((F.col("account_id") == F.col("a_account_id"))
            & (F.col("account_ts") >= F.col("event_ts") - F.expr(f"INTERVAL {within}"))
            & (F.col("account_ts") <= F.col("event_ts") + F.expr(f"INTERVAL {within}")))
    return p.join(a, cond, how).drop("a_account_id")


def interval_join_stream_job(spark: SparkSession, source: str, out: str, within: str = "7 days",
                             delay: str = "6 hours", checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Run the 7-day left interval join continuously, appending pairs to ``out``."""
    joined = interval_join_streams(stream_table(spark, source, "card_payments", max_files_per_trigger),
                                   stream_table(spark, source, "account_updates", max_files_per_trigger),
                                   within, delay)
    writer = joined.writeStream.format("parquet").option("path", f"{out}/data").outputMode("append")
    with utc_session(spark):
        return run(writer, _checkpoint(out, checkpoint), available_now)


def interval_sum_stream_job(spark: SparkSession, source: str, out: str, within: str = "7 days",
                            delay: str = "6 hours", max_files_per_trigger: int | None = None):
    """Interval-join sums per account as two stages.

    An aggregate cannot follow a stream-stream join in one query, so the
    inner join is appended to a staging folder first and a second query
    aggregates the staged pairs into a changelog keyed by account id.
    """
    pairs = interval_join_streams(stream_table(spark, source, "card_payments", max_files_per_trigger),
                                  stream_table(spark, source, "account_updates", max_files_per_trigger),
                                  within, delay, how="inner")
    staged = f"{out}/staged_pairs"
    with utc_session(spark):
        run(pairs.writeStream.format("parquet").option("path", staged).outputMode("append"),
            f"{out}/_checkpoint_join")
    # In an inner join the payment's account id equals the account record's.
    sums = (spark.readStream.schema(pairs.schema).parquet(staged)
            .groupBy("account_id")
            .agg(F.sum("amount").alias("sum_all_transactions")))
    writer = sums.writeStream.outputMode("update").foreachBatch(
        lambda df, n: write_batch(df, f"{out}/sums", n))
    return run(writer, f"{out}/_checkpoint_sum")


# ---------------------------------------------------------------- stored account table

def account_table_stream_job(spark: SparkSession, source: str, out: str,
                             name: str = "current_accounts", checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the stored account table ``name`` current from the account changelog stream.

    The newest row per account (highest log offset, tombstones included) is
    kept in the streaming state store by a grouped aggregation in update
    mode, so each batch yields only the accounts it changed.  Those rows are
    appended to the table stored under ``out/table``, and ``name`` is a view of
    its live rows.  Run :func:`compact_account_table` from time to time.
    """
    table = StoredTable(spark, f"{out}/table", "account_id", ACCOUNT_UPDATES)
    latest = latest_by_key(stream_table(spark, source, "account_updates", max_files_per_trigger),
                           "account_id")

    def each(updates: DataFrame, batch_id: int) -> None:
        table.append(updates, batch_id)
        table.publish(name, ACCOUNT_COLUMNS)

    writer = latest.writeStream.outputMode("update").foreachBatch(each)
    return run(writer, _checkpoint(out, checkpoint), available_now)


def compact_account_table(spark: SparkSession, out: str, name: str = "current_accounts") -> int:
    """Fold the account table's changes into a new snapshot and point ``name`` at it."""
    table = StoredTable(spark, f"{out}/table", "account_id", ACCOUNT_UPDATES)
    covered = table.compact()
    table.publish(name, ACCOUNT_COLUMNS)
    return covered


# ---------------------------------------------------------------- encoded topics

def topic_logs_stream_job(spark, source, out, **kw):
    """The encoded payment and account topics as logs, and what can't be decoded as dead letters.

    A batch writes ``card_payments``, ``account_updates`` and ``dead_letters``
    under its own id, so a stop loses and doubles no record.
    """
    registry = read_table(spark, source, "schema_registry")

    def outputs(batch):
        return {"card_payments": formats.payment_log_from_records(batch, registry),
                "account_updates": formats.account_log_from_records(batch, registry),
                "dead_letters": formats.dead_letters(batch, registry)}
    return batch_outputs_job(spark, source, out, "avro_records", outputs,
                             prepare=lambda records: unique_records(records, formats.AVRO_ID), **kw)


def topic_join_stream_job(spark: SparkSession, source: str, out: str, lastname: str | None = None,
                          max_files_per_trigger: int | None = None, **kw):
    """The payment-account join kept current from the encoded topics (see :func:`.table_join.run_table_join`)."""
    registry = read_table(spark, source, "schema_registry")
    logs = [decode(stream_table(spark, source, "avro_records", max_files_per_trigger), registry)
            for decode in (formats.payment_log_from_records, formats.account_log_from_records)]
    return run_table_join(spark, None, out, lastname, payments=logs[0], accounts=logs[1], **kw)


# ---------------------------------------------------------------- messages

def message_consumer_stream_job(spark, source, out, consumer: str = "json-printer", **kw):
    """Named consumer of the message topic: JSON documents and a quarantine.

    The checkpoint is the consumer's committed position: a restarted
    consumer resumes after the last committed batch and never re-emits it.
    """
    def outputs(batch):
        dec = formats.consumed_messages(batch)
        return {"json": dec.where(F.col("status") == "ok").select(
                    "log_partition", "log_offset", "record_key", "json"),
                "quarantine": dec.where(F.col("status") == "rejected").select(
                    "log_partition", "log_offset", "record_key", "reason")}
    kw.setdefault("checkpoint", f"{out}/_consumers/{consumer}")
    return batch_outputs_job(spark, source, out, "proto_records", outputs, prepare=unique_records, **kw)


def message_producer_stream_job(spark, source, out, **kw):
    """Accepted drafts appended as unkeyed messages; rejected drafts quarantined."""
    def outputs(batch):
        return {"messages": formats.produced_messages(batch),
                "quarantine": formats.rejected_drafts(batch)}
    return batch_outputs_job(spark, source, out, "message_drafts", outputs, **kw)


def framed_message_stream_job(spark, source, out, **kw):
    """Accepted drafts appended as keyed, registry-framed messages; rejected drafts quarantined."""
    schema_id = formats.message_schema_id(read_table(spark, source, "schema_registry"))

    def outputs(batch):
        return {"messages": formats.framed_messages(batch, schema_id),
                "quarantine": formats.rejected_drafts(batch)}
    return batch_outputs_job(spark, source, out, "message_drafts", outputs, **kw)


def text_lines(spark: SparkSession, folder: str, stream: bool = True) -> DataFrame:
    """One row per line of the text files in ``folder``.

    A line ends at a line feed, which is removed with one carriage return
    before it; nothing else is changed (empty lines and spaces are kept).
    """
    reader = (spark.readStream if stream else spark.read).format("text").option("lineSep", "\n")
    return reader.load(folder).select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def text_ingest_stream_job(spark: SparkSession, folder: str, out: str,
                           checkpoint: str | None = None, available_now: bool = True):
    """Append every line of new files in ``folder`` to ``out`` as unkeyed records.

    The file source remembers processed files in the checkpoint, so after a
    restart only new files are read.
    """
    writer = (text_lines(spark, folder).writeStream.format("parquet")
              .option("path", f"{out}/data").outputMode("append"))
    return run(writer, _checkpoint(out, checkpoint), available_now)


# ---------------------------------------------------------------- SQL over streams

def register_streams(spark: SparkSession, source: str,
                     names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Register the payment and account logs as streaming views for SQL.

    The views hold records: copies of a log position are dropped first.
    """
    names = names or {"card_payments": "payments_stream", "account_updates": "accounts_stream"}
    views = {}
    for table, view in names.items():
        df = unique_records(stream_table(spark, source, table))
        df.createOrReplaceTempView(view)
        views[view] = df
    return views


def derive_stream(spark: SparkSession, name: str, sql: str, out: str,
                  output_mode: str = "append", available_now: bool = True):
    """Keep ``sql`` running over the registered streams and store its result as
    the table ``name`` (readable with ``spark.read.table`` or ``readStream.table``)."""
    result = spark.sql(sql)
    writer = (result.writeStream.format("parquet").option("path", f"{out}/data")
              .outputMode(output_mode).option("checkpointLocation", f"{out}/_checkpoint"))
    if available_now:
        query = writer.trigger(availableNow=True).toTable(name)
        query.awaitTermination()
        return query
    return writer.toTable(name)
