"""Writing job results: new table versions, bucketed copies, keyed publishing.

Each writer leaves its input untouched and returns what it did (paths,
counts), so a scheduler can log or alert on it.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paystream.plans import formats, payments, tables
from paystream.plans.joins import join_current_tables
from paystream.session import job_dir, stored
from paystream.sources.logs import read_table
from paystream.sources.sinks import publish_table, write_version

log = logging.getLogger("paystream")


def next_version(spark: SparkSession, folder: str) -> int:
    """One more than the highest ``v=<n>`` version stored under ``folder`` (0 if none)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    versions = [int(s.getPath().getName()[2:]) for s in fs.listStatus(path)
                if s.getPath().getName().startswith("v=") and s.getPath().getName()[2:].isdigit()]
    return max(versions, default=-1) + 1


def write_snapshot(spark: SparkSession, df: DataFrame, folder: str, name: str | None = None) -> str:
    """Store ``df`` as the next version under ``folder`` and, if named, publish it."""
    path = write_version(df, folder, next_version(spark, folder))
    if name:
        publish_table(spark, name, path)
    return path


def compact_account_log_job(spark: SparkSession, source: str, folder: str,
                            name: str | None = "account_log_compacted") -> str:
    """Write the compacted account log as a new snapshot version."""
    return write_snapshot(spark, tables.account_log_compaction(spark, source), folder, name)


def retain_payment_log_job(spark: SparkSession, source: str, folder: str,
                           horizon: str = "5 minutes", name: str | None = "payment_log_retained") -> str:
    """Write the payment log without records older than the horizon as a new version."""
    retained = tables.retained_payments(read_table(spark, source, "card_payments"), horizon=horizon)
    return write_snapshot(spark, retained, folder, name)


def rekeyed_copy_job(spark: SparkSession, source: str, name: str = "payments_by_account",
                     partitions: int = 64, path: str | None = None) -> str:
    """Store the payments keyed by account as a table bucketed by the key.

    Bucketing writes each key's records to one of ``partitions`` buckets and
    records the layout in the catalog, so later joins and aggregations by
    account on this table read co-located buckets without a shuffle.  Every
    writing task writes its own file per bucket, so a busy account does not
    make one task write all of its records.
    """
    df = payments.rekeyed_by_account(read_table(spark, source, "card_payments"))
    writer = df.write.mode("overwrite").bucketBy(partitions, "key").sortBy("key")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def publish_records(records: DataFrame, target: str, fmt: str = "parquet",
                    options: dict | None = None, name: str = "published") -> int:
    """Write (key, value) records to ``target`` and return how many were delivered.

    The count is observed while the rows are written (no second pass).  A
    failed write raises, failing the job.  ``fmt="kafka"`` with
    ``kafka.bootstrap.servers`` and ``topic`` options sends to a topic.
    """
    obs = Observation(name)
    observed = records.observe(obs, F.count(F.lit(1)).alias("delivered"))
    writer = observed.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)
    delivered = int(obs.get["delivered"])
    log.info("%s: %d records delivered to %s", name, delivered, target)
    return delivered


def bulk_publish_accounts(spark: SparkSession, source: str, target: str,
                          fmt: str = "parquet", options: dict | None = None) -> dict:
    """One-off load: every current account as a framed Avro record keyed by account id.

    Returns the number delivered and the number not published because a
    field was null (those rows are logged with the null fields named).
    """
    records, skipped = formats.account_export(read_table(spark, source, "account_updates"),
                                              read_table(spark, source, "schema_registry"))
    return _publish_accounts(records, skipped, target, fmt, options, "account_bulk_publish")


def publish_account_changes(spark: SparkSession, source: str, target: str, since: datetime | None = None,
                            fmt: str = "parquet", options: dict | None = None) -> dict:
    """Publish only the accounts that changed since ``since``, deletions as null values; reports as the one-off load."""
    tables = (read_table(spark, source, t) for t in ("account_updates", "log_arrivals", "schema_registry"))
    records, skipped = formats.changed_account_export(*tables, since)
    return _publish_accounts(records, skipped, target, fmt, options, "account_changes_publish")


def _publish_accounts(records: DataFrame, skipped: DataFrame, target: str, fmt: str, options: dict | None, name: str) -> dict:
    delivered = publish_records(records, target, fmt, options, name)
    not_published = skipped.count()
    if not_published:
        for row in skipped.select("account_id", "null_fields").limit(20).collect():
            log.warning("account %s not published: null %s", row.account_id, row.null_fields)
    return {"delivered": delivered, "not_published": not_published}


def publish_topics(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish current accounts, current payments and the Fischer join, and report per topic.

    Records go to ``target/<topic>``.  ``delivered`` counts the records
    written, ``held_back`` the source rows that a null field keeps from being
    published; both are observed in the one pass that writes.  A write that fails fails the job.
    The current payments go to two topics and are found once.
    """
    pays, accounts, registry = (read_table(spark, source, t) for t in ("card_payments", "account_updates", "schema_registry"))
    needed = formats.PAYMENT_FIELDS.values()
    pays = stored(tables.current_payments_of(pays.select(*needed, "log_offset", "deleted")).select(*needed), "current_payments")
    held = {topic: Observation(f"held_back_{topic}") for topic in ("accounts", "payments", "payments-by-lastname")}
    exports = {"accounts": formats.account_export(accounts, registry, held["accounts"]),
               "payments": formats.payment_export(pays, registry, held["payments"]),
               "payments-by-lastname": formats.joined_export(pays, accounts, registry, seen=held["payments-by-lastname"])}
    report = [(topic, publish_records(records, f"{target}/{topic}", name=f"publish_{topic}"), int(held[topic].get["held_back"]))
              for topic, (records, _) in exports.items()]
    return spark.createDataFrame(report, "topic string, delivered bigint, held_back bigint")


def topic_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`publish_topics` into a new folder under the shared folder."""
    return publish_topics(spark, folder, job_dir(spark, "topics", fresh=True))


def decode_job(spark: SparkSession, source: str, out: str, topic: str = "payments",
               subject: str = formats.PAYMENT_SUBJECT) -> dict:
    """Decode one topic in one pass into decoded rows, deletes and a quarantine.

    The decode result is written once, partitioned by status; the three
    outputs are folders of that one write.
    """
    decoded = formats.decode_topic(read_table(spark, source, "avro_records"),
                                   read_table(spark, source, "schema_registry"), topic, subject)
    decoded.write.mode("overwrite").partitionBy("status").parquet(out)
    counts = spark.read.parquet(out).groupBy("status").count().collect()
    return {r["status"]: r["count"] for r in counts}


def join_snapshot_job(spark: SparkSession, source: str, folder: str,
                      lastname: str | None = "Fischer", name: str | None = "fischer_payments") -> str:
    """Store the payment-account join (optionally for one last name) as a new version,
    keyed by transaction id, and publish it under ``name``."""
    joined = join_current_tables(read_table(spark, source, "card_payments"),
                                 read_table(spark, source, "account_updates"), lastname)
    return write_snapshot(spark, joined.repartition("transactionId"), folder, name)
