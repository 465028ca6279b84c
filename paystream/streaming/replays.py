"""Streaming jobs run once over a folder of tables, returning what they wrote.

Each function starts the job with ``availableNow`` in a new folder under the
shared folder, waits for it, and reads its output back as a DataFrame.
They serve scheduled catch-up runs and let the streaming jobs be checked
against their batch counterparts.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.plans.joins import JOINED_COLUMNS
from paystream.session import job_dir
from paystream.sources.sinks import fold_changelog, read_changelog
from paystream.streaming import jobs
from paystream.streaming.no_grace import no_grace_counts, no_grace_stream_job
from paystream.streaming.table_join import change_events, current_overview, run_customer_overview, run_table_join


def fischer_join_change_events(spark: SparkSession, folder: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Upserts and deletes of the last-name join, with the batch that emitted them."""
    out = job_dir(spark, "fischer_join", fresh=True)
    run_table_join(spark, folder, out, "Fischer", max_files_per_trigger)
    return change_events(spark, out)


def payments_with_accounts_change_events(spark: SparkSession, folder: str,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Upserts and deletes of the full payment-account join, batch by batch."""
    out = job_dir(spark, "payment_account_join", fresh=True)
    run_table_join(spark, folder, out, None, max_files_per_trigger)
    return change_events(spark, out)


def customer_spending_overview_stream(spark: SparkSession, folder: str,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The customer overview that the stream keeps current, after all changes."""
    out = job_dir(spark, "customer_overview", fresh=True)
    run_customer_overview(spark, folder, out, max_files_per_trigger)
    return current_overview(spark, out)


def interval_join_stream(spark: SparkSession, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Pairs (and released unmatched payments) of the streaming 7-day join."""
    out = job_dir(spark, "interval_join", fresh=True)
    jobs.interval_join_stream_job(spark, folder, out, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(f"{out}/data")


def last_minute_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest freshness count per card type (processing-time clock)."""
    out = job_dir(spark, "recent_counts", fresh=True)
    jobs.recent_count_stream_job(spark, folder, out)
    return _folded(spark, out, ["card_type"])


def per_minute_counts_watermark(spark: SparkSession, folder: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Final per-minute counts behind a zero-delay watermark."""
    out = job_dir(spark, "watermark_counts", fresh=True)
    jobs.watermark_minute_stream_job(spark, folder, out, max_files_per_trigger=max_files_per_trigger)
    return _folded(spark, out, ["card_type", "window_start"])


def account_table_upsert(spark: SparkSession, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored account table after all account changes were applied."""
    out = job_dir(spark, "account_table", fresh=True)
    name = f"accounts_{uuid.uuid4().hex[:12]}"
    jobs.account_table_stream_job(spark, folder, out, name,
                                  max_files_per_trigger=max_files_per_trigger)
    return spark.read.table(name)


#: High-value payments with each name that their account had been given in the week before.
HIGH_VALUE_WITH_NAMES_SQL = """
SELECT p.payment_id, p.account_id, a.lastname, p.amount, p.event_ts, p.log_partition, p.log_offset,
       a.log_partition AS account_log_partition, a.log_offset AS account_log_offset
FROM {card_payments} p JOIN {account_updates} a
  ON p.account_id = a.account_id AND a.event_ts BETWEEN p.event_ts - INTERVAL 7 DAYS AND p.event_ts
WHERE NOT p.deleted AND NOT a.deleted AND p.amount > 500 AND NOT isnan(p.amount)
"""


def sql_over_payment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Analyst SQL over both registered streams, kept as a named derived stream."""
    out = job_dir(spark, "sql_streams", fresh=True)
    suffix = uuid.uuid4().hex[:8]
    views = {"card_payments": f"payments_stream_{suffix}", "account_updates": f"accounts_stream_{suffix}"}
    jobs.register_streams(spark, folder, views)
    name = f"high_value_stream_{suffix}"
    jobs.derive_stream(spark, name, HIGH_VALUE_WITH_NAMES_SQL.format(**views), out)
    return spark.read.table(name)


def _folded(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    try:
        log = read_changelog(spark, out)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], "card_type string, payment_count bigint")
    return fold_changelog(log, key)


def count_stream(spark: SparkSession, folder: str, job, key: list[str],
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run an aggregate stream job and fold its changelog to the final result."""
    out = job_dir(spark, job.__name__, fresh=True)
    job(spark, folder, out, max_files_per_trigger=max_files_per_trigger)
    return _folded(spark, out, key)


def final_events(events: DataFrame) -> DataFrame:
    """Fold change events to the current result (last event per transaction)."""
    folded = fold_changelog(events, ["transactionId"])
    return folded.where(F.col("op") == "upsert").select(*JOINED_COLUMNS)


def per_minute_counts_no_grace_stream(spark: SparkSession, folder: str,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Final no-grace counts of the stateful stream (equal to the batch job's)."""
    out = job_dir(spark, "no_grace", fresh=True)
    no_grace_stream_job(spark, folder, out, max_files_per_trigger=max_files_per_trigger)
    return no_grace_counts(spark, out)
