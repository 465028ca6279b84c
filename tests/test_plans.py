"""Plan shape: pruned scans, pushed filters, no cartesian products, no row-at-a-time Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from paystream.operators.history import newest_at, periods
from paystream.plans import aggregates, formats, history, joins, payments, tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [joins.fischer_payments, joins.payments_with_accounts,
        joins.payments_accounts_within_7_days, joins.fischer_payments_within_7_days,
        joins.account_interval_payment_sums, tables.current_payments,
        tables.account_log_compaction, payments.high_value_payments, payments.payment_fan_out,
        aggregates.payment_total_by_card_type, aggregates.per_minute_counts_no_grace,
        aggregates.running_card_type_totals, formats.avro_payment_export,
        formats.avro_payments_decode, formats.protobuf_message_consumer]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_row_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text


def _read_schema(text: str, table: str) -> str:
    scans = [line for line in text.splitlines() if f"{table}.parquet" in line]
    assert scans
    return " ".join(re.findall(r"ReadSchema: struct<([^>]*)", " ".join(scans)))


def test_counts_read_only_needed_columns(spark, sf001):
    schema = _read_schema(plan_text(aggregates.payment_count_by_card_type(spark, sf001)),
                          "card_payments")
    assert "amount" not in schema and "account_id" not in schema and "card_type" in schema


def test_join_reads_no_unused_payment_columns(spark, sf001):
    schema = _read_schema(plan_text(joins.fischer_payments(spark, sf001)), "card_payments")
    assert "event_ts" not in schema and "log_partition" not in schema


def test_tombstone_filter_reaches_scan(spark, sf001):
    text = plan_text(payments.high_value_payments(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*deleted", text)


def test_time_bounds_reach_scan(spark, sf001):
    from paystream.plans import aggregates as agg
    for job in (agg.last_minute_counts, tables.payment_log_retention):
        assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(event_ts", plan_text(job(spark, sf001)))


def test_amount_filter_reaches_scan(spark, sf001):
    text = plan_text(payments.high_value_payments(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(amount,500", text)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_each_side_of_a_log_and_its_arrivals_is_shuffled_once(spark):
    log = spark.createDataFrame([], "log_partition int, log_offset bigint, amount double")
    arrivals = spark.createDataFrame([], "log_name string, log_partition int, log_offset bigint, arrived_ts timestamp")
    assert shuffles(history.arrived(log, arrivals, "card_payments")) == 2


def test_periods_share_the_shuffle_of_the_newest_versions(spark):
    log = spark.createDataFrame([], "id string, day date, amount double, log_offset bigint, deleted boolean")
    assert shuffles(periods(newest_at(log, "id", "day"), "id", "day", ["amount"], ~F.col("deleted"))) == 1


def test_turnover_reads_the_payment_versions_once(spark, sf001):
    leaves = history.daily_turnover_restatements(spark, sf001)._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert leaves.size() == 2  # the payment log and its arrivals


def test_joined_periods_are_shuffled_as_plain_columns(spark, sf001):
    text = plan_text(history.fischer_join_daily_changes(spark, sf001))
    assert "Exchange hashpartitioning(transactionId" in text and "struct(accountId" not in text


def test_turnover_shuffles_days_instead_of_times(spark, sf001):
    text = plan_text(history.daily_turnover_restatements(spark, sf001))
    log, arrivals = text.split("Exchange hashpartitioning(log_partition")[1].split("Exchange hashpartitioning(_part")
    assert re.search(r"cast\(event_ts#\d+ as date\)", log) and re.search(r"cast\(arrived_ts#\d+ as date\)", arrivals)
