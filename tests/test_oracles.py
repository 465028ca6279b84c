"""Every job with a SQL statement of its result matches DuckDB on the same tables.

Run on the sf0.01 tables and on the odd tables (nulls, copies, repeated keys).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paystream.operators.ordered import RANGE, even_ranges
from paystream.plans import aggregates, formats, history, joins, payments, tables
from paystream.sources.logs import read_table
from tests.helpers import assert_same

CASES = [
    (tables.current_payments, tables.CURRENT_PAYMENTS_SQL),
    (tables.current_accounts, tables.CURRENT_ACCOUNTS_SQL),
    (tables.account_log_compaction, tables.COMPACTED_ACCOUNT_LOG_SQL),
    (tables.payment_log_retention, tables.RETAINED_PAYMENT_LOG_SQL),
    (joins.fischer_payments, joins.FISCHER_PAYMENTS_SQL),
    (joins.payments_with_accounts, joins.PAYMENTS_WITH_ACCOUNTS_SQL),
    (joins.payments_accounts_within_7_days, joins.PAYMENTS_ACCOUNTS_WITHIN_7_DAYS_SQL),
    (joins.fischer_payments_within_7_days, joins.FISCHER_PAYMENTS_WITHIN_7_DAYS_SQL),
    (joins.account_interval_payment_sums, joins.ACCOUNT_INTERVAL_PAYMENT_SUMS_SQL),
    (payments.high_value_payments, payments.HIGH_VALUE_PAYMENTS_SQL),
    (payments.rounded_payments, payments.ROUNDED_PAYMENTS_SQL),
    (payments.payments_by_card_branch, payments.PAYMENTS_BY_CARD_BRANCH_SQL),
    (payments.payment_fan_out, payments.PAYMENT_FAN_OUT_SQL),
    (payments.payments_rekeyed_by_account, payments.PAYMENTS_REKEYED_BY_ACCOUNT_SQL),
    (payments.validated_payment_stream, payments.VALID_PAYMENTS_SQL),
    (payments.payment_flow_metrics, payments.PAYMENT_FLOW_METRICS_SQL),
    (payments.payment_record_age, payments.PAYMENT_RECORD_AGE_SQL),
    (aggregates.payment_count_by_card_type, aggregates.PAYMENT_COUNT_BY_CARD_TYPE_SQL),
    (aggregates.payment_total_by_card_type, aggregates.PAYMENT_TOTAL_BY_CARD_TYPE_SQL),
    (aggregates.payment_total_by_account, aggregates.PAYMENT_TOTAL_BY_ACCOUNT_SQL),
    (aggregates.per_minute_card_type_counts, aggregates.PER_MINUTE_CARD_TYPE_COUNTS_SQL),
    (aggregates.per_minute_counts_no_grace, aggregates.PER_MINUTE_COUNTS_NO_GRACE_SQL),
    (aggregates.last_minute_counts, aggregates.LAST_MINUTE_COUNTS_SQL),
    (aggregates.running_card_type_totals, aggregates.RUNNING_CARD_TYPE_TOTALS_SQL),
    (aggregates.counts_mixed_with_payments, aggregates.COUNTS_MIXED_WITH_PAYMENTS_SQL),
    (formats.schema_id_split, formats.SCHEMA_ID_SPLIT_SQL),
    (history.account_history, history.ACCOUNT_HISTORY_SQL),
    (history.fischer_join_daily_changes, history.FISCHER_JOIN_DAILY_CHANGES_SQL),
    (history.daily_turnover_restatements, history.DAILY_TURNOVER_RESTATEMENTS_SQL),
    (history.record_lateness_report, history.RECORD_LATENESS_REPORT_SQL),
    (joins.payments_without_account, joins.PAYMENTS_WITHOUT_ACCOUNT_SQL),
    (joins.payments_with_account_at_payment_time, joins.PAYMENTS_WITH_ACCOUNT_AT_PAYMENT_TIME_SQL),
    (joins.customer_spending_overview, joins.CUSTOMER_SPENDING_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_running_scans_with_many_ranges(spark, request, which):
    """The two-pass running scans give the same rows when cut into many small ranges."""
    folder = request.getfixturevalue(which)
    pays = read_table(spark, folder, "card_payments")
    assert_same(aggregates.running_totals(pays, rows_per_range=100), folder,
                aggregates.RUNNING_CARD_TYPE_TOTALS_SQL)
    assert_same(aggregates.minute_counts_no_grace(pays, offsets_per_range=37), folder,
                aggregates.PER_MINUTE_COUNTS_NO_GRACE_SQL)
    assert_same(aggregates.counts_with_payments(pays, rows_per_range=77), folder,
                aggregates.COUNTS_MIXED_WITH_PAYMENTS_SQL)
    accounts = read_table(spark, folder, "account_updates")
    assert_same(joins.accounts_at_payment_time(pays, accounts, rows_per_range=50), folder,
                joins.PAYMENTS_WITH_ACCOUNT_AT_PAYMENT_TIME_SQL)


def test_ranges_hold_equally_many_rows(spark, sf001):
    """Sparse times, dense times and a far outlier: no range holds too much, and there are few of them."""
    log = read_table(spark, sf001, "card_payments").where("card_type is not null").select("card_type", "event_ts", "log_offset")
    dense = log.withColumn("event_ts", F.lit(dt.datetime(2026, 3, 2)))
    far = log.limit(1).withColumn("event_ts", F.lit(dt.datetime(1971, 1, 1)))
    for rows in (log, dense, log.union(far)):
        n = rows.count()
        ranged = even_ranges(rows, ["card_type"], ["event_ts", "log_offset"], rows_per_range=500)
        sizes = ranged.groupBy(RANGE).agg(F.count("*").alias("n"), F.min("card_type").alias("low"), F.max("card_type").alias("high"))
        found = sizes.orderBy(RANGE).collect()
        assert max(r.n for r in found) <= 500 and len(found) < n / 500 + 20
        assert all(a.high <= b.low for a, b in zip(found, found[1:]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hot_accounts_split(spark, request, which):
    """Splitting hot accounts across tasks changes no row of the joins."""
    folder = request.getfixturevalue(which)
    pays = read_table(spark, folder, "card_payments")
    accts = read_table(spark, folder, "account_updates")
    assert_same(joins.join_current_tables(pays, accts, "Fischer", rows_per_task=50),
                folder, joins.FISCHER_PAYMENTS_SQL)
    pairs = joins.pair_within(pays, accts, how="left", rows_per_task=50)
    assert_same(pairs.select(
        "log_partition", "log_offset", "payment_id", "account_id", "amount", "event_ts",
        pairs.a_log_partition.alias("account_log_partition"),
        pairs.a_log_offset.alias("account_log_offset"), pairs.a_lastname.alias("lastname"),
        pairs.a_event_ts.alias("account_ts")), folder, joins.PAYMENTS_ACCOUNTS_WITHIN_7_DAYS_SQL)
