"""Small made-up logs that pin down join, window and interval semantics."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paystream.operators.joins import hot_keys
from paystream.plans import aggregates, history, joins
from paystream.streaming.table_join import change_events, run_table_join
from tests.helpers import write_table

PAYMENT = pa.schema([("payment_id", pa.string()), ("account_id", pa.string()),
                     ("card_number", pa.int64()), ("card_type", pa.string()),
                     ("amount", pa.float64()), ("event_ts", pa.timestamp("us", tz="UTC")),
                     ("log_partition", pa.int32()), ("log_offset", pa.int64()),
                     ("deleted", pa.bool_())])
ACCOUNT = pa.schema([("account_id", pa.string()), ("surname", pa.string()),
                     ("lastname", pa.string()), ("street", pa.string()), ("city", pa.string()),
                     ("event_ts", pa.timestamp("us", tz="UTC")),
                     ("log_partition", pa.int32()), ("log_offset", pa.int64()),
                     ("deleted", pa.bool_())])
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def pay(pid, acct, offset, amount=10.0, deleted=False, ts=T0, card="Debit"):
    live = not deleted
    return {"payment_id": pid, "account_id": acct if live else None,
            "card_number": 9100002000000001 if live else None, "card_type": card if live else None,
            "amount": amount if live else None, "event_ts": ts, "log_partition": 0,
            "log_offset": offset, "deleted": deleted}


def acct(aid, lastname, offset, city="Bern", deleted=False, ts=T0):
    live = not deleted
    return {"account_id": aid, "surname": "Ana" if live else None,
            "lastname": lastname if live else None, "street": "Weg 1" if live else None,
            "city": city if live else None, "event_ts": ts, "log_partition": 0,
            "log_offset": offset, "deleted": deleted}


# One micro-batch per step: (payment rows, account rows, events of the full
# join, events of the Fischer join) as (op, transactionId) pairs.
STEPS = [
    ([pay("p1", "A", 1)], [], set(), set()),
    ([], [acct("A", "Fischer", 1)], {("upsert", "p1")}, {("upsert", "p1")}),
    ([pay("p2", "B", 2)], [acct("B", "Other", 2)], {("upsert", "p2")}, set()),
    ([], [acct("A", "Fischer", 3, city="Thun")], {("upsert", "p1")}, {("upsert", "p1")}),
    ([], [acct("B", "Fischer", 4)], {("upsert", "p2")}, {("upsert", "p2")}),
    ([], [acct("A", "Other", 5)], {("upsert", "p1")}, {("delete", "p1")}),
    ([pay("p1", "B", 6)], [], {("upsert", "p1")}, {("upsert", "p1")}),
    ([pay("p2", None, 7, deleted=True)], [], {("delete", "p2")}, {("delete", "p2")}),
    ([], [acct("B", None, 8, deleted=True)], {("delete", "p1")}, {("delete", "p1")}),
]


@pytest.mark.parametrize("lastname,col", [(None, 2), ("Fischer", 3)], ids=["all", "fischer"])
def test_table_join_over_time(spark, scratch, lastname, col):
    src, out = f"{scratch}/src", f"{scratch}/job"
    for step, row in enumerate(STEPS):
        if row[0]:
            write_table(row[0], PAYMENT, src, "card_payments", step)
        if row[1]:
            write_table(row[1], ACCOUNT, src, "account_updates", step)
        if step == 0:
            write_table([], ACCOUNT, src, "account_updates", 99)
        run_table_join(spark, src, out, lastname)
        got = {(r.op, r.transactionId) for r in
               change_events(spark, out).where(F.col("batch_id") == step).collect()}
        assert got == row[col], f"step {step + 1}"


def test_latest_version_wins_over_older_time(spark, scratch):
    """A higher offset with an older event time still wins."""
    rows = [acct("A", "Fischer", 1, ts=T0 + dt.timedelta(hours=1)),
            acct("A", "Other", 2, ts=T0)]
    write_table(rows, ACCOUNT, scratch, "account_updates")
    write_table([pay("p1", "A", 1)], PAYMENT, scratch, "card_payments")
    assert joins.fischer_payments(spark, scratch).count() == 0
    assert joins.payments_with_accounts(spark, scratch).first().lastname == "Other"


def _window_rows(seconds_in_arrival_order):
    return [pay(f"p{i}", "A", i, ts=T0 + dt.timedelta(seconds=s))
            for i, s in enumerate(seconds_in_arrival_order)]


def test_windows_and_no_grace(spark, scratch):
    write_table(_window_rows([10, 70, 20, 30, 40, 65]), PAYMENT, scratch, "card_payments")
    write_table([], ACCOUNT, scratch, "account_updates")
    plain = {r.window_start.second + 60 * r.window_start.minute: r.payment_count
             for r in aggregates.per_minute_card_type_counts(spark, scratch).collect()}
    exact = {r.window_start.second + 60 * r.window_start.minute: r.payment_count
             for r in aggregates.per_minute_counts_no_grace(spark, scratch).collect()}
    assert plain == {0: 4, 60: 2}
    assert exact == {0: 1, 60: 2}


def test_window_boundaries(spark, scratch):
    rows = [pay("a", "A", 1, ts=T0 + dt.timedelta(seconds=59, microseconds=999000)),
            pay("b", "A", 2, ts=T0 + dt.timedelta(seconds=60))]
    write_table(rows, PAYMENT, scratch, "card_payments")
    got = sorted((r.window_start, r.payment_count)
                 for r in aggregates.per_minute_card_type_counts(spark, scratch).collect())
    assert [c for _, c in got] == [1, 1]
    exact = aggregates.per_minute_counts_no_grace(spark, scratch).collect()
    assert sorted(r.payment_count for r in exact) == [1, 1]


def test_last_minute_excludes_exactly_sixty_seconds(spark, scratch):
    rows = [pay("a", "A", 1, ts=T0), pay("b", "A", 2, ts=T0 + dt.timedelta(milliseconds=1)),
            pay("c", "A", 3, ts=T0 + dt.timedelta(seconds=60))]
    write_table(rows, PAYMENT, scratch, "card_payments")
    assert aggregates.last_minute_counts(spark, scratch).first().payment_count == 2


WEEK = dt.timedelta(days=7)


@pytest.mark.parametrize("offsets,j3,j4,total", [
    ([-WEEK], 1, 1, 10.0),
    ([WEEK], 1, 1, 10.0),
    ([WEEK + dt.timedelta(milliseconds=1)], 1, 0, None),
    ([-dt.timedelta(days=1), dt.timedelta(days=1)], 2, 2, 20.0),
], ids=["minus_7d", "plus_7d", "plus_7d_1ms", "two_records"])
def test_interval_join_bounds(spark, scratch, offsets, j3, j4, total):
    t = T0 + dt.timedelta(days=10)
    write_table([pay("p1", "A", 1, ts=t)], PAYMENT, scratch, "card_payments")
    write_table([acct("A", "Fischer", i + 1, ts=t + d) for i, d in enumerate(offsets)],
                ACCOUNT, scratch, "account_updates")
    left = joins.payments_accounts_within_7_days(spark, scratch).collect()
    assert len(left) == j3
    if j4 == 0:
        assert left[0].account_log_offset is None
    assert joins.fischer_payments_within_7_days(spark, scratch).count() == j4
    sums = joins.account_interval_payment_sums(spark, scratch).collect()
    assert (sums[0].sum_all_transactions if sums else None) == total


def test_resent_accounts_multiply_interval_matches(spark, scratch):
    write_table([pay("p1", "A", 1)], PAYMENT, scratch, "card_payments")
    rows = [acct("A", "Fischer", 1), acct("A", "Fischer", 2), acct("A", "Fischer", 2)]
    write_table(rows, ACCOUNT, scratch, "account_updates")
    assert joins.fischer_payments_within_7_days(spark, scratch).count() == 2
    assert joins.fischer_payments(spark, scratch).count() == 1


def test_hot_keys_hold_more_than_an_even_share_of_all_rows(spark):
    keys = spark.createDataFrame([("a",)] * 60 + [("b",)] * 30 + [(None,)] * 110, "key string")
    assert hot_keys(keys, "key", rows_per_task=10, partitions=4) == {"a": 2}
    assert hot_keys(keys, "key", rows_per_task=100, partitions=4) == {}
    assert hot_keys(keys.limit(0), "key", rows_per_task=10, partitions=4) == {}


ARRIVAL = pa.schema([("log_name", pa.string()), ("log_partition", pa.int32()), ("log_offset", pa.int64()),
                     ("arrived_ts", pa.timestamp("us", tz="UTC"))])


def test_turnover_without_standing_payments_or_days(spark, scratch):
    """A payment deleted a day later, one stored twice, one without a time and one without an arrival."""
    next_day = T0 + dt.timedelta(days=1)
    twice = pay("q", "a", 3, 7.0, ts=next_day)
    write_table([pay("p", "a", 1, 5.0), pay("p", "a", 2, deleted=True, ts=next_day), twice, twice, pay("r", "a", 4, ts=None),
                 pay("s", "a", 5)], PAYMENT, scratch, "card_payments")
    write_table([{"log_name": "card_payments", "log_partition": 0, "log_offset": n, "arrived_ts": at}
                 for n, at in ((1, T0), (2, next_day), (3, next_day), (4, next_day))], ARRIVAL, scratch, "log_arrivals")
    first, second = T0.date(), next_day.date()
    assert {tuple(r) for r in history.daily_turnover_restatements(spark, scratch).collect()} == {
        (first, first, 1, 5.0), (first, second, 0, 0.0), (second, second, 1, 7.0), (None, second, 0, 0.0)}


def test_daily_changes_keep_null_values_and_clear_deleted_rows(spark, scratch):
    """One payment without an amount loses its account's name for a day; another moves between accounts; rows come twice."""
    days = [T0 + dt.timedelta(days=n) for n in range(3)]
    pays = [pay("p", "a", 1, None), pay("q", "a", 2, 5.0), pay("q", "b", 3, 5.0), pay("n", None, 4), pay("s", "b", 5)]
    accounts = [acct("a", "Fischer", 1), acct("b", "Fischer", 2), acct("a", "Meier", 3), acct("a", "Fischer", 4)]
    arrivals = [("card_payments", 1, 0), ("card_payments", 2, 0), ("card_payments", 3, 1), ("card_payments", 4, 0),
                ("account_updates", 1, 0), ("account_updates", 2, 0), ("account_updates", 3, 1), ("account_updates", 4, 2)]
    write_table(pays * 2, PAYMENT, scratch, "card_payments")
    write_table(accounts * 2, ACCOUNT, scratch, "account_updates")
    write_table([{"log_name": name, "log_partition": 0, "log_offset": n, "arrived_ts": days[day]} for name, n, day in arrivals * 2],
                ARRIVAL, scratch, "log_arrivals")
    card = (9100002000000001, "Debit")

    def row(day, payment, account, amount):
        return (days[day].date(), "upsert", account, "Ana", "Fischer", "Weg 1", "Bern", payment, *card, amount)

    changes = history.fischer_join_daily_changes(spark, scratch).withColumn("batch_start", F.to_date("batch_start"))
    got = sorted(map(tuple, changes.collect()), key=lambda r: (r[0], r[7]))
    assert got == [row(0, "p", "a", None), row(0, "q", "a", 5.0),
                   (days[1].date(), "delete", None, None, None, None, None, "p", None, None, None),
                   row(1, "q", "b", 5.0), row(2, "p", "a", None)]
