"""Writers: snapshot versions, bucketed copies, publishing with delivery counts."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import Observation

from paystream.plans import formats, outputs, tables
from paystream.sources.logs import read_table
from tests.helpers import assert_same


def test_snapshots_are_new_versions(spark, sf0001, scratch):
    folder = f"{scratch}/compacted"
    first = outputs.compact_account_log_job(spark, sf0001, folder, name="compacted_test")
    second = outputs.compact_account_log_job(spark, sf0001, folder, name="compacted_test")
    assert first.endswith("v=0") and second.endswith("v=1")
    assert_same(spark.read.table("compacted_test"), sf0001, tables.COMPACTED_ACCOUNT_LOG_SQL)
    again = tables.compact_log(spark.read.parquet(second), "account_id")
    assert again.exceptAll(spark.read.parquet(second)).count() == 0


def test_retention_snapshot(spark, sf0001, scratch):
    path = outputs.retain_payment_log_job(spark, sf0001, f"{scratch}/retained", name=None)
    assert_same(spark.read.parquet(path), sf0001, tables.RETAINED_PAYMENT_LOG_SQL)


def test_bucketed_copy(spark, sf0001, scratch):
    name = outputs.rekeyed_copy_job(spark, sf0001, "rekeyed_test", partitions=4,
                                    path=f"{scratch}/rekeyed")
    df = spark.read.table(name)
    assert df.count() == read_table(spark, sf0001, "card_payments").where("NOT deleted") \
        .dropDuplicates(["log_partition", "log_offset"]).count()
    plan = df.groupBy("key").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_bulk_publish_counts(spark, sf0001, scratch):
    report = outputs.bulk_publish_accounts(spark, sf0001, f"{scratch}/published")
    current = tables.current_accounts(spark, sf0001)
    assert report["delivered"] == spark.read.parquet(f"{scratch}/published").count()
    assert report["delivered"] + report["not_published"] == current.count()


def test_decode_job_outputs(spark, odd, scratch):
    counts = outputs.decode_job(spark, odd, f"{scratch}/decoded")
    raw = read_table(spark, odd, "avro_records").where("topic = 'payments'") \
        .dropDuplicates(["topic", "log_partition", "log_offset"]).count()
    assert sum(counts.values()) == raw
    assert counts["ok"] == formats.avro_payments_decode(spark, odd).count()


def test_join_snapshot(spark, sf0001, scratch):
    from paystream.plans import joins
    outputs.join_snapshot_job(spark, sf0001, f"{scratch}/fischer", name="fischer_test")
    assert_same(spark.read.table("fischer_test"), sf0001, joins.FISCHER_PAYMENTS_SQL)


def test_failed_publish_fails_the_job(spark, sf0001, scratch):
    blocker = os.path.join(scratch, "not_a_folder")
    with open(blocker, "w") as f:
        f.write("a file where the output folder should be")
    with pytest.raises(Exception):
        outputs.bulk_publish_accounts(spark, sf0001, blocker)


def test_delivery_report_accounts_for_every_row(spark, odd):
    """Delivered and held-back records add up to the source rows; a second run reports the same."""
    from paystream.plans import joins
    rows = {r.topic: (r.delivered, r.held_back) for r in outputs.topic_delivery_report(spark, odd).collect()}
    assert {topic: sum(n) for topic, n in rows.items()} == {
        "accounts": tables.current_accounts(spark, odd).count(), "payments": tables.current_payments(spark, odd).count(),
        "payments-by-lastname": joins.fischer_payments(spark, odd).count()}
    assert rows == {r.topic: (r.delivered, r.held_back) for r in outputs.topic_delivery_report(spark, odd).collect()}


def test_topics_share_the_current_payments(spark, sf0001, scratch, monkeypatch):
    """No topic is written from the payment log itself, so the log is reduced once."""
    read, publish = {}, outputs.publish_records

    def watched(records, target, **how):
        read[target.split("/")[-1]] = {table for table in ("card_payments", "current_payments", "account_updates")
                                       if any(f"/{table}" in file for file in records.inputFiles())}
        return publish(records, target, **how)

    monkeypatch.setattr(outputs, "publish_records", watched)
    outputs.publish_topics(spark, sf0001, f"{scratch}/topics")
    assert read == {"accounts": {"account_updates"}, "payments": {"current_payments"},
                    "payments-by-lastname": {"current_payments", "account_updates"}}


def test_topics_keep_null_keys_and_repeated_rows_out(spark, scratch):
    """Rows made up for the test: null keys, a row stored twice, a correction, a tombstone and an empty account log."""
    time = "timestamp '2026-03-02 10:00:00'"
    spark.sql(f"""SELECT * FROM VALUES ('p1', 'a1', 1L, 'Debit', 1.0D, {time}, 0, 1L, false), ('p1', 'a1', 1L, 'Debit', 1.0D, {time}, 0, 1L, false),
        ('p2', 'a1', 1L, 'Debit', 1.0D, {time}, 0, 2L, false), ('p2', null, 1L, 'Debit', 2.0D, {time}, 0, 3L, false),
        ('p3', 'a1', 1L, 'Debit', 1.0D, {time}, 0, 4L, false), ('p3', null, null, null, null, {time}, 0, 5L, true),
        (null, 'a1', 1L, 'Debit', 1.0D, {time}, 0, 6L, false)
        AS t(payment_id, account_id, card_number, card_type, amount, event_ts, log_partition, log_offset, deleted)""").write.parquet(
        f"{scratch}/card_payments.parquet")
    accounts = spark.sql(f"""SELECT * FROM VALUES ('a1', 'Ada', 'Fischer', 'Weg 1', 'Thun', {time}, 0, 1L, false),
        ('a1', 'Ada', 'Fischer', 'Weg 1', 'Thun', {time}, 0, 1L, false), (null, 'Bo', 'Fischer', 'Weg 2', 'Thun', {time}, 0, 2L, false)
        AS t(account_id, surname, lastname, street, city, event_ts, log_partition, log_offset, deleted)""")
    for name, log, expected in (("full", accounts, {("accounts", 1, 0), ("payments", 1, 1), ("payments-by-lastname", 1, 0)}),
                                ("empty", accounts.limit(0), {("accounts", 0, 0), ("payments", 1, 1), ("payments-by-lastname", 0, 0)})):
        folder = f"{scratch}/{name}"
        spark.read.parquet(f"{scratch}/card_payments.parquet").write.parquet(f"{folder}/card_payments.parquet")
        log.write.parquet(f"{folder}/account_updates.parquet")
        read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "schema_registry").write.parquet(f"{folder}/schema_registry.parquet")
        assert {tuple(r) for r in outputs.publish_topics(spark, folder, f"{folder}/topics").collect()} == expected


def test_published_account_changes(spark, odd, scratch):
    """Applying the changes to the accounts published before gives those of today."""
    log, arrivals, registry = (read_table(spark, odd, t) for t in ("account_updates", "log_arrivals", "schema_registry"))
    arrival = {(r.log_partition, r.log_offset): r.arrived_ts for r in arrivals.where("log_name = 'account_updates'").collect()}
    rows = sorted((r for r in log.collect() if (r.log_partition, r.log_offset) in arrival), key=lambda r: r.log_offset)
    last = max(arrival[r.log_partition, r.log_offset] for r in rows)

    def accounts(until):
        newest = {r.account_id: r for r in rows if arrival[r.log_partition, r.log_offset] <= until and r.account_id is not None}
        return {k: (r.surname, r.lastname, r.street, r.city) for k, r in newest.items() if not r.deleted}

    old, new = accounts(last - timedelta(days=7)), accounts(last)
    changed = {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    held_back = {k for k in changed if k in new and None in new[k]}
    framed = {r.key: r.value for r in formats.account_bulk_publish(spark, odd).collect()}
    got = {r.key: r.value for r in formats.account_changes_publish(spark, odd).collect()}
    assert got.keys() == changed - held_back and any(v is None for v in got.values())
    assert all(v == (framed[k] if k in new else None) for k, v in got.items())
    assert outputs.publish_account_changes(spark, odd, f"{scratch}/changes") == {"delivered": len(got), "not_published": len(held_back)}
    assert formats.changed_account_export(log, arrivals, registry, last)[0].count() == 0


def test_held_back_rows_are_counted_while_records_are_written(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None), (None, None)], "account_id string, surname string").selectExpr(
        "*", "'l' AS lastname", "'s' AS street", "'c' AS city")
    registry = spark.createDataFrame(
        [(1, formats.ACCOUNT_SUBJECT, '{"type": "record", "name": "Account", "fields": [{"name": "accountId", "type": "string"}, '
          '{"name": "surname", "type": "string"}]}', 1)], "schema_id int, subject string, schema_text string, version int")
    seen = Observation("held_back")
    records, rejected = formats.encode_framed(df, registry, formats.ACCOUNT_SUBJECT, "account_id", formats.ACCOUNT_FIELDS, seen)
    assert [r.key for r in records.collect()] == ["a"]
    assert seen.get["held_back"] == rejected.count() == 2
