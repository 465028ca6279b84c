"""Streams equal batches: replay the logs in several micro-batches and fold the output."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paystream.plans import aggregates, formats, joins, payments, tables
from paystream.session import job_dir
from paystream.sources.logs import read_table
from paystream.sources.sinks import fold_changelog, read_changelog, read_if_present
from paystream.streaming import jobs, replays
from paystream.streaming.runner import late_rows
from paystream.streaming.table_join import (PaymentTables, change_events, current_overview, folded_result, join_changes,
                                            result_table, run_customer_overview, run_table_join)
from tests.helpers import assert_same, split_table


@pytest.fixture(scope="module")
def replay(sf0001, tmp_path_factory) -> str:
    """The sf0.001 logs cut into four files each, streamed one file per trigger."""
    out = str(tmp_path_factory.mktemp("replay"))
    for t in ["card_payments", "account_updates", "proto_records", "message_drafts"]:
        split_table(sf0001, t, out, 4, order="log_offset" if t != "message_drafts" else "draft_id")
    return out


def test_table_join_events_fold_to_batch_result(spark, replay, sf0001):
    out = job_dir(spark, "test_fischer_join", fresh=True)
    run_table_join(spark, replay, out, "Fischer", max_files_per_trigger=1, table_name="fischer_join_test")
    events = change_events(spark, out)
    assert events.select("batch_id").distinct().count() > 1
    assert_same(folded_result(spark, out), sf0001, joins.FISCHER_PAYMENTS_SQL)
    assert_same(spark.read.table("fischer_join_test"), sf0001, joins.FISCHER_PAYMENTS_SQL)
    assert_same(replays.final_events(events), sf0001, joins.FISCHER_PAYMENTS_SQL)


def test_table_join_all_lastnames(spark, replay, sf0001):
    events = replays.payments_with_accounts_change_events(spark, replay, max_files_per_trigger=1)
    assert_same(replays.final_events(events), sf0001, joins.PAYMENTS_WITH_ACCOUNTS_SQL)


def test_streams_equal_batches_after_every_batch(spark, replay, scratch):
    """Join and overview after each batch are those of the logs up to there, corrections of old payments included."""
    join, overview = os.path.join(scratch, "join"), os.path.join(scratch, "overview")
    run_table_join(spark, replay, join, "Fischer", max_files_per_trigger=1)
    run_customer_overview(spark, replay, overview, max_files_per_trigger=1)
    for k in range(1, 5):
        part = os.path.join(scratch, f"first{k}")
        for t in ["card_payments", "account_updates"]:
            os.makedirs(os.path.join(part, f"{t}.parquet"))
            for name in sorted(os.listdir(os.path.join(replay, f"{t}.parquet")))[:k]:
                os.link(os.path.join(replay, f"{t}.parquet", name), os.path.join(part, f"{t}.parquet", name))
        assert_same(folded_result(spark, join, k), part, joins.FISCHER_PAYMENTS_SQL)
        assert_same(current_overview(spark, overview, k), part, joins.CUSTOMER_SPENDING_OVERVIEW_SQL)


def test_join_events_are_net_changes(spark, replay, scratch):
    """No event repeats what the result holds already, and a batch that runs again changes nothing."""
    run_table_join(spark, replay, scratch, None, max_files_per_trigger=1)
    tables, result = PaymentTables(spark, scratch), result_table(spark, scratch)
    for n in range(1, 4):
        events = result.changed(n).drop("batch_id").collect()
        before = {r.transactionId: r for r in folded_result(spark, scratch, n).collect()}
        for e in events:
            old = before.get(e.transactionId)
            assert old is not None if e.op == "delete" else e[1:] != (old and tuple(old))
        again = join_changes(tables, result, n).select(*events[0].asDict()).collect()
        assert sorted(map(str, again)) == sorted(map(str, events))


def test_table_join_resumes_after_stop(spark, sf0001, scratch):
    """Stop after two files, add the rest, resume: the fold still equals the batch result."""
    src = os.path.join(scratch, "src")
    full = os.path.join(scratch, "full")
    for t in ["card_payments", "account_updates"]:
        split_table(sf0001, t, full, 4)
        os.makedirs(os.path.join(src, f"{t}.parquet"))
        for k in range(2):
            name = f"part-{k:03d}.parquet"
            os.link(os.path.join(full, f"{t}.parquet", name), os.path.join(src, f"{t}.parquet", name))
    out = os.path.join(scratch, "job")
    run_table_join(spark, src, out, "Fischer", max_files_per_trigger=1)
    first = change_events(spark, out).count()
    for t in ["card_payments", "account_updates"]:
        for k in range(2, 4):
            name = f"part-{k:03d}.parquet"
            os.link(os.path.join(full, f"{t}.parquet", name), os.path.join(src, f"{t}.parquet", name))
    run_table_join(spark, src, out, "Fischer", max_files_per_trigger=1)
    assert change_events(spark, out).count() >= first
    assert_same(folded_result(spark, out), sf0001, joins.FISCHER_PAYMENTS_SQL)


def test_account_table_upsert(spark, replay, sf0001):
    table = replays.account_table_upsert(spark, replay, max_files_per_trigger=1)
    assert_same(table, sf0001, tables.CURRENT_ACCOUNTS_SQL)


@pytest.mark.parametrize("job,key,sql", [
    (jobs.card_type_count_stream_job, ["card_type"], aggregates.PAYMENT_COUNT_BY_CARD_TYPE_SQL),
    (jobs.card_type_total_stream_job, ["card_type"], aggregates.PAYMENT_TOTAL_BY_CARD_TYPE_SQL),
    (jobs.account_total_stream_job, ["account_id"], aggregates.PAYMENT_TOTAL_BY_ACCOUNT_SQL),
    (jobs.minute_count_stream_job, ["card_type", "window_start"],
     aggregates.PER_MINUTE_CARD_TYPE_COUNTS_SQL),
], ids=["count", "total", "by_account", "per_minute"])
def test_changelog_folds_to_batch(spark, replay, sf0001, job, key, sql):
    out = replays.count_stream(spark, replay, job, key, max_files_per_trigger=1)
    assert_same(out, sf0001, sql)


@pytest.mark.parametrize("job,transform", [
    (jobs.high_value_stream_job, payments.high_value),
    (jobs.rounded_stream_job, payments.rounded),
    (jobs.branch_stream_job, payments.branched),
    (jobs.fan_out_stream_job, payments.fanned_out),
], ids=["high_value", "rounded", "branch", "fan_out"])
def test_append_jobs_equal_batch(spark, replay, sf0001, job, transform):
    out = job_dir(spark, job.__name__, fresh=True)
    job(spark, replay, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/data")
    want = transform(read_table(spark, sf0001, "card_payments"))
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_branch_outputs_are_separate_folders(spark, replay):
    out = job_dir(spark, "branches", fresh=True)
    jobs.branch_stream_job(spark, replay, out, max_files_per_trigger=1)
    assert {d for d in os.listdir(f"{out}/data") if d.startswith("branch=")} == {
        "branch=debit", "branch=credit", "branch=undefined"}


def test_validated_stream(spark, replay, sf0001):
    out = job_dir(spark, "validated", fresh=True)
    jobs.validated_stream_job(spark, replay, out, max_files_per_trigger=1)
    valid = spark.read.parquet(f"{out}/valid").drop("batch_id")
    assert_same(valid, sf0001, payments.VALID_PAYMENTS_SQL)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_flow_metrics_observed(spark, replay, sf0001):
    out = job_dir(spark, "flow", fresh=True)
    q = jobs.flow_metrics_stream_job(spark, replay, out, max_files_per_trigger=1)
    rows = tombstones = 0
    for p in q.recentProgress:
        m = p.observedMetrics.get("payment_flow")
        if m is not None:
            rows += m["rows"]
            tombstones += m["tombstones"]
    want = payments.payment_flow_metrics(spark, sf0001).first()
    assert (rows, tombstones) == (want["rows"], want["tombstones"])
    assert spark.read.parquet(f"{out}/data").count() == want["rows"]


def test_message_consumer_resumes(spark, replay, sf0001):
    out = job_dir(spark, "consumer", fresh=True)
    jobs.message_consumer_stream_job(spark, replay, out, max_files_per_trigger=1)
    jobs.message_consumer_stream_job(spark, replay, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/json").drop("batch_id")
    want = formats.protobuf_message_consumer(spark, sf0001)
    assert got.count() == want.count()
    assert sorted(got.collect()) == sorted(want.collect())


def test_interval_join_stream_matches_are_batch_pairs(spark, replay, sf0001):
    got = replays.interval_join_stream(spark, replay, max_files_per_trigger=1)
    matched = got.where(F.col("account_log_offset").isNotNull())
    batch = joins.payments_accounts_within_7_days(spark, sf0001)
    assert matched.count() > 0
    assert matched.select(*batch.columns).exceptAll(batch).count() == 0


def test_watermark_counts_never_exceed_batch(spark, replay, sf0001):
    got = replays.per_minute_counts_watermark(spark, replay, max_files_per_trigger=1)
    batch = aggregates.per_minute_card_type_counts(spark, sf0001)
    assert got.count() > 0
    cmp = got.alias("g").join(batch.alias("b"), ["card_type", "window_start"], "left")
    assert cmp.where(F.col("b.payment_count").isNull()
                     | (F.col("g.payment_count") > F.col("b.payment_count"))).count() == 0


def test_payments_behind_the_watermark_are_reported(spark, sf0001, scratch):
    """Made-up arrivals: the third file holds one payment three hours older than all others."""
    log = read_table(spark, sf0001, "card_payments").where("not deleted and card_type = 'Debit'").limit(1).drop("log_offset", "event_ts")
    for minutes in ([600, 601], [602], [420], [700], [701]):
        times = spark.createDataFrame([(m, 1_000_000_000 + 60 * m) for m in minutes], "log_offset bigint, s bigint")
        rows = log.crossJoin(times).withColumn("event_ts", F.timestamp_seconds("s"))
        rows.select(*read_table(spark, sf0001, "card_payments").columns).coalesce(1).write.mode("append").parquet(
            os.path.join(scratch, "card_payments.parquet"))
    query = jobs.watermark_minute_stream_job(spark, scratch, f"{scratch}/out", max_files_per_trigger=1)
    assert late_rows(query) == 1
    counted = read_changelog(spark, f"{scratch}/out").agg(F.sum("payment_count")).first()[0]
    assert counted == 4  # the newest window stays open


def test_sql_over_streams(spark, replay, sf0001):
    got = replays.sql_over_payment_stream(spark, replay)
    views = {}
    for t in ("card_payments", "account_updates"):
        views[t] = f"batch_{t}"
        read_table(spark, sf0001, t).distinct().createOrReplaceTempView(views[t])
    want = spark.sql(replays.HIGH_VALUE_WITH_NAMES_SQL.format(**views))
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect()) and want.count()


def test_interval_sums_in_two_stages(spark, replay, sf0001):
    out = job_dir(spark, "interval_sums", fresh=True)
    jobs.interval_sum_stream_job(spark, replay, out, delay="3650 days", max_files_per_trigger=1)
    folded = fold_changelog(read_changelog(spark, f"{out}/sums"), ["account_id"])
    assert_same(folded, sf0001, joins.ACCOUNT_INTERVAL_PAYMENT_SUMS_SQL)


def test_no_grace_stream_equals_batch(spark, replay, sf0001):
    got = replays.per_minute_counts_no_grace_stream(spark, replay, max_files_per_trigger=1)
    assert_same(got, sf0001, aggregates.PER_MINUTE_COUNTS_NO_GRACE_SQL)


def test_table_join_on_odd_tables(spark, odd, scratch):
    """Copies, nulls and repeated keys replayed in five batches fold to the batch join."""
    for t in ["card_payments", "account_updates"]:
        split_table(odd, t, scratch, 5)
    out = job_dir(spark, "table_join_odd", fresh=True)
    run_table_join(spark, scratch, out, "Fischer", max_files_per_trigger=1)
    assert_same(folded_result(spark, out), odd, joins.FISCHER_PAYMENTS_SQL)


def _two_halves(folder, scratch, tables=("card_payments",)):
    """A source holding the first half of each table's files, and a function adding the rest."""
    full, src = os.path.join(scratch, "full"), os.path.join(scratch, "src")
    for t in tables:
        split_table(folder, t, full, 4)
        os.makedirs(os.path.join(src, f"{t}.parquet"))

    def add(parts):
        for t in tables:
            for k in parts:
                name = f"part-{k:03d}.parquet"
                os.link(os.path.join(full, f"{t}.parquet", name), os.path.join(src, f"{t}.parquet", name))
    add(range(2))
    return src, lambda: add(range(2, 4))


def test_append_job_resumes_without_loss_or_doubles(spark, sf0001, scratch):
    src, add_rest = _two_halves(sf0001, scratch)
    out = os.path.join(scratch, "out")
    jobs.high_value_stream_job(spark, src, out, max_files_per_trigger=1)
    add_rest()
    jobs.high_value_stream_job(spark, src, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/data")
    want = payments.high_value_payments(spark, sf0001)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_changelog_job_resumes_with_counts_intact(spark, sf0001, scratch):
    src, add_rest = _two_halves(sf0001, scratch)
    out = os.path.join(scratch, "counts")
    jobs.card_type_count_stream_job(spark, src, out, max_files_per_trigger=1)
    add_rest()
    jobs.card_type_count_stream_job(spark, src, out, max_files_per_trigger=1)
    folded = fold_changelog(read_changelog(spark, out), ["card_type"])
    assert_same(folded, sf0001, aggregates.PAYMENT_COUNT_BY_CARD_TYPE_SQL)


def test_rerun_batch_gives_same_output(spark, sf0001, scratch):
    """Running a micro-batch again (after a failure) replaces its own output."""
    from paystream.sources.sinks import write_batch
    df = payments.high_value_payments(spark, sf0001)
    write_batch(df, f"{scratch}/log", 0)
    write_batch(df, f"{scratch}/log", 0)
    assert read_changelog(spark, f"{scratch}/log").count() == df.count()


def test_producer_stream(spark, replay, sf0001):
    out = job_dir(spark, "producer", fresh=True)
    jobs.message_producer_stream_job(spark, replay, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/messages").drop("batch_id")
    want = formats.protobuf_message_producer(spark, sf0001)
    assert sorted(got.collect()) == sorted(want.collect())
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() + got.count() == read_table(spark, sf0001, "message_drafts").count()


def test_text_lines(spark, scratch):
    # Made-up text for the test: CRLF, a lone CR, empty lines, spaces, non-ASCII.
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write("one\r\n\n  two \nth\rree\n{\"content\": \"Zürich\"}\n".encode("utf-8"))
    out = os.path.join(scratch, "lines")
    jobs.text_ingest_stream_job(spark, folder, out)
    got = sorted(r.value for r in spark.read.parquet(f"{out}/data").collect())
    assert got == sorted(["one", "", "  two ", "th\rree", "{\"content\": \"Zürich\"}"])
    with open(os.path.join(folder, "b.txt"), "wb") as f:
        f.write(b"four\n")
    jobs.text_ingest_stream_job(spark, folder, out)
    assert spark.read.parquet(f"{out}/data").count() == 6
    with open(os.path.join(folder, "c.txt"), "wb") as f:
        f.write("a\r\r\nb\r\u2028\n".encode())
    jobs.text_ingest_stream_job(spark, folder, out)
    assert {"a\r", "b\r\u2028"} <= {r.value for r in spark.read.parquet(f"{out}/data").collect()}


def test_counts_and_payments_share_one_output(spark, replay, sf0001):
    out = job_dir(spark, "mixed", fresh=True)
    jobs.counts_with_payments_stream_job(spark, replay, out, max_files_per_trigger=1)
    both = spark.read.parquet(f"{out}/data")
    pays = both.where("kind = 'payment'")
    counts = fold_changelog(both.where("kind = 'count'").select(F.col("key").alias("card_type"), "payment_count", "batch_id"),
                            ["card_type"])
    assert pays.count() == payments.payment_records(
        read_table(spark, sf0001, "card_payments")).count()
    assert_same(counts, sf0001, aggregates.PAYMENT_COUNT_BY_CARD_TYPE_SQL)


def test_stored_table_survives_stops_and_reruns(spark, sf0001, scratch):
    """An empty first batch, a batch run twice, and a stop between writing and naming a snapshot."""
    from paystream.sources.schemas import ACCOUNT_COLUMNS, ACCOUNT_UPDATES
    from paystream.sources.sinks import StoredTable
    log = read_table(spark, sf0001, "account_updates")
    half = log.approxQuantile("log_offset", [0.5], 0.0)[0]
    table = StoredTable(spark, f"{scratch}/accounts", "account_id", ACCOUNT_UPDATES)
    assert table.read().count() == 0 and table.compact() == -1
    table.append(log.limit(0), 0)
    table.append(log.where(F.col("log_offset") > half), 1)
    table.append(log.where(F.col("log_offset") > half), 1)
    assert table.compact() == 1
    table.append(log.where(F.col("log_offset") <= half), 2)
    log.limit(5).write.parquet(table._snapshot(2))  # as left by a job that stopped before naming it
    for _ in range(2):
        table.publish("stored_accounts_test", ACCOUNT_COLUMNS)
        assert_same(spark.read.table("stored_accounts_test"), sf0001, tables.CURRENT_ACCOUNTS_SQL)
        assert_same(table.read().where("not deleted").select(*ACCOUNT_COLUMNS), sf0001, tables.CURRENT_ACCOUNTS_SQL)
        assert table.compact() == 2


def test_stream_dedup_setting(spark, replay, sf0001):
    from paystream.operators.records import DEDUP_SETTING
    exact = payments.high_value_payments(spark, sf0001).count()
    counts = {}
    for mode in ("state", "none"):
        spark.conf.set(DEDUP_SETTING, mode)
        try:
            out = job_dir(spark, "dedup", fresh=True)
            jobs.high_value_stream_job(spark, replay, out, max_files_per_trigger=1)
            counts[mode] = spark.read.parquet(f"{out}/data").count()
        finally:
            spark.conf.unset(DEDUP_SETTING)
    assert counts["state"] == exact
    assert counts["none"] >= exact


def test_command_line(spark, sf0001, scratch):
    from paystream.__main__ import main
    main(["--source", sf0001, "--out", scratch, "--jobs", "high_value,card_type_counts"])
    got = spark.read.parquet(f"{scratch}/high_value/data")
    assert got.count() == payments.high_value_payments(spark, sf0001).count()
    counts = fold_changelog(read_changelog(spark, f"{scratch}/card_type_counts"), ["card_type"])
    assert_same(counts, sf0001, aggregates.PAYMENT_COUNT_BY_CARD_TYPE_SQL)


def test_stateful_streams_on_odd_tables(spark, odd, scratch):
    """Odd rows replayed in five batches: no-grace counts and the account table equal batch."""
    for t in ["card_payments", "account_updates"]:
        split_table(odd, t, scratch, 5)
    got = replays.per_minute_counts_no_grace_stream(spark, scratch, max_files_per_trigger=1)
    assert_same(got, odd, aggregates.PER_MINUTE_COUNTS_NO_GRACE_SQL)
    table = replays.account_table_upsert(spark, scratch, max_files_per_trigger=1)
    assert_same(table, odd, tables.CURRENT_ACCOUNTS_SQL)


def test_no_grace_stream_with_small_ranges(spark, replay, sf0001):
    from paystream.streaming.no_grace import no_grace_counts, no_grace_stream_job
    out = job_dir(spark, "no_grace_small", fresh=True)
    no_grace_stream_job(spark, replay, out, max_files_per_trigger=1, offsets_per_range=13)
    assert_same(no_grace_counts(spark, out), sf0001, aggregates.PER_MINUTE_COUNTS_NO_GRACE_SQL)


def test_consumer_drops_copies_that_come_later(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "proto_records").distinct().coalesce(1)
    log.write.parquet(f"{scratch}/proto_records.parquet")
    jobs.message_consumer_stream_job(spark, scratch, f"{scratch}/out")
    log.limit(50).write.mode("append").parquet(f"{scratch}/proto_records.parquet")
    jobs.message_consumer_stream_job(spark, scratch, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/json").count() == formats.protobuf_message_consumer(spark, sf0001).count()


def test_framed_messages_are_appended_and_rejected_drafts_quarantined(spark, sf0001, scratch):
    jobs.framed_message_stream_job(spark, sf0001, scratch)
    sent, bad = (spark.read.parquet(f"{scratch}/{name}") for name in ("messages", "quarantine"))
    assert sent.count() == formats.protobuf_framed_export(spark, sf0001).count() and bad.count()
    assert sent.where("record_key is null").count() == 0


def test_recent_counts_on_fresh_payments(spark, sf0001, scratch):
    """Payments stamped a second ago count; those stamped an hour ago do not."""
    log = read_table(spark, sf0001, "card_payments").where("not deleted and card_type = 'Debit'").distinct()
    fresh = log.withColumn("event_ts", F.when(F.col("log_offset") % 2 == 0, F.current_timestamp() - F.expr("INTERVAL 1 SECOND"))
                           .otherwise(F.current_timestamp() - F.expr("INTERVAL 1 HOUR")))
    fresh.write.parquet(f"{scratch}/card_payments.parquet")
    got = replays.last_minute_counts_stream(spark, scratch).collect()
    assert [(r.card_type, r.payment_count) for r in got] == [("Debit", log.where("log_offset % 2 = 0").count())]


def test_joins_with_a_table_that_is_not_there_yet_cost_nothing(spark, tmp_path):
    missing = read_if_present(spark, f"{tmp_path}/none", "id bigint, v string")
    joined = spark.range(3).withColumnRenamed("id", "k").join(missing, F.col("k") == F.col("id"), "left")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert [r.v for r in joined.collect()] == [None] * 3
