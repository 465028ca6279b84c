"""Dead letters, drafts built anew, and streams that start from encoded topics."""

from __future__ import annotations

import json
import os

import pytest

from paystream.plans import formats
from paystream.sources.logs import read_table
from paystream.streaming import jobs
from paystream.streaming.table_join import folded_result
from tests.helpers import split_table


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_every_record_is_decoded_a_tombstone_or_a_dead_letter(spark, request, which):
    folder = request.getfixturevalue(which)
    place = ["topic", "log_partition", "log_offset"]
    records = read_table(spark, folder, "avro_records").dropDuplicates(place)
    dead = formats.topic_dead_letters(spark, folder)
    rows = {tuple(r[c] for c in place): r for r in dead.collect()}
    decoded = formats.avro_payments_decode(spark, folder).count() + formats.avro_accounts_decode(spark, folder).count()
    assert len(rows) == dead.count() and rows
    assert decoded + len(rows) + records.where("payload is null").count() == records.count()
    ids = {r.subject: r.schema_id for r in read_table(spark, folder, "schema_registry").collect()}
    for r in records.where("payload is not null").collect():
        framed = len(r.payload) >= 5 and r.payload[0] == 0
        named = int.from_bytes(r.payload[1:5]) if framed else None
        expected = ("unframed" if not framed else "unknown_schema" if named not in ids.values()
                    else "wrong_schema" if named != ids[f"{r.topic}-value"] else None)
        found = rows.get(tuple(r[c] for c in place))
        assert (found and found.reason) == expected or (expected is None and found.reason == "malformed")
        assert found is None or (found.payload, found.record_key, found.event_ts) == (r.payload, r.record_key, r.event_ts)


def test_drafts_are_built_anew(spark, odd):
    """The first drafts are made up: repeated names, own types, and bodies that are no object."""
    bodies = {-1: '{"content": "a", "content": [1, {"b": null}], "x": 2}', -2: ' {"Content": 1} \n', -3: "[1]", -4: '{"content": NaN}',
              -5: '{"content": 12345678901234567890}', -6: '{"content": 1} 2', -7: '{"content": "\\u00e9\\ud83d\\ude00"}', -8: ""}
    drafts = read_table(spark, odd, "message_drafts")
    clock = drafts.first().received_ts
    added = spark.createDataFrame([(k, v, clock) for k, v in bodies.items()], drafts.schema)
    wanted = {}
    for r in drafts.union(added).collect():
        try:
            doc = json.loads(r.body or "", parse_constant=lambda name: json.loads(""))
        except ValueError:
            continue
        if isinstance(doc, dict):
            wanted[r.draft_id] = {"content": doc.get("content"), "date_time": r.received_ts.strftime("%Y-%m-%d %H:%M:%S")}
    got = {r.draft_id: json.loads(r.json) for r in formats.stamped_drafts(drafts.union(added)).collect()}
    assert got == wanted and got[-1]["content"] == [1, {"b": None}] and got[-2]["content"] is None


def test_topics_stream_into_logs_and_join(spark, sf0001, scratch):
    """Both jobs stop halfway and go on; nothing is lost or doubled."""
    src, full = f"{scratch}/src", f"{scratch}/full"
    split_table(sf0001, "avro_records", full, 4)
    os.makedirs(f"{src}/avro_records.parquet")
    read_table(spark, sf0001, "schema_registry").write.parquet(f"{src}/schema_registry.parquet")
    for parts in (range(2), range(2, 4)):
        for k in parts:
            os.link(f"{full}/avro_records.parquet/part-{k:03d}.parquet", f"{src}/avro_records.parquet/part-{k:03d}.parquet")
        jobs.topic_logs_stream_job(spark, src, f"{scratch}/logs", max_files_per_trigger=1)
        jobs.topic_join_stream_job(spark, src, f"{scratch}/join", "Fischer", max_files_per_trigger=1)
    dead = spark.read.parquet(f"{scratch}/logs/dead_letters").drop("batch_id")
    assert sorted(map(str, dead.collect())) == sorted(map(str, formats.topic_dead_letters(spark, sf0001).collect()))
    raw, registry = read_table(spark, sf0001, "avro_records"), read_table(spark, sf0001, "schema_registry")
    for name, decode in (("card_payments", formats.payment_log_from_records), ("account_updates", formats.account_log_from_records)):
        assert spark.read.parquet(f"{scratch}/logs/{name}").count() == decode(raw, registry).count()
    wanted = formats.fischer_payments_from_topics(spark, sf0001).collect()
    assert sorted(map(str, folded_result(spark, f"{scratch}/join").collect())) == sorted(map(str, wanted))
