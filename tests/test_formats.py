"""Format jobs: exact round trips and brute-force decoding of the raw records."""

from __future__ import annotations

import json
import re
import struct

import pytest
from google.protobuf import json_format
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paystream.functions import avro
from paystream.functions.protobuf import _message_class, parse_draft
from paystream.plans import formats, joins, tables
from paystream.sources.logs import read_table

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def _registry(spark, folder, subject):
    return avro.registry_schema(read_table(spark, folder, "schema_registry"), subject)


def _same_double(a, b):
    return struct.pack("<d", a) == struct.pack("<d", b)


def _decode_all(rows, schema_id, fields):
    out = {}
    for r in rows:
        value = bytes(r["value"])
        assert value[0] == 0 and int.from_bytes(value[1:5], "big") == schema_id
        out[r["key"]] = avro.decode_body(value[5:], fields)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_payment_export_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    sid, text = _registry(spark, folder, formats.PAYMENT_SUBJECT)
    fields = avro.record_fields(text)
    decoded = _decode_all(formats.avro_payment_export(spark, folder).collect(), sid, fields)
    current = tables.current_payments(spark, folder).collect()
    complete = [r for r in current if None not in (r.account_id, r.card_number, r.card_type, r.amount)]
    assert len(decoded) == len(complete)
    for r in complete:
        d = decoded[r.payment_id]
        assert d[:4] == [r.payment_id, r.account_id, r.card_number, r.card_type]
        assert _same_double(d[4], r.amount)
    skipped = formats.payment_export(read_table(spark, folder, "card_payments"),
                                     read_table(spark, folder, "schema_registry"))[1]
    assert skipped.count() == len(current) - len(complete)


def test_account_publish_round_trip(spark, odd):
    sid, text = _registry(spark, odd, formats.ACCOUNT_SUBJECT)
    decoded = _decode_all(formats.account_bulk_publish(spark, odd).collect(), sid,
                          avro.record_fields(text))
    current = [r for r in tables.current_accounts(spark, odd).collect()
               if None not in (r.surname, r.lastname, r.street, r.city)]
    assert decoded == {r.account_id: [r.account_id, r.surname, r.lastname, r.street, r.city]
                       for r in current}


def test_joined_export_round_trip(spark, sf001):
    sid, text = _registry(spark, sf001, formats.JOINED_SUBJECT)
    assert sid == 3
    decoded = _decode_all(formats.fischer_join_avro_encode(spark, sf001).collect(), sid,
                          avro.record_fields(text))
    rows = [r for r in joins.fischer_payments(spark, sf001).collect() if None not in tuple(r)]
    assert len(decoded) == len(rows)
    for r in rows:
        d = decoded[r.transactionId]
        assert d[:8] == list(r)[:8] and _same_double(d[8], r.amount)


@pytest.mark.parametrize("topic,subject", [("payments", formats.PAYMENT_SUBJECT),
                                           ("accounts", formats.ACCOUNT_SUBJECT)])
def test_avro_decode_brute_force(spark, odd, topic, subject):
    sid, text = _registry(spark, odd, subject)
    fields = avro.record_fields(text)
    raw = (read_table(spark, odd, "avro_records").where(F.col("topic") == topic)
           .dropDuplicates(["topic", "log_partition", "log_offset"]).collect())
    want = {}
    for r in raw:
        p = r.payload
        if p is None or len(p) < 5 or p[0] != 0 or int.from_bytes(p[1:5], "big") != sid:
            continue
        try:
            want[(r.log_partition, r.log_offset)] = avro.decode_body(bytes(p[5:]), fields)
        except ValueError:
            continue
    dec = formats.decode_topic(read_table(spark, odd, "avro_records"),
                               read_table(spark, odd, "schema_registry"), topic, subject)
    got = {(r.log_partition, r.log_offset): [r[n] for n, _ in fields]
           for r in formats.decoded_rows(dec).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert [x if not isinstance(x, float) else struct.pack("<d", x) for x in got[k]] == \
               [x if not isinstance(x, float) else struct.pack("<d", x) for x in v]
    counts = {r.status: r["count"] for r in dec.groupBy("status").count().collect()}
    assert sum(counts.values()) == len(raw)
    assert counts.get("tombstone", 0) == sum(1 for r in raw if r.payload is None)


def test_producer_payload_equals_protobuf_runtime(spark, odd):
    cls = _message_class()
    drafts = {r.draft_id: r for r in read_table(spark, odd, "message_drafts").collect()}
    got = {r.draft_id: bytes(r.payload) for r in formats.protobuf_message_producer(spark, odd).collect()}
    accepted = 0
    for did, d in drafts.items():
        try:
            content = parse_draft(d.body)
        except ValueError:
            assert did not in got
            continue
        accepted += 1
        m = cls(content=content, date_time=d.received_ts.strftime("%Y-%m-%d %H:%M:%S"))
        assert got[did] == m.SerializeToString()
    assert accepted == len(got)


def test_framed_export_parses_back(spark, odd):
    cls = _message_class()
    rows = formats.protobuf_framed_export(spark, odd).collect()
    assert len({r.record_key for r in rows}) == len(rows)
    for r in rows:
        assert UUID4.match(r.record_key)
        p = bytes(r.payload)
        assert p[:6] == b"\x00\x00\x00\x00\x04\x00"
        m = cls()
        m.ParseFromString(p[6:])
        assert re.match(r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{3}|\.\d{6})?)?$", m.date_time)


def test_consumer_brute_force(spark, odd):
    cls = _message_class()
    raw = read_table(spark, odd, "proto_records").dropDuplicates(["log_partition", "log_offset"]).collect()
    want = {}
    for r in raw:
        p = r.payload
        if p is None:
            continue
        p = bytes(p)
        if p[:1] == b"\x00":
            if len(p) < 6 or int.from_bytes(p[1:5], "big") != 4 or p[5] != 0:
                continue
            p = p[6:]
        m = cls()
        try:
            m.ParseFromString(p)
        except Exception:
            continue
        want[(r.log_partition, r.log_offset)] = json_format.MessageToDict(m)
    got = {(r.log_partition, r.log_offset): json.loads(r.json)
           for r in formats.protobuf_message_consumer(spark, odd).collect()}
    assert got == want


def test_missing_keys_filled(spark, odd):
    raw = read_table(spark, odd, "proto_records").dropDuplicates(["log_partition", "log_offset"])
    before = {(r.log_partition, r.log_offset): r.record_key for r in raw.collect()}
    after = {(r.log_partition, r.log_offset): r.record_key
             for r in formats.assign_missing_message_keys(spark, odd).collect()}
    assert after.keys() == before.keys()
    new = [after[k] for k, v in before.items() if v is None]
    assert all(after[k] == v for k, v in before.items() if v is not None)
    assert all(UUID4.match(k) for k in new)
    assert len(set(new)) == len(new) and not set(new) & {v for v in before.values() if v}


def _zigzag_varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        b, z = z & 0x7F, z >> 7
        out.append(b | (0x80 if z else 0))
        if not z:
            return bytes(out)


def _encode_payment(pid, acct, card, ctype, amount) -> bytes:
    """Avro binary Payment record, written independently of the library (made-up rows)."""
    def s(v):
        raw = v.encode("utf-8")
        return _zigzag_varint(len(raw)) + raw
    return s(pid) + s(acct) + _zigzag_varint(card) + s(ctype) + struct.pack("<d", amount)





payment = st.tuples(st.text(max_size=40), st.text(max_size=12),
                    st.integers(-(2 ** 63), 2 ** 63 - 1), st.sampled_from(["Debit", "", "ü", "x" * 70]),
                    st.floats(allow_nan=True, allow_infinity=True))
mutation = st.one_of(st.just(("none", 0)), st.tuples(st.just("cut"), st.integers(0, 60)),
                     st.tuples(st.just("add"), st.integers(0, 255)),
                     st.tuples(st.just("flip"), st.integers(0, 60)))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(payment, mutation), min_size=1, max_size=40))
def test_avro_decoder_on_independent_encodings(spark, rows):
    """Records encoded by the test decode back exactly; cut or extended ones are rejected."""
    fields = [("id", "string"), ("accountId", "string"), ("cardNumber", "long"),
              ("cardType", "string"), ("amount", "double")]
    payloads, kinds = [], []
    for rec, (kind, arg) in rows:
        body = bytearray(_encode_payment(*rec))
        if kind == "cut":
            arg = min(arg, len(body) - 1)
            body = body[:arg]
        elif kind == "add":
            body.append(arg)
        elif kind == "flip":
            body[arg % len(body)] ^= 0xFF
        payloads.append(b"\x00\x00\x00\x00\x01" + bytes(body))
        kinds.append(kind)
    df = spark.createDataFrame(list(enumerate(payloads)), "i int, payload binary")
    dec = df.withColumn("d", avro.framed_decoder(fields, 1)(F.col("payload"))).select("i", "d.*")
    got = {r.i: r for r in dec.collect()}
    for i, ((rec, _), kind) in enumerate(zip(rows, kinds)):
        if kind == "none":
            assert got[i].status == "ok"
            assert [got[i][n] for n, _ in fields[:4]] == list(rec[:4])
            assert struct.pack("<d", got[i].amount) == struct.pack("<d", rec[4]) or (
                rec[4] != rec[4] and got[i].amount != got[i].amount)
        elif kind in ("cut", "add"):
            assert got[i].status == "rejected"
        else:
            assert got[i].status in ("ok", "rejected")


def test_logs_from_topic_records(spark, odd):
    from paystream.plans.tables import current_accounts_of, current_payments_of
    from paystream.sources.schemas import ACCOUNT_UPDATES, CARD_PAYMENTS
    raw = read_table(spark, odd, "avro_records")
    reg = read_table(spark, odd, "schema_registry")
    pays = formats.payment_log_from_records(raw, reg)
    accts = formats.account_log_from_records(raw, reg)
    assert pays.schema.names == CARD_PAYMENTS.names and accts.schema.names == ACCOUNT_UPDATES.names
    dec = formats.decode_topic(raw, reg, "payments", formats.PAYMENT_SUBJECT)
    assert pays.count() == dec.where("status != 'rejected'").count()
    assert pays.where("deleted").where("account_id IS NOT NULL").count() == 0
    assert current_payments_of(pays).count() > 0 and current_accounts_of(accts).count() > 0


def test_join_from_topics_brute_force(spark, odd):
    """Decode every record in Python, keep the last version per key, join: same rows."""
    reg = read_table(spark, odd, "schema_registry")
    pay_id, pay_text = avro.registry_schema(reg, formats.PAYMENT_SUBJECT)
    acc_id, acc_text = avro.registry_schema(reg, formats.ACCOUNT_SUBJECT)
    latest = {"payments": {}, "accounts": {}}
    for r in read_table(spark, odd, "avro_records").collect():
        sid, fields = (pay_id, avro.record_fields(pay_text)) if r.topic == "payments" else (
            acc_id, avro.record_fields(acc_text))
        p = None if r.payload is None else bytes(r.payload)
        if p is None:
            value = None
        elif len(p) < 5 or p[0] != 0 or int.from_bytes(p[1:5], "big") != sid:
            continue
        else:
            try:
                value = avro.decode_body(p[5:], fields)
            except ValueError:
                continue
        key = r.record_key if value is None else value[0]
        cur = latest[r.topic].get(key)
        if cur is None or r.log_offset > cur[0]:
            latest[r.topic][key] = (r.log_offset, value)
    accounts = {k: v for k, (_, v) in latest["accounts"].items() if v is not None}
    want = set()
    for pid, (_, v) in latest["payments"].items():
        if v is None or v[1] not in accounts or accounts[v[1]][2] != "Fischer":
            continue
        a = accounts[v[1]]
        want.add((a[0], a[1], a[2], a[3], a[4], v[0], v[2], v[3],
                  struct.pack("<d", v[4])))
    got = {tuple(r)[:8] + (struct.pack("<d", r.amount),)
           for r in formats.fischer_payments_from_topics(spark, odd).collect()}
    assert got == want and len(got) > 0
