"""Column helpers on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt
import math
import struct

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paystream.functions import avro
from paystream.functions.binary import (add_frame, bits_le, frame_body, frame_schema_id,
                                        int32_be, is_framed, varint, with_double_bits, zigzag)
from paystream.functions.numeric import ceil_whole, round_half_up_cents
from paystream.functions.protobuf import encode_message, message_json, parse_draft
from paystream.functions.time import epoch_millis, iso_local_text, second_text
from paystream.operators.records import is_number_above
from paystream.operators.routing import card_branches, first_match


def test_filter_round_split_edge_cases(spark):
    rows = [(12.20, "Debit"), (500.00, "Credit"), (500.01, "debit"), (-1.50, "Prepaid"),
            (1e300, ""), (float("nan"), "Credit"), (None, None), (-0.5, " Credit")]
    df = spark.createDataFrame(rows, "amount double, card_type string")
    out = df.select(is_number_above(F.col("amount"), 500).alias("keep"),
                    ceil_whole(F.col("amount")).alias("up"),
                    first_match(card_branches(F.col("card_type"))).alias("branch")).collect()
    assert [r.keep for r in out] == [False, False, True, False, True, False, False, False]
    ups = [r.up for r in out]
    assert ups[:5] == [13.0, 500.0, 501.0, -1.0, 1e300]
    assert math.isnan(ups[5]) and ups[6] is None and ups[7] == 0.0
    assert [r.branch for r in out] == ["debit", "credit", "undefined", "undefined",
                                       "undefined", "credit", "undefined", "undefined"]


def test_round_half_up_cents(spark):
    xs = [1.005, -0.125, 0.125, 2.675, 12.3449, float("nan"), 1e300, -1e14, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_up_cents(F.col("x"))).collect()]

    def want(x):
        if x is None:
            return None
        if math.isnan(x) or abs(x * 100) >= 2 ** 52:
            return x
        return math.floor(x * 100 + 0.5) / 100

    for g, x in zip(got, xs):
        w = want(x)
        assert (g is None and w is None) or (math.isnan(g) and math.isnan(w)) or g == w
    assert got[0] == 1.0 and got[1] == -0.12


def test_time_texts(spark):
    base = dt.datetime(2026, 3, 4, 12, 0, 0)
    stamps = [base, base.replace(second=1), base.replace(second=1, microsecond=120000),
              base.replace(second=1, microsecond=123456), base.replace(microsecond=1000)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    got = df.select(iso_local_text(F.col("ts")).alias("iso"), second_text(F.col("ts")).alias("sec"),
                    epoch_millis(F.col("ts")).alias("ms")).collect()
    assert [r.iso for r in got] == ["2026-03-04T12:00", "2026-03-04T12:00:01",
                                    "2026-03-04T12:00:01.120", "2026-03-04T12:00:01.123456",
                                    "2026-03-04T12:00:00.001"]
    assert got[3].sec == "2026-03-04 12:00:01"
    assert got[3].ms == 1772625601123


@pytest.mark.parametrize("n", [0, 1, -1, 63, -64, 64, 300, 2 ** 31, -(2 ** 53) - 1,
                               9100002000001973, 2 ** 63 - 1, -(2 ** 63)])
def test_zigzag_varint_matches_reference_encoding(spark, n):
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    want = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            want.append(b | 0x80)
        else:
            want.append(b)
            break
    got = spark.range(1).select(varint(zigzag(F.lit(n).cast("bigint")))).first()[0]
    assert bytes(got) == bytes(want)


@pytest.mark.parametrize("x", [0.0, -0.0, 1.5, 286.1, -3.25, 1e300, float("inf"), float("nan")])
def test_double_little_endian(spark, x):
    df = with_double_bits(spark.createDataFrame([(x,)], "x double"), "x", "b")
    assert bytes(df.select(bits_le(F.col("b"))).first()[0]) == struct.pack("<d", x)


def test_frame_fixed_bytes(spark):
    df = spark.createDataFrame([(bytes.fromhex("000000002A0A01"),), (bytes.fromhex("0A01"),),
                                (bytes.fromhex("0000000001"),)], "p binary")
    got = df.select(is_framed(F.col("p")).alias("f"), frame_schema_id(F.col("p")).alias("id"),
                    frame_body(F.col("p")).alias("b")).collect()
    assert (got[0].f, got[0].id, bytes(got[0].b)) == (True, 42, bytes.fromhex("0A01"))
    assert got[1].f is False
    assert (got[2].f, got[2].id, bytes(got[2].b)) == (True, 1, b"")
    again = spark.range(1).select(add_frame(F.unhex(F.lit("0A01")), 42)).first()[0]
    assert bytes(again) == bytes.fromhex("000000002A0A01")
    assert bytes(spark.range(1).select(int32_be(F.lit(4))).first()[0]) == b"\x00\x00\x00\x04"


def test_message_bytes_and_json(spark):
    df = spark.createDataFrame([("hi", "x"), ("", ""), (None, "2026-03-04 12:00:00")],
                               "content string, date_time string")
    got = df.select(encode_message(F.col("content"), F.col("date_time")).alias("b"),
                    message_json(F.col("content"), F.col("date_time")).alias("j")).collect()
    assert bytes(got[0].b).hex().upper() == "0A026869120178"
    assert bytes(got[1].b) == b"" and got[1].j == "{}"
    assert got[0].j == '{"content":"hi","dateTime":"x"}'


# Made-up JSON drafts for the tests below.
@pytest.mark.parametrize("body,content", [
    ('{"content": "test", "date_time": ""}', "test"),
    ('  \n{"date_time": "2026"}\t', ""),
    ('{"content": null}', ""),
    ('{"content": "a", "content": "b"}', "b"),
    ('{"content": "caf\\u00e9"}', "café"),
    ('{"content": "a", "n": ' + "9" * 5000 + "}", "a"),
])
def test_draft_accepted(body, content):
    assert parse_draft(body) == content


@pytest.mark.parametrize("body", [None, "", "   ", '{"content": 5}', '{"content": {"a": 1}}',
                                  '{"content": ["a"]}', '{"content": true}', '{"content": "x"',
                                  '["content"]', '{"content": "x"} trailing',
                                  '{"content": "x", "n": NaN}', '{"content": "x", "n": ' + "[" * 200_000])
def test_draft_rejected(body):
    with pytest.raises(ValueError):
        parse_draft(body)


def test_avro_record_round_trip(spark):
    text = ('{"type": "record", "name": "Payment", "fields": [{"name": "id", "type": "string"},'
            '{"name": "accountId", "type": "string"}, {"name": "cardNumber", "type": "long"},'
            '{"name": "cardType", "type": "string"}, {"name": "amount", "type": "double"}]}')
    fields = avro.record_fields(text)
    rows = [("p-1", "1000000001", 9100002000001973, "", float("nan")),
            ("p-2", " 42", -5, "Débit", 1e300),
            ("p-3", "7", 0, "Credit", -0.0)]
    df = spark.createDataFrame(rows, "id string, a string, c bigint, t string, x double")
    enc = avro.encode_columns(df, df.columns, fields, "b").select("b").collect()
    for row, e in zip(rows, enc):
        got = avro.decode_body(bytes(e.b), fields)
        assert got[:4] == list(row[:4])
        assert struct.pack("<d", got[4]) == struct.pack("<d", row[4])
    with pytest.raises(ValueError):
        avro.decode_body(bytes(enc[0].b)[:-1], fields)
    with pytest.raises(ValueError):
        avro.decode_body(bytes(enc[0].b) + b"\x00", fields)


@pytest.mark.parametrize("n", [0, 127, 128, 16383, 16384, 2 ** 21, 2 ** 28 - 1, 2 ** 31 - 1])
def test_short_varint_for_lengths(spark, n):
    full = spark.range(1).select(varint(F.lit(n).cast("bigint"))).first()[0]
    short = spark.range(1).select(varint(F.lit(n).cast("bigint"), 5)).first()[0]
    assert bytes(full) == bytes(short)


def test_stable_key_and_remap(spark):
    from paystream.functions.keys import stable_key
    from paystream.functions.protobuf import remap_json
    df = spark.createDataFrame([("a", 1, '{"content": "hi", "x": 1}'), ("a", None, '{"x": 2}')],
                               "s string, n int, doc string")
    rows = df.select(stable_key(F.col("s"), F.col("n")).alias("k"),
                     remap_json(F.col("doc"), "content string",
                                {"date_time": F.lit("2026-03-04 12:00:00")}).alias("j")).collect()
    assert rows[0].k != rows[1].k and len(rows[0].k) == 32
    assert rows[0].k == df.select(stable_key(F.col("s"), F.col("n"))).first()[0]
    assert rows[0].j == '{"content":"hi","date_time":"2026-03-04 12:00:00"}'
    assert rows[1].j == '{"date_time":"2026-03-04 12:00:00"}'


def test_batch_views_for_sql(spark, sf0001):
    from paystream.sources.logs import register_views
    register_views(spark, sf0001, {"card_payments": "payments_view"})
    n = spark.sql("SELECT count(*) FROM payments_view WHERE NOT deleted").first()[0]
    assert n > 0


def test_time_texts_ignore_session_zone(spark):
    ts = dt.datetime(2026, 3, 29, 0, 30, 5, 120000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        row = df.select(iso_local_text(F.col("ts")).alias("iso"),
                        second_text(F.col("ts")).alias("sec")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.iso, row.sec) == ("2026-03-29T00:30:05.120", "2026-03-29 00:30:05")


@settings(max_examples=40, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.floats(allow_nan=False, allow_infinity=True, allow_subnormal=True),
                   min_size=1, max_size=60))
def test_double_bytes_match_ieee(spark, xs):
    xs = xs + [0.0, -0.0, 5e-324, -5e-324, 2.2250738585072014e-308, 2.225073858507201e-308,
               1.7976931348623157e308, 1.0, 2.0, 0.5, 3.0, 1e300, float("nan")]
    df = with_double_bits(spark.createDataFrame([(x,) for x in xs], "x double"), "x", "b")
    got = [bytes(r[0]) for r in df.select(bits_le(F.col("b"))).collect()]
    assert got == [struct.pack("<d", x) for x in xs]
