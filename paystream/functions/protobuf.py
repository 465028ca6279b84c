"""Test messages: JSON drafts in, Protobuf bytes out, and back to JSON.

The message has two string fields, ``content`` (1) and ``date_time`` (2).
Encoding is a Spark expression (tag byte, varint length, UTF-8 bytes; proto3
omits empty strings).  Decoding uses the ``protobuf`` runtime inside an Arrow
UDF, with the message descriptor built in code; unknown fields are skipped
and anything the runtime rejects is quarantined with its reason.
"""

from __future__ import annotations

import sys

import json

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paystream.functions.binary import varint

# The Arrow UDFs below travel to Python workers by value, so executors need
# no copy of this package to decode.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# proto3 tags of the two string fields: (field number << 3) | wire type 2.
CONTENT_TAG = "0A"
DATE_TIME_TAG = "12"


def _string_field(tag_hex: str, value: Column) -> Column:
    data = value.cast("binary")
    enc = F.concat(F.unhex(F.lit(tag_hex)), varint(F.octet_length(data), 5), data)
    return F.when(F.coalesce(F.octet_length(data), F.lit(0)) > 0, enc).otherwise(F.unhex(F.lit("")))


def encode_message(content: Column, date_time: Column) -> Column:
    """Protobuf bytes of a test message; empty or null strings are omitted."""
    return F.concat(_string_field(CONTENT_TAG, content), _string_field(DATE_TIME_TAG, date_time))


# ---------------------------------------------------------------- decoding

def _message_class():
    """The test message's class, built from a descriptor made in code.

    Built once per Arrow batch (descriptors cannot travel to workers).
    """
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    fdp = descriptor_pb2.FileDescriptorProto(
        name="paystream_test_message.proto", package="paystream", syntax="proto3")
    msg = fdp.message_type.add(name="TestMessage")
    for name, number, json_name in (("content", 1, "content"), ("date_time", 2, "dateTime")):
        msg.field.add(name=name, number=number, json_name=json_name,
                      type=descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
                      label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("paystream.TestMessage"))


MESSAGE_STRUCT = StructType([StructField("status", StringType()),
                             StructField("reason", StringType()),
                             StructField("content", StringType()),
                             StructField("date_time", StringType())])
_MESSAGE_ARROW = pa.struct([("status", pa.string()), ("reason", pa.string()),
                            ("content", pa.string()), ("date_time", pa.string())])


def parse_message(data: bytes, cls=None) -> tuple[str, str]:
    """(content, date_time) of one message; raises ``ValueError`` if it does not parse."""
    m = (cls or _message_class())()
    try:
        m.ParseFromString(data)
    except Exception as e:
        raise ValueError(f"not a test message: {e}") from None
    return m.content, m.date_time


def _decode_messages(bodies: pa.Array) -> pa.Array:
    cls = _message_class()
    status, reason, content, dt = [], [], [], []
    for b in bodies.to_pylist():
        st, why, c, d = "ok", None, None, None
        if b is None:
            st = "tombstone"
        else:
            try:
                c, d = parse_message(b, cls)
            except ValueError as e:
                st, why = "rejected", str(e)
        status.append(st)
        reason.append(why)
        content.append(c)
        dt.append(d)
    return pa.StructArray.from_arrays(
        [pa.array(status, pa.string()), pa.array(reason, pa.string()),
         pa.array(content, pa.string()), pa.array(dt, pa.string())],
        fields=list(_MESSAGE_ARROW))


decode_message = F.arrow_udf(_decode_messages, MESSAGE_STRUCT)
"""Arrow UDF: message bytes -> struct(status, reason, content, date_time)."""


# ---------------------------------------------------------------- JSON drafts

DRAFT_STRUCT = StructType([StructField("status", StringType()),
                           StructField("reason", StringType()),
                           StructField("content", StringType())])
_DRAFT_ARROW = pa.struct([("status", pa.string()), ("reason", pa.string()),
                          ("content", pa.string())])


def _not_json(name: str):
    raise ValueError(f"invalid JSON: {name} is no value")


def parse_draft(body: str | None) -> str:
    """The message content of one JSON draft; raises ``ValueError`` if rejected.

    Accepted: after surrounding white space, exactly one JSON object whose
    ``content`` is a string, null or missing (null and missing give "").  A
    repeated key counts with its last value.  Other fields are ignored.
    """
    if body is None:
        raise ValueError("null body")
    text = body.strip()
    if not text:
        raise ValueError("empty body")
    try:
        doc = json.loads(text, parse_int=float, parse_constant=_not_json)
    except json.JSONDecodeError as e:
        raise ValueError(f"invalid JSON: {e.msg}") from None
    except RecursionError:
        raise ValueError("nested too deeply") from None
    if not isinstance(doc, dict):
        raise ValueError("not a JSON object")
    content = doc.get("content")
    if content is None:
        return ""
    if not isinstance(content, str):
        raise ValueError(f"content is a {type(content).__name__}, not a string")
    try:
        content.encode("utf-8")
    except UnicodeEncodeError:
        raise ValueError("content is not valid Unicode") from None
    return content


def _parse_drafts(bodies: pa.Array) -> pa.Array:
    status, reason, content = [], [], []
    for b in bodies.to_pylist():
        try:
            c, st, why = parse_draft(b), "ok", None
        except ValueError as e:
            c, st, why = None, "rejected", str(e)
        status.append(st)
        reason.append(why)
        content.append(c)
    return pa.StructArray.from_arrays(
        [pa.array(status, pa.string()), pa.array(reason, pa.string()),
         pa.array(content, pa.string())], fields=list(_DRAFT_ARROW))


parse_drafts = F.arrow_udf(_parse_drafts, DRAFT_STRUCT)
"""Arrow UDF: JSON draft text -> struct(status, reason, content)."""


def _draft_contents(bodies: pa.Array) -> pa.Array:
    contents = []
    for body in bodies.to_pylist():
        try:
            doc = json.loads(body or "", parse_constant=_not_json)
            contents.append(json.dumps(doc.get("content"), ensure_ascii=True, allow_nan=False) if isinstance(doc, dict) else None)
        except (ValueError, RecursionError):
            contents.append(None)
    return pa.array(contents, pa.string())


draft_content = F.arrow_udf(_draft_contents, StringType())
"""Arrow UDF: JSON draft text -> its ``content`` as JSON, in its own type; null if the draft is not one JSON object."""


def message_json(content: Column, date_time: Column) -> Column:
    """Protobuf's JSON form: camel-case names, empty strings omitted (``{}`` if both are)."""
    return F.to_json(F.struct(F.nullif(content, F.lit("")).alias("content"),
                              F.nullif(date_time, F.lit("")).alias("dateTime")))


def remap_json(doc: Column, schema: str, fields: dict[str, Column]) -> Column:
    """Build a JSON document from a parsed one: copy its fields, then set ``fields``.

    ``schema`` (DDL) names the fields copied from ``doc``; each entry of
    ``fields`` adds or replaces one field with a computed value (for example
    a time stamp).  Fields that end up null are left out of the document.
    """
    parsed = F.from_json(doc, schema)
    names = StructType.fromDDL(schema).names
    copied = [parsed.getField(n).alias(n) for n in names if n not in fields]
    return F.to_json(F.struct(*copied, *[c.alias(n) for n, c in fields.items()]))
