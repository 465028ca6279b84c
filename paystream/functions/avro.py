"""Avro binary records: encoding as Spark expressions, decoding in Arrow batches.

Only flat records of primitive fields occur in the registry (strings, longs,
doubles), so the codec covers the primitive types.  Encoding is built from
built-in functions; decoding runs as an Arrow UDF over whole batches, one
short loop per record, because variable-length fields cannot be located
without reading the bytes before them.
"""

from __future__ import annotations

import sys

import json
import struct

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType,
                               FloatType, IntegerType, LongType, StringType,
                               StructField, StructType)

from paystream.functions.binary import bits_le, varint, with_double_bits, zigzag

# The Arrow UDFs below travel to Python workers by value, so executors need
# no copy of this package to decode.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPARK_TYPES = {
    "string": StringType(), "long": LongType(), "int": IntegerType(),
    "double": DoubleType(), "float": FloatType(), "boolean": BooleanType(),
    "bytes": BinaryType(),
}


def record_fields(schema_text: str) -> list[tuple[str, str]]:
    """(name, primitive type) of each field of a flat Avro record schema."""
    schema = json.loads(schema_text)
    if schema.get("type") != "record":
        raise ValueError("expected an Avro record schema")
    fields = []
    for f in schema["fields"]:
        t = f["type"]
        if not isinstance(t, str) or t not in SPARK_TYPES:
            raise ValueError(f"unsupported Avro field type for {f['name']}: {t!r}")
        fields.append((f["name"], t))
    return fields


def spark_schema(fields: list[tuple[str, str]]) -> StructType:
    """Spark struct type of a flat Avro record."""
    return StructType([StructField(n, SPARK_TYPES[t], True) for n, t in fields])


# ---------------------------------------------------------------- encoding

def encode_field(col: Column, avro_type: str) -> Column:
    """Avro binary form of one value as a Spark expression."""
    if avro_type == "string":
        data = col.cast("binary")
        return F.concat(varint(zigzag(F.octet_length(data)), 5), data)
    if avro_type == "bytes":
        return F.concat(varint(zigzag(F.octet_length(col)), 5), col)
    if avro_type in ("long", "int"):
        return varint(zigzag(col))
    if avro_type == "double":
        raise ValueError("doubles are encoded from their bit pattern: use encode_columns")
    if avro_type == "boolean":
        return F.unhex(F.when(col, F.lit("01")).otherwise(F.lit("00")))
    raise ValueError(f"cannot encode Avro type {avro_type}")


def encode_columns(df: DataFrame, columns: list[str], fields: list[tuple[str, str]],
                   out: str = "avro") -> DataFrame:
    """Add ``out``: the Avro binary record of ``columns`` in schema field order.

    Double fields are first turned into their bit patterns (see
    :func:`paystream.functions.binary.with_double_bits`), then every field is
    encoded and concatenated, all with built-in expressions.
    """
    if len(columns) != len(fields):
        raise ValueError("one column per schema field is needed")
    parts = []
    for i, (c, (_, t)) in enumerate(zip(columns, fields)):
        if t == "double":
            bits = f"_{out}_bits{i}"
            df = with_double_bits(df, c, bits)
            parts.append(bits_le(F.col(bits)))
        else:
            parts.append(encode_field(F.col(c), t))
    bit_cols = [c for c in df.columns if c.startswith(f"_{out}_bits")]
    return df.withColumn(out, F.concat(*parts)).drop(*bit_cols)


# ---------------------------------------------------------------- decoding

class _Reject(Exception):
    pass


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        if pos >= len(buf):
            raise _Reject("truncated")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift >= 70:
            raise _Reject("malformed varint")
    if result >= 1 << 64:
        raise _Reject("malformed varint")
    return (result >> 1) ^ -(result & 1), pos


def _read_value(buf: bytes, pos: int, t: str):
    if t in ("long", "int"):
        v, pos = _read_varint(buf, pos)
        if t == "int" and not -(1 << 31) <= v < (1 << 31):
            raise _Reject("int out of range")
        return v, pos
    if t in ("string", "bytes"):
        n, pos = _read_varint(buf, pos)
        if n < 0:
            raise _Reject("negative length")
        if pos + n > len(buf):
            raise _Reject("truncated")
        raw = buf[pos:pos + n]
        if t == "bytes":
            return raw, pos + n
        try:
            return raw.decode("utf-8"), pos + n
        except UnicodeDecodeError:
            raise _Reject("invalid utf-8") from None
    if t == "double":
        if pos + 8 > len(buf):
            raise _Reject("truncated")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if t == "float":
        if pos + 4 > len(buf):
            raise _Reject("truncated")
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if t == "boolean":
        if pos >= len(buf):
            raise _Reject("truncated")
        if buf[pos] > 1:
            raise _Reject("invalid boolean")
        return buf[pos] == 1, pos + 1
    raise _Reject(f"unsupported type {t}")


def decode_body(body: bytes, fields: list[tuple[str, str]]) -> list:
    """Decode exactly one record; raise ``ValueError`` with a reason otherwise."""
    pos, values = 0, []
    try:
        for _, t in fields:
            v, pos = _read_value(body, pos, t)
            values.append(v)
    except _Reject as e:
        raise ValueError(str(e)) from None
    if pos != len(body):
        raise ValueError("trailing bytes")
    return values


_ARROW = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(),
          "double": pa.float64(), "float": pa.float32(), "boolean": pa.bool_(),
          "bytes": pa.binary()}


def framed_decoder(fields: list[tuple[str, str]], schema_id: int):
    """An Arrow UDF: framed payload -> struct(status, reason, <fields>).

    ``status`` is ``ok``, ``tombstone`` (null payload) or ``rejected`` with a
    ``reason``: too short, not framed, unknown schema id, truncated, invalid
    UTF-8 or trailing bytes.
    """
    out_type = StructType([StructField("status", StringType()),
                           StructField("reason", StringType())]
                          + list(spark_schema(fields).fields))
    arrow_type = pa.struct([("status", pa.string()), ("reason", pa.string())]
                           + [(n, _ARROW[t]) for n, t in fields])
    expected = int(schema_id)

    def decode(payloads: pa.Array) -> pa.Array:
        status, reason = [], []
        cols = [[] for _ in fields]
        for p in payloads.to_pylist():
            vals, st, why = None, "ok", None
            if p is None:
                st = "tombstone"
            elif len(p) < 5:
                st, why = "rejected", "shorter than the frame"
            elif p[0] != 0:
                st, why = "rejected", "no registry frame"
            elif int.from_bytes(p[1:5], "big") != expected:
                st, why = "rejected", f"unknown schema id {int.from_bytes(p[1:5], 'big')}"
            else:
                try:
                    vals = decode_body(p[5:], fields)
                except ValueError as e:
                    st, why = "rejected", str(e)
            status.append(st)
            reason.append(why)
            for i in range(len(fields)):
                cols[i].append(vals[i] if vals is not None else None)
        arrays = [pa.array(status, pa.string()), pa.array(reason, pa.string())]
        arrays += [pa.array(c, _ARROW[t]) for c, (_, t) in zip(cols, fields)]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    return F.arrow_udf(decode, out_type)


def registry_schema(registry: DataFrame, subject: str) -> tuple[int, str]:
    """(schema id, schema text) of the latest version of ``subject``.

    The registry table is small and fixed in size (one row per schema
    version), so its one matching row is read on the driver.
    """
    row = (registry.where(F.col("subject") == subject)
           .orderBy(F.desc("version")).select("schema_id", "schema_text").first())
    if row is None:
        raise KeyError(f"subject {subject!r} is not in the registry")
    return int(row["schema_id"]), row["schema_text"]
