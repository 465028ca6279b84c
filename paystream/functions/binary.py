"""Byte-level building blocks as Spark expressions.

Variable-length integers (base-128 varints, as used by Avro and Protobuf),
zig-zag signed encoding and the schema-registry frame are built with built-in
functions only, so encoding runs inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wire framing of a schema registry: a zero "magic" byte, then the schema id
# as a 4-byte big-endian integer.
MAGIC_BYTE = "00"
FRAME_LENGTH = 5


def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def varint(z: Column, max_bytes: int = 10) -> Column:
    """Base-128 varint of a 64-bit value read as unsigned, least significant group first.

    ``max_bytes`` bounds the encoded size (10 for any 64-bit value, 5 for
    values below 2^35 such as lengths), keeping the generated code small.
    """
    z = z.cast("bigint")
    parts = []
    for i in range(max_bytes):
        chunk = F.shiftrightunsigned(z, 7 * i)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0 if i < max_bytes - 1 else F.lit(False)
        byte = F.when(more, (chunk.bitwiseAND(0x7F)).bitwiseOR(0x80)).otherwise(chunk.bitwiseAND(0x7F))
        present = F.lit(True) if i == 0 else (chunk != 0)
        parts.append(F.when(present, _hex_byte(byte)).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def zigzag(n: Column) -> Column:
    """Zig-zag map of a signed 64-bit value: 0, -1, 1, -2 ... to 0, 1, 2, 3 ..."""
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def int32_be(n: Column) -> Column:
    """Four big-endian bytes of an integer."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0"))


MIN_NORMAL = 2.2250738585072014e-308


def with_double_bits(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the IEEE-754 bit pattern of double column ``col`` as a bigint.

    Computed by arithmetic in three projections (magnitude, binary exponent,
    bits), so every intermediate is evaluated once per row inside generated
    code.  ``log2`` is corrected against exact powers of two; NaN gives the
    canonical quiet NaN and the sign of zero is kept.
    """
    x = F.col(col).cast("double")
    a = F.abs(x)
    staged = df.withColumn(f"{out}_a", F.when((a >= F.lit(MIN_NORMAL)) & (a < F.lit(float("inf"))), a)
                           .otherwise(F.lit(1.0)))
    fn = F.col(f"{out}_a")
    e0 = F.floor(F.log2(fn))
    staged = staged.withColumn(f"{out}_e0", e0)
    e0 = F.col(f"{out}_e0")
    p0 = F.pow(F.lit(2.0), e0)
    staged = staged.withColumn(
        f"{out}_e", F.when(p0 > fn, e0 - 1).when(p0 * F.lit(2.0) <= fn, e0 + 1).otherwise(e0))
    e = F.col(f"{out}_e")
    mant = ((fn / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(float(2 ** 52))).cast("bigint")
    normal = F.shiftleft((e + 1023).cast("bigint"), 52).bitwiseOR(mant)
    # 2^1074 is beyond the double range: scale subnormals in two exact steps.
    tiny = F.when(a < F.lit(MIN_NORMAL), a).otherwise(F.lit(0.0))
    subnormal = (tiny * F.lit(2.0 ** 537) * F.lit(2.0 ** 537)).cast("bigint")
    magnitude = (F.when(a < F.lit(MIN_NORMAL), subnormal)
                 .when(a == F.lit(float("inf")), F.lit(0x7FF0000000000000))
                 .otherwise(normal))
    # The sign of zero shows only in its text form (-0.0 compares equal to 0.0).
    negative = (x < 0) | ((x == 0) & (x.cast("string") == F.lit("-0.0")))
    signed = F.when(negative, magnitude.bitwiseOR(F.lit(-(2 ** 63)).cast("bigint"))).otherwise(magnitude)
    bits = F.when(F.isnan(x), F.lit(0x7FF8000000000000)).otherwise(signed)
    return staged.withColumn(out, bits).drop(f"{out}_a", f"{out}_e0", f"{out}_e")


def bits_le(bits: Column) -> Column:
    """The 8 little-endian bytes of a 64-bit value."""
    h = F.lpad(F.hex(bits), 16, "0")
    return F.unhex(F.concat(*[F.substring(h, 15 - 2 * i, 2) for i in range(8)]))


def add_frame(body: Column, schema_id: Column | int, message_index: bool = False) -> Column:
    """Prefix a body with the registry frame for ``schema_id``.

    ``message_index`` adds the single 0x00 message-index byte that framed
    Protobuf records carry (first message of the schema).
    """
    sid = schema_id if isinstance(schema_id, Column) else F.lit(int(schema_id))
    parts = [F.unhex(F.lit(MAGIC_BYTE)), int32_be(sid)]
    if message_index:
        parts.append(F.unhex(F.lit("00")))
    return F.concat(*parts, body)


def is_framed(payload: Column) -> Column:
    """At least 5 bytes and a leading zero byte."""
    return ((F.octet_length(payload) >= FRAME_LENGTH)
            & (F.hex(F.substring(payload, 1, 1)) == MAGIC_BYTE))


def frame_schema_id(payload: Column) -> Column:
    """Bytes 2 to 5 as a big-endian unsigned integer (bigint)."""
    return F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("bigint")


def frame_body(payload: Column) -> Column:
    """The payload after the 5-byte frame (possibly empty)."""
    return F.substring(payload, FRAME_LENGTH + 1, 2_147_483_647)
