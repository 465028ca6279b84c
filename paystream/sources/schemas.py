"""Declared schemas of the message-log tables.

Readers always pass these schemas, so no job depends on inference and a
schema change in the files fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CARD_PAYMENTS = _schema(
    ("payment_id", StringType()), ("account_id", StringType()),
    ("card_number", LongType()), ("card_type", StringType()),
    ("amount", DoubleType()), ("event_ts", TimestampType()),
    ("log_partition", IntegerType()), ("log_offset", LongType()),
    ("deleted", BooleanType()))

ACCOUNT_UPDATES = _schema(
    ("account_id", StringType()), ("surname", StringType()),
    ("lastname", StringType()), ("street", StringType()),
    ("city", StringType()), ("event_ts", TimestampType()),
    ("log_partition", IntegerType()), ("log_offset", LongType()),
    ("deleted", BooleanType()))

LOG_ARRIVALS = _schema(
    ("log_name", StringType()), ("log_partition", IntegerType()),
    ("log_offset", LongType()), ("arrived_ts", TimestampType()))

AVRO_RECORDS = _schema(
    ("record_key", StringType()), ("topic", StringType()),
    ("payload", BinaryType()), ("log_partition", IntegerType()),
    ("log_offset", LongType()), ("event_ts", TimestampType()))

PROTO_RECORDS = _schema(
    ("record_key", StringType()), ("payload", BinaryType()),
    ("log_partition", IntegerType()), ("log_offset", LongType()),
    ("event_ts", TimestampType()))

MESSAGE_DRAFTS = _schema(
    ("draft_id", LongType()), ("body", StringType()),
    ("received_ts", TimestampType()))

SCHEMA_REGISTRY = _schema(
    ("schema_id", IntegerType()), ("subject", StringType()),
    ("version", IntegerType()), ("schema_type", StringType()),
    ("schema_text", StringType()))

TABLES = {
    "card_payments": CARD_PAYMENTS,
    "account_updates": ACCOUNT_UPDATES,
    "log_arrivals": LOG_ARRIVALS,
    "avro_records": AVRO_RECORDS,
    "proto_records": PROTO_RECORDS,
    "message_drafts": MESSAGE_DRAFTS,
    "schema_registry": SCHEMA_REGISTRY,
}

# Column lists used by several jobs.
PAYMENT_COLUMNS = [f.name for f in CARD_PAYMENTS.fields if f.name != "deleted"]
ACCOUNT_COLUMNS = [f.name for f in ACCOUNT_UPDATES.fields if f.name != "deleted"]
RECORD_ID = ["log_partition", "log_offset"]
