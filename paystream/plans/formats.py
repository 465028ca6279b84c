"""Format jobs: registry framing, Avro records and Protobuf test messages.

Decoding yields three outputs from one pass: decoded rows, tombstones (a
null payload, passed on as a delete of its key) and a quarantine of rejected
records with the reason.  Encoding jobs report the rows they could not
encode (a null in a field the schema requires) instead of dropping them
silently.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paystream.functions import avro
from paystream.functions.binary import add_frame, frame_body, frame_schema_id, is_framed
from paystream.functions.keys import fill_missing_key
from paystream.functions.protobuf import (decode_message, draft_content, encode_message, message_json,
                                          parse_drafts)
from paystream.functions.time import iso_local_text, second_text
from paystream.operators.records import unique_records
from paystream.plans.history import ACCOUNT_VALUES, arrived
from paystream.plans.joins import JOINED_COLUMNS, join_current_tables
from paystream.plans.tables import current_accounts_of, current_payments_of
from paystream.sources.logs import read_table

AVRO_ID = ["topic", "log_partition", "log_offset"]

# Registry subjects of the record types.
PAYMENT_SUBJECT = "payments-value"
ACCOUNT_SUBJECT = "accounts-value"
JOINED_SUBJECT = "payments-by-lastname-value"
MESSAGE_SUBJECT = "proto-messages-value"
MESSAGE_SCHEMA_ID = 4


# ---------------------------------------------------------------- framing

def split_frame(records: DataFrame) -> DataFrame:
    """Separate the registry prefix so records can be routed by schema id.

    Framed: at least 5 bytes and a leading zero byte; then ``schema_id`` is
    bytes 2-5 (big-endian, unsigned) and ``body`` the rest.  Otherwise
    ``schema_id`` is null and ``body`` is the whole payload.
    """
    recs = unique_records(records.where(F.col("payload").isNotNull()), AVRO_ID)
    framed = is_framed(F.col("payload"))
    return recs.select(
        "topic", "log_partition", "log_offset", framed.alias("framed"),
        F.when(framed, frame_schema_id(F.col("payload"))).alias("schema_id"),
        F.when(framed, frame_body(F.col("payload"))).otherwise(F.col("payload")).alias("body"))


def join_frame(body: Column, schema_id: Column | int) -> Column:
    """The inverse: prefix a body with the frame of ``schema_id``."""
    return add_frame(body, schema_id)


def schema_id_split(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Avro records split into registry schema id and body, for routing by schema."""
    return split_frame(read_table(spark, folder, "avro_records"))


# ---------------------------------------------------------------- Avro decoding

def decode_topic(records: DataFrame, registry: DataFrame, topic: str, subject: str) -> DataFrame:
    """Decode one topic's framed Avro records under the registry's reader schema.

    Returns every record with ``status`` (ok, tombstone, rejected), ``reason``
    and the schema's fields (null unless ok).  The schema is taken from the
    registry table, never inferred.
    """
    schema_id, text = avro.registry_schema(registry, subject)
    fields = avro.record_fields(text)
    decoder = avro.framed_decoder(fields, schema_id)
    recs = unique_records(records.where(F.col("topic") == F.lit(topic)), AVRO_ID)
    decoded = recs.withColumn("_d", decoder(F.col("payload")))
    return decoded.select(
        "log_partition", "log_offset", "record_key",
        F.col("_d.status").alias("status"), F.col("_d.reason").alias("reason"),
        *[F.col(f"_d.{name}").alias(name) for name, _ in fields], "event_ts")


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """The records that decoded, without status columns."""
    return decoded.where(F.col("status") == "ok").drop("status", "reason")


def tombstone_deletes(decoded: DataFrame) -> DataFrame:
    """Null payloads as deletes of their key."""
    return decoded.where(F.col("status") == "tombstone").select(
        "log_partition", "log_offset", "record_key", F.lit(True).alias("deleted"), "event_ts")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected records with the reason they were rejected."""
    return decoded.where(F.col("status") == "rejected").select(
        "log_partition", "log_offset", "record_key", "reason", "event_ts")


TOPICS = {"payments": PAYMENT_SUBJECT, "accounts": ACCOUNT_SUBJECT}


def dead_letters(records: DataFrame, registry: DataFrame) -> DataFrame:
    """All records of the encoded topics that can't be decoded, unchanged, each with the reason.

    ``unframed``: no registry frame; ``unknown_schema``: the registry doesn't
    have its schema; ``wrong_schema``: it is that of another topic;
    ``malformed``: the rest is not exactly one record of the schema.
    """
    known = [r.schema_id for r in registry.select("schema_id").distinct().collect()]
    found = []
    for topic, subject in TOPICS.items():
        schema_id, text = avro.registry_schema(registry, subject)
        named = frame_schema_id(F.col("payload"))
        reason = (F.when(~is_framed(F.col("payload")), "unframed").when(~named.isin(known), "unknown_schema")
                  .when(named != schema_id, "wrong_schema").otherwise("malformed"))
        decoder = avro.framed_decoder(avro.record_fields(text), schema_id)
        rows = records.where((F.col("topic") == topic) & F.col("payload").isNotNull())
        found.append(unique_records(rows, AVRO_ID).withColumn("_d", decoder(F.col("payload"))).where("_d.status = 'rejected'")
                     .select("topic", "log_partition", "log_offset", "record_key", "event_ts", "payload", reason.alias("reason")))
    return found[0].unionByName(found[1])


def topic_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the payment and account topics to repair and replay."""
    return dead_letters(read_table(spark, folder, "avro_records"), read_table(spark, folder, "schema_registry"))


def payment_log_from_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw payment-topic records as a payment log (the ``card_payments`` shape).

    Decoded records become live rows; null payloads become tombstones of
    their key; rejected records are left out (see :func:`quarantine`).  With
    :func:`paystream.sources.logs.stream_topic` this runs every payment job
    on a topic.
    """
    dec = decode_topic(records, registry, "payments", PAYMENT_SUBJECT)
    return dec.where(F.col("status") != "rejected").select(
        F.coalesce(F.col("id"), F.col("record_key")).alias("payment_id"),
        F.col("accountId").alias("account_id"), F.col("cardNumber").alias("card_number"),
        F.col("cardType").alias("card_type"), "amount", "event_ts", "log_partition",
        "log_offset", (F.col("status") == "tombstone").alias("deleted"))


def account_log_from_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw account-topic records as an account changelog (the ``account_updates`` shape)."""
    dec = decode_topic(records, registry, "accounts", ACCOUNT_SUBJECT)
    return dec.where(F.col("status") != "rejected").select(
        F.coalesce(F.col("accountId"), F.col("record_key")).alias("account_id"),
        "surname", "lastname", "street", "city", "event_ts", "log_partition", "log_offset",
        (F.col("status") == "tombstone").alias("deleted"))


def fischer_payments_from_topics(spark: SparkSession, folder: str,
                                 lastname: str = "Fischer") -> DataFrame:
    """The flagship join computed from the encoded topics instead of the decoded logs.

    Both topics of ``avro_records`` are decoded under the registry schemas,
    reduced to their current tables (tombstones applied, rejected records
    left out) and joined for one last name.
    """
    raw = read_table(spark, folder, "avro_records")
    reg = read_table(spark, folder, "schema_registry")
    return join_current_tables(payment_log_from_records(raw, reg),
                               account_log_from_records(raw, reg), lastname)


def stamped_drafts(drafts: DataFrame, clock: Column | None = None) -> DataFrame:
    """A new JSON document from each draft: its content as it is, and the time of ``clock`` (by default, of its receipt).

    Drafts that are not exactly one JSON object give no row.
    """
    time = second_text(F.col("received_ts") if clock is None else clock)
    rows = drafts.select("draft_id", draft_content("body").alias("content"), time.alias("date_time")).where("content is not null")
    return rows.select("draft_id", F.concat(F.lit('{"content":'), "content", F.lit(',"date_time":"'), "date_time", F.lit('"}'))
                       .alias("json"))


def message_drafts_stamped(spark: SparkSession, folder: str) -> DataFrame:
    """The message drafts, rebuilt with the time at which each was received."""
    return stamped_drafts(read_table(spark, folder, "message_drafts"))


def avro_payments_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Payment records of the payments topic decoded under the registry's Payment schema."""
    return decoded_rows(decode_topic(read_table(spark, folder, "avro_records"),
                                     read_table(spark, folder, "schema_registry"),
                                     "payments", PAYMENT_SUBJECT))


def avro_accounts_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Account records of the accounts topic decoded under the registry's Account schema."""
    return decoded_rows(decode_topic(read_table(spark, folder, "avro_records"),
                                     read_table(spark, folder, "schema_registry"),
                                     "accounts", ACCOUNT_SUBJECT))


# ---------------------------------------------------------------- Avro encoding

def encode_framed(df: DataFrame, registry: DataFrame, subject: str, key: str,
                  columns: dict[str, str], seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """(key, value) records of ``df`` under the registry schema of ``subject``.

    ``columns`` maps each schema field to a column of ``df``.  Rows with a
    null in any mapped column cannot be encoded (the schema has no nullable
    field); they are returned as the second DataFrame, with the null fields
    named, for reporting.  With ``seen``, their number is also observed as
    ``held_back`` while the records are written.
    """
    schema_id, text = avro.registry_schema(registry, subject)
    fields = avro.record_fields(text)
    cols = [F.col(columns[name]) for name, _ in fields]
    nulls = F.concat_ws(", ", *[F.when(F.col(columns[n]).isNull(), F.lit(n)) for n, _ in fields])
    complete = F.coalesce(*[F.when(c.isNull(), F.lit(False)) for c in cols], F.lit(True))
    watched = df if seen is None else df.observe(seen, F.count_if(~complete).alias("held_back"))
    body = avro.encode_columns(watched.where(complete), [columns[n] for n, _ in fields], fields, "_body")
    encoded = body.select(F.col(key).cast("string").alias("key"),
                          add_frame(F.col("_body"), schema_id).alias("value"))
    rejected = df.where(~complete).withColumn("null_fields", nulls)
    return encoded, rejected


PAYMENT_FIELDS = {"id": "payment_id", "accountId": "account_id", "cardNumber": "card_number",
                  "cardType": "card_type", "amount": "amount"}
ACCOUNT_FIELDS = {"accountId": "account_id", "surname": "surname", "lastname": "lastname",
                  "street": "street", "city": "city"}
JOINED_FIELDS = {c: c for c in JOINED_COLUMNS}


def payment_export(payments: DataFrame, registry: DataFrame, seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Current payments as framed Avro ``Payment`` records keyed by payment id."""
    return encode_framed(current_payments_of(payments), registry, PAYMENT_SUBJECT,
                         "payment_id", PAYMENT_FIELDS, seen)


def account_export(accounts: DataFrame, registry: DataFrame, seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Current accounts as framed Avro ``Account`` records keyed by account id."""
    return encode_framed(current_accounts_of(accounts), registry, ACCOUNT_SUBJECT,
                         "account_id", ACCOUNT_FIELDS, seen)


def joined_export(payments: DataFrame, accounts: DataFrame, registry: DataFrame,
                  lastname: str = "Fischer", seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """The last-name join as framed Avro ``AccountPayment`` records keyed by transaction id."""
    joined = join_current_tables(payments, accounts, lastname)
    return encode_framed(joined, registry, JOINED_SUBJECT, "transactionId", JOINED_FIELDS, seen)


def avro_payment_export(spark: SparkSession, folder: str) -> DataFrame:
    """Current payments as registry-framed Avro records keyed by payment id."""
    return payment_export(read_table(spark, folder, "card_payments"),
                          read_table(spark, folder, "schema_registry"))[0]


def account_bulk_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Current accounts as registry-framed Avro records keyed by account id, ready to publish."""
    return account_export(read_table(spark, folder, "account_updates"),
                          read_table(spark, folder, "schema_registry"))[0]


def changed_account_export(accounts: DataFrame, arrivals: DataFrame, registry: DataFrame,
                           since: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Accounts that changed since the last publication, as framed Avro records with a null value for deleted ones.

    Both tables come from one grouped pass: the newest record of an account, and the newest that had arrived by
    ``since`` (by default 7 days before the last arrival).  Re-sent values are no change.  Changed accounts with a null
    field are returned as the second DataFrame, as in :func:`encode_framed`.
    """
    log = arrived(accounts.select("account_id", *ACCOUNT_VALUES, "deleted", "log_partition", "log_offset"), arrivals, "account_updates")
    if since is None:
        since = log.agg(F.max("arrived_ts") - F.expr("INTERVAL 7 DAYS")).first()[0]
    version = F.struct("deleted", F.struct(*ACCOUNT_VALUES).alias("values"))
    published = F.when(F.col("arrived_ts") <= F.lit(since).cast("timestamp"), F.col("log_offset"))
    both = log.where("account_id is not null").groupBy("account_id").agg(
        F.max_by(version, "log_offset").alias("new"), F.max_by(version, published).alias("old"))
    now, before = (F.when(~F.col(f"{side}.deleted"), F.col(f"{side}.values")) for side in ("new", "old"))
    changed = both.select("account_id", now.alias("now"), before.alias("before")).where(~F.col("now").eqNullSafe(F.col("before")))
    encoded, rejected = encode_framed(changed.where("now is not null").select("account_id", "now.*"), registry,
                                      ACCOUNT_SUBJECT, "account_id", ACCOUNT_FIELDS)
    gone = changed.where("now is null").select(F.col("account_id").alias("key"), F.lit(None).cast("binary").alias("value"))
    return encoded.unionByName(gone), rejected


def account_changes_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Records for the accounts that changed in the last 7 days of arrivals, ready to publish."""
    return changed_account_export(*(read_table(spark, folder, t) for t in ("account_updates", "log_arrivals", "schema_registry")))[0]


def fischer_join_avro_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The Fischer join as registry-framed Avro AccountPayment records keyed by transaction id."""
    return joined_export(read_table(spark, folder, "card_payments"),
                         read_table(spark, folder, "account_updates"),
                         read_table(spark, folder, "schema_registry"))[0]


# ---------------------------------------------------------------- Protobuf messages

def checked_drafts(drafts: DataFrame, *more: str) -> DataFrame:
    """Drafts with ``status`` (ok or rejected), ``reason``, the message ``content`` and the columns ``more``."""
    parsed = drafts.withColumn("_p", parse_drafts(F.col("body")))
    return parsed.select("draft_id", "body", "received_ts",
                         F.col("_p.status").alias("status"), F.col("_p.reason").alias("reason"),
                         F.col("_p.content").alias("content"), *more)


def produced_messages(drafts: DataFrame, clock: Column | None = None) -> DataFrame:
    """Accepted drafts as unkeyed Protobuf messages stamped ``yyyy-MM-dd HH:mm:ss``.

    ``clock`` defaults to each draft's received time.
    """
    ok = checked_drafts(drafts).where(F.col("status") == "ok")
    stamp = second_text(clock if clock is not None else F.col("received_ts"))
    return ok.select("draft_id", encode_message(F.col("content"), stamp).alias("payload"))


def message_schema_id(registry: DataFrame) -> int:
    """The registry's schema id of the test messages."""
    return avro.registry_schema(registry, MESSAGE_SUBJECT)[0]


def framed_messages(drafts: DataFrame, schema_id: int = MESSAGE_SCHEMA_ID, clock: Column | None = None) -> DataFrame:
    """Accepted drafts as registry-framed messages stamped in ISO local time,
    each keyed by a fresh random UUID."""
    # The time text has a column of its own: the length bytes refer to it again and again.
    ok = checked_drafts(drafts.withColumn("_stamp", iso_local_text(clock if clock is not None else F.col("received_ts"))),
                        "_stamp").where(F.col("status") == "ok")
    body = encode_message(F.col("content"), F.col("_stamp"))
    return ok.select("draft_id", F.expr("uuid()").alias("record_key"),
                     add_frame(body, schema_id, message_index=True).alias("payload"))


def rejected_drafts(drafts: DataFrame) -> DataFrame:
    """Drafts that cannot become messages, with the reason."""
    return checked_drafts(drafts).where(F.col("status") == "rejected").select(
        "draft_id", "body", "reason", "received_ts")


def consumed_messages(records: DataFrame, schema_id: int = MESSAGE_SCHEMA_ID) -> DataFrame:
    """Decode test-message records, framed or bare, into ``status``/``reason``/``json``.

    A payload starting with 0x00 is framed: 0x00, the 4-byte schema id (must
    be ``schema_id``) and the 0x00 message index precede the message.  Other
    payloads are bare messages; zero bytes are an empty message.
    """
    recs = unique_records(records)
    p = F.col("payload")
    first = F.hex(F.substring(p, 1, 1))
    framed = first == F.lit("00")
    frame_ok = ((F.octet_length(p) >= 6) & (frame_schema_id(p) == F.lit(schema_id))
                & (F.hex(F.substring(p, 6, 1)) == F.lit("00")))
    frame_error = (F.when(F.octet_length(p) < 6, F.lit("shorter than the frame"))
                   .when(frame_schema_id(p) != F.lit(schema_id),
                         F.concat(F.lit("unknown schema id "), frame_schema_id(p).cast("string")))
                   .otherwise(F.lit("message index is not 0")))
    body = F.when(framed, F.substring(p, 7, 2_147_483_647)).otherwise(p)
    staged = recs.select("log_partition", "log_offset", "record_key", "event_ts", "payload",
                         F.when(p.isNull(), F.lit("tombstone"))
                         .when(framed & ~frame_ok, F.lit("rejected")).alias("_pre"),
                         F.when(framed & ~frame_ok, frame_error).alias("_pre_reason"),
                         body.alias("_body"))
    dec = staged.withColumn(
        "_m", F.when(F.col("_pre").isNull(), decode_message(F.col("_body"))))
    status = F.coalesce(F.col("_pre"), F.col("_m.status"))
    return dec.select(
        "log_partition", "log_offset", "record_key", "event_ts",
        status.alias("status"),
        F.coalesce(F.col("_pre_reason"), F.col("_m.reason")).alias("reason"),
        F.when(status == "ok", message_json(F.col("_m.content"), F.col("_m.date_time")))
        .alias("json"))


def protobuf_message_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted JSON drafts as unkeyed Protobuf test messages stamped with their received time."""
    return produced_messages(read_table(spark, folder, "message_drafts"))


def protobuf_framed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted drafts as registry-framed Protobuf messages in ISO local time, keyed by new UUIDs."""
    return framed_messages(read_table(spark, folder, "message_drafts"),
                           message_schema_id(read_table(spark, folder, "schema_registry")))


def protobuf_message_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """Test-message records decoded to JSON documents (framed or bare payloads)."""
    out = consumed_messages(read_table(spark, folder, "proto_records"))
    return out.where(F.col("status") == "ok").select("log_partition", "log_offset",
                                                     "record_key", "json")


def keyed_messages(records: DataFrame) -> DataFrame:
    """Every test-message record with a key: kept if present, else a fresh UUID."""
    return unique_records(records).select("log_partition", "log_offset",
                                          fill_missing_key(F.col("record_key")).alias("record_key"))


def assign_missing_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every test-message record keyed: existing keys kept, missing ones a fresh UUID."""
    return keyed_messages(read_table(spark, folder, "proto_records"))


# Reference SQL (DuckDB, over views named like the tables).

SCHEMA_ID_SPLIT_SQL = """
WITH r AS (SELECT DISTINCT topic, log_partition, log_offset, payload FROM avro_records
           WHERE payload IS NOT NULL),
h AS (SELECT *, hex(payload) AS hx, octet_length(payload) AS n FROM r)
SELECT topic, log_partition, log_offset,
       n >= 5 AND substr(hx, 1, 2) = '00' AS framed,
       CASE WHEN n >= 5 AND substr(hx, 1, 2) = '00'
            THEN CAST(('0x' || substr(hx, 3, 8)) AS BIGINT) END AS schema_id,
       CASE WHEN n >= 5 AND substr(hx, 1, 2) = '00' THEN unhex(substr(hx, 11)) ELSE payload END AS body
FROM h
"""
