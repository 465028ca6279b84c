"""Batch and streaming readers for the message-log tables.

A table lives as ``<folder>/<name>.parquet`` (a file or a folder of files).
Readers always declare the schema.  Streaming readers read the same layout
incrementally, so a job written once runs as a batch replay or a stream.
A Kafka topic can replace the folder: see :func:`stream_topic`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of files with its declared schema.

    A table that is a single local file is streamed from its parent folder
    through a file-name filter, since the file source watches folders; on a
    cluster a table is a folder of files.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return (reader.option("pathGlobFilter", f"{name}.parquet")
                .parquet(folder.rstrip("/")))
    return reader.parquet(path)


def stream_topic(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Read a Kafka topic as (key, payload, log_partition, log_offset, event_ts).

    The columns match ``avro_records``/``proto_records``, so the decoders in
    :mod:`paystream.functions` apply unchanged.  Needs the Kafka connector on
    the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        F.col("key").cast("string").alias("record_key"),
        F.lit(topic).alias("topic"),
        F.col("value").alias("payload"),
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("event_ts"))


def register_views(spark: SparkSession, folder: str,
                   names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Name tables for SQL: ``{table: view}``, by default each table under its own name."""
    names = names or {t: t for t in TABLES}
    views = {}
    for table, view in names.items():
        df = read_table(spark, folder, table)
        df.createOrReplaceTempView(view)
        views[view] = df
    return views
