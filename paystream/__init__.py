"""paystream: Spark jobs for keyed payment streams and account changelogs.

The package turns raw message-log tables (card payments, an account
changelog, Avro- and Protobuf-encoded records) into current tables, joins,
running and windowed aggregates, and encoded output records.  Every job is a
plain ``DataFrame -> DataFrame`` composition, so the same code serves batch
replays and Structured Streaming wherever Spark allows it.

Sub-packages:

* ``sources``   - declared schemas, batch and streaming readers, sinks.
* ``functions`` - column-level helpers (rounding, time, binary framing, codecs).
* ``operators`` - reusable relational building blocks (latest row per key,
  skew-safe joins, interval joins, running aggregates, windows, routing).
* ``plans``     - the end-to-end jobs, one function per job.
* ``streaming`` - incremental jobs with checkpoints, state and upserts.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
