"""No-grace tumbling counts on a stream, with the clock kept per group.

Stream time advances per (card type, log partition) record by record: a
record is dropped when an earlier record of the same group has reached the
end of its window.  Spark's watermark is global and moves only between
micro-batches, so it cannot express this.  Instead each micro-batch:

1. reads the clocks after the previous batch (one row per group, stored as
   a small table version ``clocks/v=<n-1>``),
2. computes each record's clock before it - the larger of the stored clock
   and the running maximum of earlier records of the batch - with the
   two-pass ordered scan, so a busy group is not one task,
3. appends the counts of the kept records per card type and window
   (``counts/batch_id=<n>``; the final counts are their sums), and
4. stores the new clocks as ``clocks/v=<n>``.

A retried batch reads the same previous clocks and overwrites its own
outputs.  Within a group, later batches must carry later offsets, as a log
partition delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from paystream.operators.ordered import running_aggregates
from paystream.operators.records import unique_records
from paystream.operators.windows import tumbling_counts
from paystream.sources.logs import stream_table
from paystream.sources.sinks import read_changelog, read_version, write_batch, write_version
from paystream.streaming.runner import run

GROUP = ["card_type", "log_partition"]
CLOCKS = StructType([StructField("card_type", StringType()),
                     StructField("log_partition", IntegerType()),
                     StructField("clock_us", LongType())])


class NoGraceCounter:
    """Applies one micro-batch of payment rows to the stored clocks and counts."""

    def __init__(self, spark: SparkSession, folder: str, size_seconds: int,
                 offsets_per_range: int = 1_000_000):
        self.spark, self.folder = spark, folder
        self.size_us = size_seconds * 1_000_000
        self.size_seconds = size_seconds
        self.offsets_per_range = offsets_per_range

    def apply(self, batch: DataFrame, n: int) -> None:
        recs = (batch.where(~F.col("deleted") & F.col("card_type").isNotNull())
                .select("card_type", "event_ts", "log_partition", "log_offset")
                .withColumn("_us", F.unix_micros("event_ts")).persist())
        try:
            self._apply(recs, n)
        finally:
            recs.unpersist()

    def _apply(self, recs: DataFrame, n: int) -> None:
        prior = read_version(self.spark, f"{self.folder}/clocks", n - 1, CLOCKS)
        clocked = running_aggregates(
            recs, by=GROUP, order=["log_offset"], range_col=F.col("log_offset"),
            aggs={"_in_batch": ("max", "_us")}, inclusive=False,
            width=self.offsets_per_range)
        clocked = clocked.join(prior, GROUP, "left")
        before = F.greatest(F.col("clock_us"), F.col("_in_batch"))
        window_end = (F.floor(F.col("_us") / F.lit(self.size_us)) + 1) * F.lit(self.size_us)
        kept = clocked.where(before.isNull() | (before < window_end))
        write_batch(tumbling_counts(kept, "card_type", "event_ts", f"{self.size_seconds} seconds"),
                    f"{self.folder}/counts", n)
        latest = recs.groupBy(*GROUP).agg(F.max("_us").alias("clock_us"))
        clocks = (prior.unionByName(latest).groupBy(*GROUP)
                  .agg(F.max("clock_us").alias("clock_us")))
        write_version(clocks, f"{self.folder}/clocks", n)


def no_grace_stream_job(spark: SparkSession, source: str, out: str, size_seconds: int = 60,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        offsets_per_range: int = 1_000_000):
    """Run the no-grace counts over the payment stream in ``source``; state under ``out``."""
    counter = NoGraceCounter(spark, out, size_seconds, offsets_per_range)
    stream = unique_records(stream_table(spark, source, "card_payments", max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(counter.apply)
    return run(writer, f"{out}/_checkpoint", available_now)


def no_grace_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final counts: the per-batch counts summed per card type and window."""
    return (read_changelog(spark, f"{out}/counts")
            .groupBy("card_type", "window_start", "window_end")
            .agg(F.sum("payment_count").alias("payment_count")))
