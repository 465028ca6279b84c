"""Session construction and the shared work folder.

Jobs that keep state between runs (streaming checkpoints, table versions)
write under the folder the cluster names in ``spark.checkpoint.dir``.  The
library never invents a machine-local folder: if the setting is missing,
callers must set it (tests do so with a fresh temporary folder).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock, adaptive execution with
# skew-join splitting and partition coalescing, Arrow for Python batches.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint state changes as a changelog instead of full snapshots per batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app: str = "paystream",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` is left to ``spark-submit`` when not given.  On a cluster,
    size ``shuffle_partitions`` to the data (adaptive execution coalesces
    small partitions at run time).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored table versions."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running stateful jobs")
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for one job's checkpoints and outputs under the shared folder.

    ``fresh=True`` gives a new, unique folder (a one-off run); otherwise the
    folder is stable, so a restarted job finds its checkpoint again.
    """
    path = f"{shared_dir(spark)}/paystream/{job}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex}"
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later passes, and tasks repeated after the loss of an executor, read the
    same files instead of computing ``df`` again.
    """
    path = job_dir(df.sparkSession, f"stored/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
