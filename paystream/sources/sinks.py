"""Sinks: append logs, per-batch changelogs, versioned snapshots and named tables.

Every write is idempotent per micro-batch: a batch writes to a folder named
after its batch id with ``overwrite``, so a retried batch replaces its own
output instead of doubling it.  Reading a changelog back and keeping the last
update per key gives the current result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystream.operators.tables import latest_by_key

BATCH = "batch_id"


def write_batch(df: DataFrame, folder: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<id>`` (replacing a retry's)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/{BATCH}={int(batch_id)}")


def read_changelog(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """All batches of a changelog folder, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema.add(BATCH, "long") if BATCH not in schema.names else schema)
    return reader.parquet(folder)


def fold_changelog(log: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """Last update per key: the row of the highest batch (and ``order`` inside it)."""
    order = order or []
    cols = [c for c in log.columns if c not in key and c != BATCH]
    pick = F.struct(F.col(BATCH), *[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols])
    latest = log.groupBy(*key).agg(F.max(pick).alias("_last"))
    return latest.select(*key, *[F.col(f"_last._v_{c}").alias(c) for c in cols])


def version_path(folder: str, version: int) -> str:
    """Location of a stored table version."""
    return f"{folder}/v={int(version)}"


def read_version(spark: SparkSession, folder: str, version: int, schema: StructType) -> DataFrame:
    """A stored table version, or an empty table before the first version."""
    if version < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(folder, version))


def write_version(df: DataFrame, folder: str, version: int) -> str:
    """Store a complete table version; readers keep using the previous one until published."""
    path = version_path(folder, version)
    df.write.mode("overwrite").parquet(path)
    return path


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the catalog table ``name`` at a stored version (created on first use).

    Moving the table's location is one catalog update, so readers switch
    from one complete version to the next.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet files under ``path``, or an empty table if the path does not exist yet.

    The filter tells the optimizer that the table is empty, so joins with it cost nothing.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).where(F.lit(False))


class StoredTable:
    """A stored keyed table: the changes of every batch over a compacted snapshot.

    A batch appends the rows it changed under ``changes/batch_id=<n>``; running
    it again replaces only its own rows.  The table is the newest row per key,
    by ``order``, over the snapshot and the later changes.  :meth:`compact`
    writes the next snapshot beside the current one and then names it, so
    nothing that readers use is ever overwritten and a stop at any point
    leaves a complete table.  Deleted keys stay as tombstone rows, so an older
    version that arrives later cannot revive a key.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType,
                 order: str = "log_offset", changes: str | None = None):
        self.spark, self.path, self.key, self.order = spark, path, key, order
        self.schema = StructType([f for f in schema.fields if f.name != BATCH]).add(BATCH, "long")
        self.changes = changes or f"{path}/changes"

    def append(self, updates: DataFrame, batch_id: int) -> None:
        """Store the rows that a batch changed."""
        write_batch(updates.select(*[n for n in self.schema.names if n != BATCH]), self.changes, batch_id)

    def changed(self, batch_id: int) -> DataFrame:
        """The rows that a batch stored."""
        return read_if_present(self.spark, self.changes, self.schema).where(F.col(BATCH) == batch_id)

    def compacted_up_to(self, before: int | None = None) -> int:
        """The last batch that the newest snapshot covers, of those without batch ``before``; -1 without a snapshot."""
        named = read_if_present(self.spark, f"{self.path}/compacted", "up_to bigint")
        if before is not None:
            named = named.where(F.col("up_to") < before)
        newest = named.agg(F.max("up_to")).first()[0]
        return -1 if newest is None else newest

    def _snapshot(self, up_to: int) -> str:
        return f"{self.path}/snapshots/up_to={up_to}"

    def read(self, before: int | None = None) -> DataFrame:
        """The newest row per key, tombstones included; with ``before``, as it stood before that batch."""
        up_to = self.compacted_up_to(before)
        rows = read_if_present(self.spark, self.changes, self.schema).where(F.col(BATCH) > up_to)
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
        if up_to >= 0:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(self._snapshot(up_to)))
        return latest_by_key(rows, self.key, self.order)

    def compact(self) -> int:
        """Fold all changes into a new snapshot; returns the last batch that it covers."""
        newest = read_if_present(self.spark, self.changes, self.schema).agg(F.max(BATCH)).first()[0]
        if newest is None or newest <= self.compacted_up_to():
            return self.compacted_up_to()
        self.read().where(F.col(BATCH) <= newest).write.mode("overwrite").parquet(self._snapshot(newest))
        self.spark.createDataFrame([(newest,)], "up_to bigint").write.mode("append").parquet(f"{self.path}/compacted")
        return newest

    def publish(self, name: str, columns: list[str], live: str = "NOT deleted") -> None:
        """Create or replace the view ``name``: the live rows, with ``columns``.

        The view reads changes as they come; publish again after compacting.
        """
        up_to = self.compacted_up_to()
        stored = ", ".join(f"`{c}`" for c in self.schema.names)
        rows = f"SELECT {stored} FROM parquet.`{self.changes}` WHERE {BATCH} > {up_to}"
        if up_to >= 0:
            rows += f" UNION ALL SELECT {stored} FROM parquet.`{self._snapshot(up_to)}`"
        self.spark.sql(f"""CREATE OR REPLACE VIEW {name} AS SELECT {", ".join(f"`{c}`" for c in columns)} FROM (
            SELECT newest.* FROM (SELECT max_by(struct({stored}), `{self.order}`) AS newest FROM ({rows})
                                  WHERE `{self.key}` IS NOT NULL GROUP BY `{self.key}`)) WHERE {live}""")
