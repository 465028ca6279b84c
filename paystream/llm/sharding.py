"""Shards through a hierarchical weighted hash tree.

Shards hang under racks and racks under regions.  Every leaf draws a waiting
time from a hash of the document key and the leaf's path, exponentially
distributed with the leaf's weight as its rate; a node's draw is the earliest
draw below it.  A document descends from the root to the child with the
earliest draw, so a subtree receives documents in proportion to its weight.
When a weight rises or a shard is added, only that leaf's draw changes, and
documents move into it alone; when a weight falls, documents leave it alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.staging import read_table

RACKS_PER_REGION = 2
SHARDS_PER_RACK = 2


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: shard number, place and weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, weight: float = 1.0) -> list[Shard]:
    """``shards`` equal shards, filling racks and regions in order."""
    racks = [n // SHARDS_PER_RACK for n in range(shards)]
    return [Shard(n, f"region{r // RACKS_PER_REGION}", f"rack{r}", weight) for n, r in enumerate(racks)]


def _draw(key: Column, shard: Shard) -> Column:
    path = f"{shard.region}/{shard.rack}/{shard.number}"
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
    uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(shard.weight))


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard that ``key`` descends to: struct of draw, shard, rack, region.

    Shards with weight 0 receive nothing.  A null key is a key like any
    other and always goes to the same shard.
    """
    regions: dict[str, dict[str, list[Column]]] = {}
    for s in tree:
        if s.weight > 0:
            leaf = F.struct(_draw(key, s).alias("draw"), F.lit(s.number).alias("shard"),
                            F.lit(s.rack).alias("rack"), F.lit(s.region).alias("region"))
            regions.setdefault(s.region, {}).setdefault(s.rack, []).append(leaf)
    if not regions:
        raise ValueError("no shard has a positive weight")

    def earliest(nodes: list[Column]) -> Column:
        return nodes[0] if len(nodes) == 1 else F.least(*nodes)

    return earliest([earliest([earliest(leaves) for leaves in racks.values()]) for racks in regions.values()])


def number_in_shard(rows: DataFrame, order: str, parts: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each ``shard``, without a task per shard.

    Rows are numbered inside ``parts`` hash parts of a shard; the sizes of a
    shard's earlier parts are added.  The table of part sizes has one row per
    shard and part.
    """
    parted = rows.withColumn("part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "part").orderBy(order)
    return (parted.withColumn("nth", F.row_number().over(inside)).join(starts, ["shard", "part"])
            .withColumn("slot", (F.col("start") + F.col("nth") - 1).cast("bigint")).drop("part", "nth", "start"))


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None,
                  text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Place every document by its id.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; null: 1),
    ``text_crc32``, ``shard``, ``rack``, ``region``, ``slot`` (gapless from 0
    in each shard) and ``grown_shard`` (the shard under the tree ``grown``,
    null without one), one row per input row.  Rows that share an id share a
    shard and get slots of their own.  Texts and extra columns play no part
    in the placement.  An empty table gives an empty result.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    key = F.col(doc_id)
    placed = docs.select(
        key.alias("doc_id"), (F.octet_length(value) + 1).cast("bigint").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"), place(key, tree).alias("leaf"),
        (place(key, grown)["shard"] if grown else F.lit(None).cast("int")).alias("grown_shard"))
    rows = placed.select("doc_id", "size", "text_crc32", "leaf.shard", "leaf.rack", "leaf.region", "grown_shard")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_in_shard(rows, "doc_id", parts)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The table ``documents`` over ``shards`` equal shards, and over one more."""
    placed = assign_shards(read_table(spark, folder, "documents"), even_tree(shards), even_tree(shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard", "rack", "region")
