"""Exact duplicates by Grace hash partitioning.

Texts are equal when they are identical after lower-casing A-Z.  Records are
dealt by a hash of their text into partitions (Spark's shuffle files are the
spill files), and each partition is folded in an open-addressing table - a
Python ``dict`` keyed by the complete text - under a memory budget.  Texts
that no longer fit leave the table untouched and are dealt again with another
hash, until every partition fits.

A first fold runs before any shuffle, inside the input partitions.  A text
that a third of all documents share therefore leaves each input partition as
one row with a count, not as a row per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.staging import read_table, small_batches, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FOLDED = "digest binary, text string, keep_id bigint, keep_rows bigint, group_size bigint, settled boolean"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _fold(budget_bytes: int, last: bool):
    """A fold of equal texts in one partition, holding at most ``budget_bytes`` of text.

    Texts beyond the budget pass through unsettled.  With ``last`` the
    partition holds all copies of its texts, so what the table holds is
    settled and its text is no longer needed.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["digest", "text", "keep_id", "keep_rows", "group_size", "settled"]
        types = [pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]

        def rows(columns: list[list], settled: bool) -> pa.RecordBatch:
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            return pa.RecordBatch.from_arrays([*arrays, pa.array([settled] * len(columns[0]), types[-1])], names)

        table: dict[str, list] = {}
        held = 0
        for batch in small_batches(batches):
            over: list[list] = [[], [], [], [], []]
            for row in zip(*(batch.column(n).to_pylist() for n in names[:5])):
                digest, text, keep, copies, size = row
                entry = table.get(text)
                if entry is not None:
                    if keep is not None and (entry[1] is None or keep > entry[1]):
                        entry[1], entry[2] = keep, copies
                    elif keep == entry[1]:
                        entry[2] += copies
                    entry[3] += size
                elif held + len(text) <= budget_bytes or not table:
                    table[text] = [digest, keep, copies, size]
                    held += len(text) + 200
                else:
                    for column, value in zip(over, row):
                        column.append(value)
            if over[0]:
                yield rows(over, False)
        found = list(table.items())
        for start in range(0, len(found), 500):
            part = found[start:start + 500]
            yield rows([[e[0] for _, e in part], [None if last else t for t, _ in part],
                        *([e[k] for _, e in part] for k in (1, 2, 3))], last)
    return fold


def text_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                budget_bytes: int = 64 << 20) -> DataFrame:
    """One row per distinct text: its digest, the largest ``doc_id``, the rows that have it, the group's size.

    ``budget_bytes`` bounds the text that one task's table holds.
    """
    value = normalised(F.col(text))
    rows = docs.select(
        F.unhex(F.sha2(value, 256)).alias("digest"), value.alias("text"),
        F.col(doc_id).cast("bigint").alias("keep_id"), F.lit(1).cast("bigint").alias("keep_rows"),
        F.lit(1).cast("bigint").alias("group_size"))
    pending = rows.mapInArrow(_fold(budget_bytes, last=False), FOLDED).drop("settled")
    settled, level = [], 0
    while True:
        dealt = pending.repartition(F.xxhash64(F.lit(level), "text"))
        folded = stored(dealt.mapInArrow(_fold(budget_bytes, last=True), FOLDED), "text_groups")
        settled.append(folded.where("settled").drop("text", "settled"))
        pending = folded.where("not settled").drop("settled")
        if pending.isEmpty():
            break
        level += 1
    groups = settled[0]
    for more in settled[1:]:
        groups = groups.union(more)
    return groups


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     budget_bytes: int = 64 << 20) -> DataFrame:
    """For every document, the copy of its text that stays.

    Returns ``doc_id``, ``keep_id`` (the largest id among equal texts),
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256``, one
    row per input row.  Null texts equal empty ones.  A repeated row counts
    as one more copy; all rows that share the id that stays are marked kept.
    A row without an id stays only if its whole group has none.  Other
    columns are ignored; an empty table gives an empty result.
    """
    groups = text_groups(docs, text, doc_id, budget_bytes)
    members = docs.select(F.col(doc_id).alias("doc_id"),
                          F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("digest"))
    return members.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          budget_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest ``doc_id``.

    All columns of ``docs`` pass through unchanged.  Where several rows of a
    text share the id that stays, one of them stays.
    """
    groups = text_groups(docs, text, doc_id, budget_bytes)
    stays = groups.select(F.col("digest"), F.col("keep_id"), (F.col("keep_rows") > 1).alias("repeated"))
    same = ((F.unhex(F.sha2(normalised(docs[text]), 256)) == stays["digest"])
            & docs[doc_id].eqNullSafe(stays["keep_id"]))
    single = docs.join(stays.where("not repeated"), same, "left_semi")
    repeated = stays.where("repeated")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, same, "left_semi").dropDuplicates([doc_id, text]))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates in the table ``documents``."""
    return exact_duplicates(read_table(spark, folder, "documents"))
