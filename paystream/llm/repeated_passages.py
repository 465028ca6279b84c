"""Passages that several documents share, found with a sparse suffix array.

Only suffixes at content-selected positions are kept: of every ``WINDOW``
consecutive positions the one whose next ``PREFIX_WORDS`` words have the
smallest fingerprint (a minimiser).  Two documents that share ``MIN_WORDS``
words share all fingerprints of such a window, so both keep the same position.

The suffixes are sorted over the whole cluster by range partitioning, so a
passage that very many documents share spreads over several tasks.  Where
the first words of a suffix also stand in another document, every run of
``MIN_WORDS`` words around them is looked up in the same way.  So each shared
run is found, whichever other documents hold only a part of it, and the runs
that overlap or touch make up the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.near_duplicates import BASE, Shingler, mix
from paystream.llm.staging import read_table, stored

MIN_WORDS = 50
WINDOW = 11
PREFIX_WORDS = MIN_WORDS - WINDOW + 1


def fingerprints(words: np.ndarray, size: int, shingler: Shingler) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    shingler._grow(len(words) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * shingler.powers[:len(words)], dtype=np.uint64)))
    return mix((sums[size:] - sums[:n]) * shingler.inverses[:n]) if n else np.zeros(0, np.uint64)


def kept_suffixes(words: np.ndarray, shingler: Shingler) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the suffixes to keep and the fingerprints of their first words."""
    prints = fingerprints(words, PREFIX_WORDS, shingler)
    if len(prints) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(prints, WINDOW)
    at = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return at, prints[at].view(np.int64)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        ids, places, prints = [], [], []
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
            at, found = kept_suffixes(shingler.words(text.as_py())[0], shingler)
            ids.append(np.full(len(at), doc, np.int64)), places.append(at), prints.append(found)
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (prints, ids, places)],
                                             ["suffix", "doc", "at"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each suffix with its nearest neighbour from another document, if their first words agree.

    The last rows of a batch wait for the next one.  The first and last row
    of a partition are also given out as they are (``other`` null): their
    neighbours may stand in another partition.
    """
    names = ["suffix", "doc", "at", "other"]

    def compare(rows: pa.Table) -> pa.RecordBatch:
        suffix, doc, at = (rows[n].to_numpy() for n in names[:3])
        new = np.concatenate(([True], (suffix[1:] != suffix[:-1]) | (doc[1:] != doc[:-1])))
        starts = np.append(np.flatnonzero(new), len(doc))
        run = np.cumsum(new) - 1
        before, after = starts[run] - 1, starts[run + 1]
        back = (before >= 0) & (suffix[before] == suffix)
        ahead = (after < len(doc)) & (suffix[np.minimum(after, len(doc) - 1)] == suffix)
        partner = np.where(back, before, after)
        found = np.flatnonzero(back | ahead)
        partner = partner[found]
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (suffix[found], doc[found], at[found], doc[partner])], names)

    def edge(row: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row.get(n)], pa.int64()) for n in names], names)

    rest, last = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if last is None:
            yield edge(rows.slice(0, 1).to_pylist()[0])
        last = rows.slice(rows.num_rows - 1).to_pylist()[0]
        if rest is not None:
            rows = pa.concat_tables([rest, rows])
        suffix = rows["suffix"].to_numpy()
        whole = int(np.searchsorted(suffix, suffix[-1]))
        if whole:
            yield compare(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest is not None:
        yield compare(rest)
        yield edge(last)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of ``MIN_WORDS`` words that holds the first words of a suffix in ``places``."""
    shingler = Shingler()
    for batch in batches:
        for doc, text, places in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("places")):
            prints = fingerprints(shingler.words(text.as_py())[0], MIN_WORDS, shingler)
            at = np.unique(places.values.to_numpy()[:, None] - np.arange(WINDOW))
            at = at[(at >= 0) & (at < len(prints))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[at].view(np.int64)), pa.array(np.full(len(at), doc, np.int64)), pa.array(at)],
                ["suffix", "doc", "at"])


def _offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``start`` and ``end`` in code points of each passage, given by words."""
    shingler = Shingler()
    for batch in batches:
        rows = []
        for doc, text, passages in zip(*(batch.column(n) for n in ("doc", "text", "passages"))):
            text = text.as_py()
            _, start, end = shingler.words(text)
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
            rows += [{"doc_id": doc.as_py(), "start": int(points[start[p["first"]]]), "end": int(points[end[p["stop"] - 1]]),
                      "n_words": p["stop"] - p["first"], "also_in": p["also_in"]} for p in passages.as_py()]
        kinds = {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "n_words": pa.int64(), "also_in": pa.list_(pa.int64())}
        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def in_other_documents(keys: DataFrame, name: str) -> DataFrame:
    """Rows of ``keys`` (``suffix``, ``doc``, ``at``) whose ``suffix`` another document has, and one such document."""
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = stored(keys.repartitionByRange(parts, "suffix", "doc", "at").sortWithinPartitions("suffix", "doc", "at")
                      .mapInArrow(_neighbours, "suffix bigint, doc bigint, at bigint, other bigint"), name)
    edges = compared.where("other is null").select("suffix", "doc", "at").distinct()
    across = edges.join(edges.select("suffix", F.col("doc").alias("other")), "suffix").where("doc <> other")
    return compared.where("other is not null").select("doc", "at", "other").union(across.select("doc", "at", "other"))


def shared_runs(docs: DataFrame, text: str, doc_id: str) -> tuple[DataFrame, DataFrame]:
    """Documents with matches (``doc``, ``text``), and their runs of ``MIN_WORDS`` words that others share.

    A run has ``doc``, ``at`` (number of its first word) and ``other``.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text")).where(
        "doc is not null and text is not null")
    suffixes = stored(rows.mapInArrow(_suffixes, "suffix bigint, doc bigint, at bigint"), "suffixes")
    places = (in_other_documents(suffixes, "suffix_neighbours").groupBy(F.col("doc").alias("placed"))
              .agg(F.collect_set("at").alias("places")))
    holders = stored(rows.join(places, F.col("doc") == F.col("placed")).dropDuplicates(["doc"]).select("doc", "text", "places"),
                     "passage_documents")
    runs = stored(holders.mapInArrow(_runs, "suffix bigint, doc bigint, at bigint"), "runs")
    return holders.select("doc", "text"), in_other_documents(runs, "run_neighbours")


def joined_runs(holders: DataFrame, runs: DataFrame) -> DataFrame:
    """Each document (``doc``, ``text``) with ``passages``: its runs, those that overlap or touch as one."""
    by_place = Window.partitionBy("doc").orderBy("at")
    passages = (runs.withColumn("new", F.when(F.col("at") - F.lag("at").over(by_place) <= MIN_WORDS, 0).otherwise(1))
                .withColumn("passage", F.sum("new").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("doc", "passage").agg(F.min("at").alias("first"), (F.max("at") + MIN_WORDS).alias("stop"),
                                               F.sort_array(F.collect_set("other")).alias("also_in"))
                .groupBy(F.col("doc").alias("found"))
                .agg(F.collect_list(F.struct("first", "stop", "also_in")).alias("passages")))
    return holders.join(passages, F.col("doc") == F.col("found")).select("doc", "text", "passages")


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that also stand in another document.

    Words are separated by white space; A-Z count as a-z.  Returns one row
    per passage: ``doc_id``, ``start`` and ``end`` (code points, end
    exclusive), ``n_words`` and ``also_in`` (for each run of ``MIN_WORDS``
    words in it, the id of a document that shares it).  Overlapping and touching
    matches are one passage.  Rows that share an id count as one document, of
    which one text is read; rows without an id or text have no passages.
    Extra columns are ignored.
    """
    return joined_runs(*shared_runs(docs, text, doc_id)).mapInArrow(
        _offsets, "doc_id bigint, start bigint, end bigint, n_words bigint, also_in array<bigint>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its passages."""
    shingler = Shingler()
    for batch in batches:
        texts = []
        for text, passages in zip(batch.column("text").to_pylist(), batch.column("passages").to_pylist()):
            _, start, end = shingler.words(text)
            raw, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
            for first, stop in sorted((p["first"], p["stop"]) for p in passages):
                kept.append(raw[at:start[first]])
                # The white space behind a passage goes with it.
                at = start[stop] if stop < len(start) else end[stop - 1]
            texts.append(b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text"), pa.array(texts, pa.string())],
                                         ["cut_doc", "whole_text", "cut_text"])


def drop_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with each repeated passage left only in the document with the smallest id that has it.

    Every row and column stays; only texts become shorter, down to an empty
    one where all of it stands in earlier documents.  Rows without an id or
    text stay as they are, and so does a row whose id belongs to several
    texts, unless its text is the one that was read.
    """
    holders, runs = shared_runs(docs, text, doc_id)
    # Neighbours are ordered by id, so a run that has an earlier holder is next to it.
    cut = stored(joined_runs(holders, runs.where("other < doc"))
                 .mapInArrow(_cut, "cut_doc bigint, whole_text string, cut_text string"), "cut_documents")
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    same = (F.col("row")[doc_id].cast("bigint") == F.col("cut_doc")) & (F.col("row")[text] == F.col("whole_text"))
    shorter = F.coalesce("cut_text", F.col("row")[text])
    return rows.join(cut, same, "left").select(
        *((shorter if c == text else F.col("row")[c]).alias(c) for c in docs.columns))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages in the table ``documents``."""
    return repeated_passages(read_table(spark, folder, "documents"))
