"""Benchmark passages inside documents, found with one Aho-Corasick automaton.

Both sides are reduced to words: A-Z in lower case, every other ASCII
character that is no letter or digit taken as a gap.  Each run of ``window``
consecutive item words is one pattern.  All patterns form one automaton that
reads each document once; matches are mapped back to code-point offsets of
the original text.

The automaton is built on the workers from the item texts, which are
broadcast.  Items beyond ``block_chars`` characters are matched in further
passes, each with an automaton of its own, so the memory a worker needs does
not grow with the benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.staging import read_table, stored

#: A word is a run of these bytes: 0-9, a-z, and all of a non-ASCII character; A-Z are lower-cased.
GAPS = bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 127
             else b + 32 if b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for b in range(256))

SCANNED = "n_words bigint, hit_words binary, items array<string>"


def words_of(text: str) -> list[bytes]:
    """The words of a text, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(GAPS).split()


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    """Patterns of all items; each maps to (words, ids of the items that have it)."""
    patterns: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            pattern = b" %b " % b" ".join(words[start:start + size])
            patterns.setdefault(pattern.decode("latin-1"), (size, set()))[1].add(item_id)
    if not patterns:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton | None) -> tuple[int, np.ndarray | None, set[str]]:
    """Number of words, the words inside matches (one flag each, None without a match), the items matched."""
    words = words_of(text)
    line = b" %b " % b" ".join(words)
    hits = [(end, *value) for end, value in automaton.iter(line.decode("latin-1"))] if automaton and words else []
    if not hits:
        return len(words), None, set()
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    change = np.zeros(len(words) + 1, np.int64)
    items: set[str] = set()
    for end, size, ids in hits:
        after = int(np.searchsorted(gaps, end))
        change[after - size] += 1
        change[after] -= 1
        items |= ids
    return len(words), np.cumsum(change[:-1]) > 0, items


def hit_spans(text: str, flags: np.ndarray) -> list[tuple[int, int]]:
    """Code-point spans of the runs of flagged words in the original text."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate(([False], np.frombuffer(GAPS, np.uint8)[raw] != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    code_points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    starts, ends = code_points[edges[::2]], code_points[edges[1::2]]
    runs = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [(int(starts[a]), int(ends[b - 1])) for a, b in zip(runs[::2], runs[1::2])]


def _scan(shared, window: int, last: bool):
    """A pass over texts; flags and items of earlier passes are kept."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "automaton" not in state:  # once for each worker process
            state["automaton"] = build_automaton(state["items"], window)
        for batch in batches:
            names = batch.schema.names
            columns = {"n_words": [], "hit_words": [], "items": [], "spans": []}
            earlier = zip(batch.column("hit_words").to_pylist(), batch.column("items").to_pylist())
            for text, (flags, found) in zip(batch.column("scanned_text"), earlier):
                text = text.as_py() or ""
                n, hit, items = scan_text(text, state["automaton"])
                if flags:
                    before = np.frombuffer(flags, np.bool_)
                    hit = before if hit is None else hit | before
                columns["n_words"].append(n)
                columns["hit_words"].append(None if hit is None else hit.tobytes())
                columns["items"].append(sorted(items | set(found or ())))
                columns["spans"].append([{"start": a, "end": b} for a, b in hit_spans(text, hit)]
                                        if last and hit is not None else [])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            made = {"n_words": pa.array(columns["n_words"], pa.int64()),
                    "hit_words": pa.array(columns["hit_words"], pa.binary()),
                    "items": pa.array(columns["items"], pa.list_(pa.string())),
                    "spans": pa.array(columns["spans"], pa.list_(span))}
            if last:
                made["n_hit"] = pa.array([sum(h) if h else 0 for h in columns["hit_words"]], pa.int64())
                names = ["doc_id", "n_words", "n_hit", "items", "spans"]
            yield pa.RecordBatch.from_arrays([made[n] if n in made else batch.column(n) for n in names], names)
    return scan


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
               doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id",
               block_chars: int = 8_000_000) -> DataFrame:
    """Where documents contain passages of benchmark items.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window, an item without words has none.  Returns ``doc_id``,
    ``n_words``, ``n_hit`` (document words inside any occurrence of a window),
    ``items`` (ids with an occurring window, sorted as strings) and ``spans``
    (code points of the text, end exclusive), one row per input row.  Null
    texts have no words.  Items without an id are matched and listed under an
    empty id.  Repeated items count once.  Extra columns are ignored.
    """
    spark = docs.sparkSession
    known = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                         F.coalesce(F.col(item_text), F.lit("")).alias("words"))
    chars = known.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("scanned_text"),
                       F.lit(0).cast("bigint").alias("n_words"), F.lit(None).cast("binary").alias("hit_words"),
                       F.lit(None).cast("array<string>").alias("items"))
    kind = dict(rows.dtypes)["doc_id"]
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast({"items": [(r["id"], r["words"]) for r in part.toLocalIterator()]})
        if block == blocks - 1:
            break
        rows = stored(rows.mapInArrow(_scan(shared, window, last=False),
                                      f"doc_id {kind}, scanned_text string, {SCANNED}"), "item_pass")
    return rows.mapInArrow(
        _scan(shared, window, last=True),
        f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that contain a window of a benchmark item; all columns pass through.

    Documents without an id stay.
    """
    found = find_items(docs, items, window, text, doc_id).where("n_hit > 0").select(F.col("doc_id").alias("hit_doc"))
    return docs.join(found, docs[doc_id] == found["hit_doc"], "left_anti")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the table ``benchmark`` in the table ``documents``."""
    found = find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
