"""Fill-in-the-middle training texts, cut at token boundaries held in a compressed set.

A text is cut at two of its token boundaries, and its parts are put in another
order so that a model learns to fill in the middle.  The boundaries of a text
are kept as a set of integers in containers of 65,536 positions each: a sorted
array where they are few, a bitmap where they are many, runs where they are
next to each other.  Cumulative cardinalities lead from the number of a
boundary to its container, and a local select finds its offset there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.staging import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER_BITS = 16
#: An array of this many 16-bit positions takes as much room as a bitmap.
ARRAY_MOST = 4_096
ONES = np.bitwise_count(np.arange(256, dtype=np.uint8)).astype(np.int64)


class ArrayContainer:
    """Few positions, sorted."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """Many positions, a bit for each."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[low] = 1
        self.bytes = np.packbits(bits, bitorder="little")
        self.before = np.cumsum(ONES[self.bytes])

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, "right"))
        nth = k - (int(self.before[at - 1]) if at else 0)
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bytes[at:at + 1], bitorder="little"))[nth])


class RunContainer:
    """Positions next to each other, as the first of each run and the number of positions up to its end."""

    def __init__(self, first: np.ndarray, lengths: np.ndarray):
        self.first, self.before = first.astype(np.uint16), np.cumsum(lengths)

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, "right"))
        return int(self.first[at]) + k - (int(self.before[at - 1]) if at else 0)


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted distinct positions below 65,536."""
    breaks = np.flatnonzero(np.diff(low) != 1) + 1
    if 2 * (len(breaks) + 1) < min(len(low), ARRAY_MOST):
        starts = np.concatenate(([0], breaks))
        return RunContainer(low[starts], np.diff(np.append(starts, len(low))))
    return ArrayContainer(low) if len(low) <= ARRAY_MOST else BitmapContainer(low)


class BoundarySet:
    """A set of offsets that gives the k-th one without unpacking."""

    def __init__(self, offsets: np.ndarray):
        """``offsets``: sorted and distinct."""
        high = offsets >> CONTAINER_BITS
        cuts = np.flatnonzero(np.diff(high)) + 1
        starts = np.concatenate(([0], cuts)).astype(np.int64) if len(offsets) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(offsets))
        self.high = high[starts]
        self.before = ends[:len(starts)]
        self.containers = [container(offsets[a:b] & ((1 << CONTAINER_BITS) - 1)) for a, b in zip(starts, ends)]

    def __len__(self) -> int:
        return int(self.before[-1]) if len(self.before) else 0

    def select(self, k: int) -> int:
        """The k-th smallest offset, from 0."""
        at = int(np.searchsorted(self.before, k, "right"))
        within = k - (int(self.before[at - 1]) if at else 0)
        return (int(self.high[at]) << CONTAINER_BITS) + self.containers[at].select(within)


def token_ends(text: str) -> np.ndarray:
    """Where the tokens of a text end, in code points.

    A token is a word with the white space before it, or white space at the end of the text.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    gap = (points == 32) | ((points >= 9) & (points <= 13))
    last = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    return np.append(last, len(points)) if len(points) else last


@dataclass(frozen=True)
class Shares:
    """Which texts are cut, and into which form, in percent; ``seed`` varies the draws."""

    cut: int = 50
    suffix_first: int = 80
    seed: int = 42


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on nothing but the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4)]


def rearranged(text: str, doc_id: int | None, shares: Shares) -> tuple[int, str, int | None, int | None, str]:
    """Number of tokens, form, lengths of prefix and middle, and the new text."""
    ends = BoundarySet(token_ends(text))
    n = len(ends)
    one, other, cut, order = draws(shares.seed, doc_id)
    if not text or cut % 100 >= shares.cut or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (ends.select(k - 1) if k else 0 for k in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if order % 100 < shares.suffix_first:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restored(output: str, form: str) -> str:
    """The text from which ``output`` was made."""
    if form == "plain":
        return output
    head, _, middle = output.rpartition(MIDDLE)
    if form == "spm":
        suffix, _, prefix = head.removeprefix(SUFFIX).partition(PREFIX)
    else:
        prefix, _, suffix = head.removeprefix(PREFIX).partition(SUFFIX)
    return prefix + middle + suffix


def rearrange_texts(docs: DataFrame, shares: Shares = Shares(), text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document as a fill-in-the-middle training text.

    Returns ``doc_id``, ``n`` (tokens), ``form`` (``plain``: unchanged; ``psm``:
    prefix, suffix, middle; ``spm``: suffix, prefix, middle), ``prefix_chars``
    and ``middle_chars`` (null if plain) and ``output``, one row per input row.
    Null texts are empty, and empty texts stay plain, as do texts that contain a
    mark.  Repeated rows come out alike; rows without an id share one draw.
    Extra columns are ignored; an empty table gives an empty result.
    """
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string()]
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearranged(t.as_py() or "", i.as_py(), shares) for i, t in zip(batch.column("doc_id"), batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                ["doc_id", *names])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore_texts(rows: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """``rows`` with ``restored``, the text before it was rearranged, in place of ``output``."""
    rest = [c for c in rows.columns if c != output]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [restored(o.as_py(), f.as_py()) for o, f in zip(batch.column(output), batch.column(form))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.large_string())],
                                             [*rest, "restored"])

    schema = rows.select(*rest, F.lit("").alias("restored")).schema
    return rows.mapInArrow(run, schema)


def document_rearrangements(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` as fill-in-the-middle texts, each with a digest of itself and of the text rebuilt from it."""
    rows = rearrange_texts(read_table(spark, folder, "documents")).withColumn("output_sha256", F.sha2("output", 256))
    return restore_texts(rows).withColumn("restored_sha256", F.sha2("restored", 256)).drop("restored")
