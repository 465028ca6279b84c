r"""Conversations as training text, assembled column by column.

A turn becomes ``[INST]role[/INST]text</s>``.  Control strings inside a role
or text get a backslash after their first character (``<\/s>``), and those
that have backslashes there get one more, so removing one backslash restores
every text exactly.

A whole batch of turns is laid out at once: numpy works out the length of
every segment, where it begins, and the index that each byte moves to; marks
and contents are then copied into one buffer, which becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before the role, between role and text, and after the text.
MARKS = (b"[INST]", b"[/INST]", b"</s>")
CONTROL = r"([\[<])(\\*)(/?INST\]|/?s>)"
ESCAPED = re.compile(r"([\[<])\\(\\*(?:/?INST\]|/?s>))")


def escape(texts: pa.Array) -> pa.Array:
    """Control strings marked as text, reversibly."""
    return pc.replace_substring_regex(texts, CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return ESCAPED.sub(r"\1\2", text)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, and where each value begins and ends in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def _scatter(out: np.ndarray, data: np.ndarray, offsets: np.ndarray, to: np.ndarray) -> None:
    """Copy value k of ``data`` to position ``to[k]`` of ``out``, for all k at once."""
    if offsets[-1] > offsets[0]:
        target = np.arange(offsets[0], offsets[-1]) + np.repeat(to - offsets[:-1], np.diff(offsets))
        out[target] = data[offsets[0]:offsets[-1]]


def assemble(roles: pa.Array, texts: pa.Array, first_turns: np.ndarray, learned_role: str) -> dict[str, pa.Array]:
    """Format turns; ``first_turns`` are the positions at which a conversation begins.

    Returns per conversation the formatted text and the code-point spans of
    the texts to learn.
    """
    n = len(texts)
    (role_data, role_at), (text_data, text_at) = _bytes_of(escape(roles)), _bytes_of(escape(texts))
    lengths = np.empty((n, 5), np.int64)
    lengths[:, 0::2] = [len(m) for m in MARKS]
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    starts = np.concatenate(([0], np.cumsum(lengths.ravel())))
    out = np.empty(starts[-1], np.uint8)
    begin = starts[:-1].reshape(n, 5)
    for column, mark in zip((0, 2, 4), MARKS):
        out[begin[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _scatter(out, role_data, role_at, begin[:, 1])
    _scatter(out, text_data, text_at, begin[:, 3])

    bounds = np.append(begin[first_turns, 0], starts[-1])
    characters = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    learned = np.flatnonzero(pc.equal(roles, learned_role).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first_turns, learned, "right") - 1
    base = characters[bounds[owner]]
    spans = pa.StructArray.from_arrays(
        [pa.array(characters[begin[learned, 3]] - base), pa.array(characters[begin[learned, 4]] - base)],
        ["start", "end"])
    span_at = np.searchsorted(owner, np.arange(len(first_turns) + 1))
    return {"formatted": pa.StringArray.from_buffers(len(first_turns), pa.py_buffer(bounds.astype(np.int32)),
                                                     pa.py_buffer(out)),
            "loss_spans": pa.ListArray.from_arrays(pa.array(span_at, pa.int32()), spans)}


def _format(learned_role: str, part_turns: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, part_of = None, (None, 0)

        def parts(turns: pa.Table) -> pa.RecordBatch:
            nonlocal part_of
            turns = turns.combine_chunks()
            ids = turns["conv_id"].to_numpy()
            first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
            numbers = [part_of[1] + 1 if k == 0 and ids[0] == part_of[0] else 0 for k in range(len(first))]
            part_of = (ids[-1], numbers[-1])
            made = assemble(turns["role"].chunk(0), turns["text"].chunk(0), first, learned_role)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[first]), pa.array(numbers, pa.int64()), *made.values()],
                ["conv_id", "part", *made])

        for batch in batches:
            turns = pa.Table.from_batches([batch])
            if rest is not None:
                turns = pa.concat_tables([rest, turns])
            if not turns.num_rows:
                continue
            ids = turns["conv_id"].to_numpy()
            complete = int(np.searchsorted(ids, ids[-1]))  # the last conversation may go on in the next batch
            if len(ids) - complete >= part_turns:
                complete = len(ids)
            if complete:
                yield parts(turns.slice(0, complete))
            rest = turns.slice(complete) if complete < len(ids) else None
        if rest is not None:
            yield parts(rest)
    return write


FORMATTED = "conv_id bigint, part bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"


def format_conversations(turns: DataFrame, learned_role: str = "assistant", part_turns: int = 5_000) -> DataFrame:
    """Conversations as formatted text with the spans to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by ``turn`` (null first), ties by role
    and text; repeated rows are turns of their own.  Null roles and texts are
    empty, a null ``conv_id`` is left out, and an empty table gives an empty
    result.  Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``
    (code points of ``formatted``): one row per conversation, or several
    consecutive parts for one that goes on past a batch with more than
    ``part_turns`` turns, so that no conversation has to fit in memory.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(_format(learned_role, part_turns), FORMATTED)


def split_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    opening, middle, closing = (m.decode() for m in MARKS)
    turns = []
    for turn in formatted.split(closing)[:-1]:
        role, _, text = turn.removeprefix(opening).partition(middle)
        turns.append((unescape(role), unescape(text)))
    return turns


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, totals, turn_hash, loss_hash = None, [0, 0, 0], None, None

    def row() -> tuple:
        return current, totals[0], turn_hash.hexdigest(), totals[1], loss_hash.hexdigest(), totals[2]

    for batch in batches:
        done = []
        for conv_id, formatted, spans in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "formatted", "loss_spans"))):
            if conv_id != current:
                if current is not None:
                    done.append(row())
                current, totals, turn_hash, loss_hash = conv_id, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
            for role, text in split_turns(formatted):
                turn_hash.update(f"{role}\n{text}\n".encode())
                totals[0] += 1
            for span in spans:
                text = unescape(formatted[span["start"]:span["end"]])
                loss_hash.update(text.encode())
                totals[1] += len(text)
            totals[2] += len(formatted)
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], DIGESTS)
    if current is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], DIGESTS)


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: what the turns and the loss mask hold, per conversation.

    Parts of a conversation follow each other in a partition, so they are
    hashed one after the other.
    """
    return format_conversations(turns).mapInArrow(
        _digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                 "formatted_chars bigint")
