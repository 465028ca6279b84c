"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

Every byte prefix of a piece has exactly one valid last token: the token that
ends its encoding.  A token is valid after another when merging the bytes of
both gives back just these two.  So the encoding of a piece follows from a
table of last tokens, filled from left to right; an append only extends the
table, and an edit only refills it until it agrees with the old table again.

Texts are split by ``PATTERN`` first, each match is encoded on its own, and
the encoding of a match is remembered by its worker.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.staging import read_table, small_batches

#: The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered pieces, and token pairs, per worker process.  Pairs are all forgotten when full; of
#: the pieces, as many older ones stay until the next time.
REMEMBERED = 200_000
#: Bytes at the start of a piece whose table is remembered for other pieces.
SHARED_START = 5
#: Above all ranks.
UNRANKED = 1 << 40


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Followers(dict):
    """Whether a token may come directly after ``left``, or first when ``left`` is None; worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary, left: int | None):
        super().__init__()
        self.vocabulary = vocabulary
        self.left = left

    def __missing__(self, right: int) -> bool:
        self.vocabulary.remember_pair()
        known = self[right] = self.left is None or self.vocabulary.stay_apart(self.left, right)
        return known


class Vocabulary(dict):
    """Ranks of a tokenizer, and the ``Followers`` of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self._pairs = 0

    def __missing__(self, left: int | None) -> Followers:
        known = self[left] = Followers(self, left)
        return known

    def remember_pair(self) -> None:
        """Counts one more token pair, and forgets all of them when there are too many."""
        if self._pairs >= REMEMBERED:
            self.clear()
            self._pairs = 0
        self._pairs += 1

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge gives ``token``; a single byte is both of its halves."""
        known = self._halves.get(token)
        if known is None:
            data = self.tokens[token]
            parts = [data[k:k + 1] for k in range(len(data))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, UNRANKED), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self._halves[token] = self.ranks[parts[0]], self.ranks[parts[-1]]
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives back just these two.

        Takes back the merges next to the border, the latest first.  None of
        them may have come after a merge across the border was possible.
        """
        limit = UNRANKED
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], UNRANKED) < limit:
                return False
            inner, outer = self.halves(left)[1], self.halves(right)[0]
            if inner == left and outer == right:
                return True
            if outer == right or inner != left and left > right:
                limit, left = left, inner
            else:
                limit, right = right + 1, outer


class PrefixTable:
    """A piece of text with the valid last token of each of its prefixes.

    ``last`` has those of the first prefixes, where they are known.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"", last: Sequence[int | None] = (None,)):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [*last]
        self.append(data)

    def _fill(self, stop: int) -> None:
        """Add the last tokens of all prefixes up to ``stop``.

        Each has only one, so the search may go in any order: mostly it is the
        last token found, longer by one byte, or else a short one.
        """
        data, last, rank, followers = self.data, self.last, self.vocabulary.ranks.get, self.vocabulary
        start = len(last) - 1
        for end in range(len(last), stop + 1):
            token = rank(data[start:end])
            if token is None or not followers[last[start]][token]:
                for start in range(end - 1, max(0, end - followers.longest) - 1, -1):
                    token = rank(data[start:end])
                    if token is not None and followers[last[start]][token]:
                        break
                else:
                    raise ValueError("the vocabulary lacks a single byte")
            last.append(token)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the table so far stays."""
        self.data += more
        self._fill(len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``end``; returns how many prefixes were worked out again.

        A last token depends on the ``longest`` bytes and last tokens before
        it.  Once that many agree with the old table, so does all the rest.
        """
        old, moved = self.last, start + len(new) - end
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start + 1]
        agree = 0
        for at in range(start + 1, len(self.data) + 1):
            if agree >= self.vocabulary.longest:
                self.last += old[at - moved:]
                return at - start - 1
            self._fill(at)
            agree = agree + 1 if at > start + len(new) and self.last[at] == old[at - moved] else 0
        return len(self.data) - start

    def tokens(self) -> list[int]:
        """The encoding: last tokens from the end backwards."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class PieceEncodings(dict):
    """Ids of text pieces as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}
        self.starts: dict[bytes, list[int | None]] = {}

    def encode(self, data: bytes) -> bytes:
        """The ids of one piece."""
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            return struct.pack("<I", whole)
        start = data[:SHARED_START]
        last = self.starts.get(start)
        if last is None:
            last = self.starts[start] = PrefixTable(self.vocabulary, start).last
        ids = PrefixTable(self.vocabulary, data, last).tokens()
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = self.encode(piece.encode("utf-8"))
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
                self.starts.clear()
            self[piece] = packed
        return packed


def _encode(shared, text: str, pattern: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "encodings" not in state:  # once for each worker process
            state["encodings"] = PieceEncodings(Vocabulary(state["ranks"]))
        encodings, split = state["encodings"], regex.compile(pattern).findall
        for batch in small_batches(batches):
            ids = [b"".join(map(encodings.__getitem__, split(value.as_py() or ""))) for value in batch.column(text)]
            rest = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(ids, pa.binary())],
                                             [*rest, "ids"])
    return encode


def _decode(shared):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "tokens" not in state:
            state["tokens"] = np.full(max(state["ranks"].values()) + 1, None)
            for token, rank in state["ranks"].items():
                state["tokens"][rank] = token
        tokens = state["tokens"]
        for batch in small_batches(batches):
            data = [None if ids is None else b"".join(tokens[np.frombuffer(ids, "<u4")].tolist())
                    for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())],
                                             [*batch.schema.names, "decoded"])
    return decode


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def encode_texts(texts: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``texts`` with the column ``text`` replaced by ``ids``, its tokens.

    ``ids`` is binary: little-endian unsigned 32-bit integers, the form in
    which token files are stored.  Null and empty texts have no tokens.
    Strings of special tokens are ordinary text.  Other columns pass through;
    one named ``ids`` is replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast({"ranks": ranks})
    rows = texts.drop("ids") if text != "ids" else texts
    rest = rows.drop(text)
    return rows.mapInArrow(_encode(shared, text, pattern), ", ".join(filter(None, [_ddl(rest), "ids binary"])))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for (null for null ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast({"ranks": ranks})
    rows = encoded.drop("decoded")
    return rows.mapInArrow(_decode(shared), f"{_ddl(rows)}, decoded binary")


def default_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks in ``path``, by default those of the 50k vocabulary in the folder ``TOKENIZER_DIR``."""
    return load_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with its column ``text`` replaced by ``ids``."""
    return encode_texts(docs, default_ranks(ranks_path))


def tokenize_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode the texts of ``docs``; digests of both, and the number of tokens, per row."""
    ranks = default_ranks(ranks_path)
    both = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks), ranks)
    return both.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the table ``documents``."""
    return tokenize_documents(read_table(spark, folder, "documents"))
