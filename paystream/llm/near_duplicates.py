"""Near duplicates by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct word shingles.  Its signature holds
``CHUNKS`` chunks of ``WIDTH`` MinHash values, ``b`` = 32 bits each.  If two
signatures differ in fewer than ``CHUNKS * (ERRORS + 1)`` values, then by the
pigeonhole principle some chunk differs in at most ``ERRORS``.  Every choice of
values that may differ is enumerated, and the rest of the chunk becomes a key;
all pairs under that distance share a key.

A family of near copies would share its keys in every combination, so links
are sought in three steps.  First each document meets the first and the previous
one of its key.  Documents that these links connect need no further links to
each other; from then on only documents of different components are compared.
The second step hands on no more pairs than connect the components of a key,
the likeliest first, and the third all that are still open.  Pairs are cut by
parity sketches: the bits in which two sketches differ never outnumber the
shingles in which the sets differ, so no link is lost.  What remains is
confirmed on the full shingle sets.  Keys with many members are cut into blocks,
and a task compares one pair of blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.staging import read_table, stored

SHINGLE_WORDS = 5
CHUNKS, WIDTH, ERRORS = 5, 5, 2
SKETCH_BYTES = 128
#: Linked from this percentage of common shingles.
LEAST_PERCENT = 75
#: Members of one key that a task compares with as many others; keys with more are cut into blocks.
BLOCK_MEMBERS = 8_192
PAIRS_AT_ONCE = 200_000

_random = np.random.default_rng(20240229)


def _odd(n: int) -> np.ndarray:
    return _random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_VALUES, WORD_PLACES, PERMUTATIONS, KEY_PLACES = _odd(256), _odd(SHINGLE_WORDS), _odd(CHUNKS * WIDTH), _odd(WIDTH)
BASE = int(_odd(1)[0])
GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
KEPT_VALUES = [list(kept) for kept in itertools.combinations(range(WIDTH), WIDTH - ERRORS)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Shingler:
    """Hashes of the word shingles of a text, whole arrays at a time."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            n = max(n, 1 << 16, 2 * len(self.powers))
            one = np.ones(1, np.uint64)
            self.powers, self.inverses = (np.cumprod(np.append(one, np.full(n, b, np.uint64)), dtype=np.uint64)
                                          for b in (BASE, pow(BASE, -1, 1 << 64)))

    def words(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the words, with A-Z as a-z, and the bytes at which they begin and end."""
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
        inside = np.concatenate(([False], ~GAPS[raw], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self._grow(len(raw))
        start, end = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * self.powers[:len(raw)], dtype=np.uint64)))
        return mix((sums[end] - sums[start]) * self.inverses[start]), start, end

    def shingles(self, text: str | None) -> np.ndarray:
        """Distinct shingle hashes, sorted; a shorter text is one shingle, one without words has none."""
        words, _, _ = self.words(text)
        if not len(words):
            return np.zeros(0, np.uint64)
        n = min(SHINGLE_WORDS, len(words))
        hashes = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            hashes += words[k:len(words) - n + 1 + k] * WORD_PLACES[k]
        return np.unique(mix(hashes))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values, 32 bits each."""
    least = np.concatenate([mix(part[:, None] * PERMUTATIONS).min(0)[None]
                            for part in np.array_split(shingles, len(shingles) // 20_000 + 1)]).min(0)
    return (least >> np.uint64(20)).astype(np.uint32)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit per hash slot: whether an odd number of shingles falls there."""
    slots = (shingles >> np.uint64(7)) % np.uint64(SKETCH_BYTES * 8)
    return np.packbits((np.bincount(slots.astype(np.int64), minlength=SKETCH_BYTES * 8) & 1).astype(np.uint8))


def signature_keys(signatures: np.ndarray) -> np.ndarray:
    """A row of keys per signature: each chunk with each choice of values that may differ left out."""
    chunks = signatures.astype(np.uint64).reshape(len(signatures), CHUNKS, WIDTH)
    keys = [mix((chunks[:, c, kept] * KEY_PLACES[:len(kept)]).sum(1, dtype=np.uint64) + np.uint64(c * len(KEPT_VALUES) + k))
            for c in range(CHUNKS) for k, kept in enumerate(KEPT_VALUES)]
    return np.stack(keys, axis=1).view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        rows: dict[str, list] = {"n_shingles": [], "digest": [], "signature": [], "sketch": []}
        for text in batch.column("text"):
            found = shingler.shingles(text.as_py())
            rows["n_shingles"].append(len(found))
            same = [int(mix(found * m).sum(dtype=np.uint64)) for m in PERMUTATIONS[:2]]
            rows["digest"].append(np.array(same, np.uint64).tobytes() if len(found) else None)
            rows["signature"].append(signature(found).tobytes() if len(found) else None)
            rows["sketch"].append(sketch(found).tobytes() if len(found) else None)
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(v, k) for v, k in zip(rows.values(), kinds))],
                                         ["doc_id", *rows])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            table = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
            keys = signature_keys(table.reshape(batch.num_rows, -1))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(batch.column("rep").to_numpy(), keys.shape[1]))],
                                             ["key", "rep"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key occurs more than once, from rows sorted by ``key``."""
    last, known = None, False  # the row that the next batch may go on from, and whether its key has occurred before
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        keys = table["key"].to_numpy()
        same = keys[1:] == keys[:-1]
        kept = np.concatenate(([known], same)) | np.concatenate((same, [False]))
        known = bool(kept[-1])
        kept[-1] = False
        last = batch.slice(batch.num_rows - 1)
        yield from table.filter(pa.array(kept)).combine_chunks().to_batches()
    if known:
        yield last


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``block``, regrouped so that no block is cut between two tables."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch.column("block").to_numpy()
        if rest and blocks[0] != rest[-1].column("block")[-1].as_py():
            yield pa.Table.from_batches(rest)
            rest = []
        last = int(np.searchsorted(blocks, blocks[-1]))
        if last:
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def least_differences(a: np.ndarray, b: np.ndarray, sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A lower bound of the shingles in which the pairs (a, b) differ; the highest number if they can't be linked."""
    differing = np.bitwise_count(sketches[a] ^ sketches[b]).sum(-1, dtype=np.int64)
    least = np.maximum(differing, np.abs(sizes[a] - sizes[b]))
    fits = (100 + LEAST_PERCENT) * least <= (100 - LEAST_PERCENT) * (sizes[a] + sizes[b])
    return np.where(fits, least, np.iinfo(np.int64).max)


def at_lowest_shared_key(a: np.ndarray, b: np.ndarray, keys: np.ndarray, all_keys: np.ndarray) -> np.ndarray:
    """Whether the pairs stand at the lowest key that both signatures have, so that each pair comes up once."""
    highest = np.iinfo(np.int64).max
    out = np.zeros(len(a), bool)
    for at in range(0, len(a), 50_000):
        one, other = all_keys[a[at:at + 50_000]], all_keys[b[at:at + 50_000]]
        out[at:at + 50_000] = np.where(one == other, one, highest).min(1) == keys[a[at:at + 50_000]]
    return out


def spanning(one: np.ndarray, other: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest pairs of components that connect all that the pairs connect.

    Also gives the components that occur, sorted, and the one that each is now part of.
    """
    order = np.argsort(cost, kind="stable")
    names, places = np.unique(np.concatenate((one[order], other[order])), return_inverse=True)
    parent = list(range(len(names)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    kept = []
    for n, (a, b) in enumerate(zip(places[:len(one)].tolist(), places[len(one):].tolist())):
        a, b = root(a), root(b)
        if a != b:
            parent[a] = b
            kept.append(n)
    return order[kept], names, names[[root(k) for k in range(len(names))]]


class Members:
    """Members of some blocks as arrays, a row each."""

    def __init__(self, table: pa.Table):
        self.block, self.key, self.rep, self.component, self.size = (
            table[n].to_numpy() for n in ("block", "key", "rep", "component", "n_shingles"))
        self.component = self.component.copy()
        self.asks, self.once = (np.array(table[n]) for n in ("asks", "once"))
        self.sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(self.key), -1)
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32)
        self.all_keys = signature_keys(signatures.reshape(len(self.key), -1))


def first_and_previous(start: int, end: int, m: Members) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each member of a block with the first one and with the one before it."""
    later = np.arange(start + 1, end)
    yield np.full(len(later), start), later
    yield later[1:] - 1, later[1:]


def across_components(start: int, end: int, m: Members) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each member that asks with those of other components that don't, a bounded number at a time."""
    asks = m.asks[start:end]
    one, other = start + np.flatnonzero(asks), start + np.flatnonzero(~asks)
    step = max(1, PAIRS_AT_ONCE // max(1, len(other)))
    for at in range(0, len(one), step):
        part = one[at:at + step, None]
        a, b = np.nonzero((m.component[part] != m.component[other]) & (m.once[other] | (m.rep[part] < m.rep[other])))
        yield part[a, 0], other[b]


def _pairs(choose: Callable, connecting: bool):
    """Pairs that ``choose`` finds in each block and that can be linked; if ``connecting``, no more than connect its components."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            m = Members(table)
            cuts = np.flatnonzero(np.concatenate(([True], m.block[1:] != m.block[:-1], [True])))
            found: set[tuple[int, int]] = set()
            held_a, held_b, held = [], [], 0

            def judge() -> None:
                nonlocal held
                if held:
                    a, b = np.concatenate(held_a), np.concatenate(held_b)
                    least = least_differences(a, b, m.sketch, m.size)
                    fits = least < np.iinfo(np.int64).max
                    a, b, least = a[fits], b[fits], least[fits]
                    once = at_lowest_shared_key(a, b, m.key, m.all_keys)
                    a, b, least = a[once], b[once], least[once]
                    if connecting and len(a):
                        kept, names, now = spanning(m.component[a], m.component[b], least)
                        a, b = a[kept], b[kept]
                        at = np.minimum(np.searchsorted(names, m.component), len(names) - 1)
                        m.component = np.where(names[at] == m.component, now[at], m.component)
                    one, other = m.rep[a], m.rep[b]
                    found.update(zip(np.minimum(one, other).tolist(), np.maximum(one, other).tolist()))
                held_a.clear(), held_b.clear()
                held = 0

            for start, end in zip(cuts, cuts[1:]):
                for a, b in choose(start, end, m):
                    held_a.append(a), held_b.append(b)
                    held += len(a)
                    if held >= PAIRS_AT_ONCE:
                        judge()
            judge()
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return pairs


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        sets = [shingler.shingles(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("rep"), pa.array(sets, pa.binary())], ["rep", "shingles"])


def linked(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two shingle sets have enough in common."""
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= LEAST_PERCENT * (len(one) + len(other) - common)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sure = [linked(np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64))
                for one, other in zip(batch.column("one"), batch.column("other"))]
        yield batch.select(["a", "b"]).filter(pa.array(sure, pa.bool_()))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (``a``, ``b``): ``node`` and its smallest reachable ``component``.

    Alternates two steps until nothing changes: every node hands the smallest
    of its neighbours to its larger neighbours, then to its smaller ones.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("least"), F.col("node")))
        lowest = both.groupBy("node").agg(F.min("least").alias("low")).select(
            F.col("node").alias("of"), F.least("low", "node").alias("low"))
        large = (both.where("least > node").join(lowest, F.col("node") == F.col("of"))
                 .select(F.col("least").alias("node"), F.col("low").alias("least")).distinct())
        low = large.groupBy("node").agg(F.min("least").alias("low")).select(F.col("node").alias("of"), "low")
        joined = large.join(low, F.col("node") == F.col("of"))
        small = (joined.select(F.col("least").alias("node"), F.col("low").alias("least"))
                 .union(low.select(F.col("of").alias("node"), F.col("low").alias("least")))
                 .where("node <> least").distinct())
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("least").alias("component"))
        before = state


def in_blocks(shared: DataFrame, most: int) -> DataFrame:
    """The members of each key in blocks of about ``most``, each in a component of its own."""
    large = (shared.groupBy(F.col("key").alias("of")).count().where(F.col("count") > most)
             .select("of", F.ceil(F.col("count") / most).alias("parts")))
    part = F.pmod(F.xxhash64("rep"), F.coalesce("parts", F.lit(1)))
    return shared.join(large, F.col("key") == F.col("of"), "left").select(
        F.xxhash64("key", part).alias("block"), "key", "rep", F.col("rep").alias("component"),
        F.lit(False).alias("asks"), F.lit(False).alias("once"))


def between_components(shared: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """Blocks in which members of different components of a key meet.

    All members outside the key's largest component ask all its members.  Both
    sides are cut into parts of about ``most``, and every part of one meets every
    part of the other in a block.  Keys of a single component are left out.
    """
    members = shared.join(known, F.col("rep") == F.col("node"), "left").select(
        "key", "rep", F.coalesce("component", "rep").alias("component"))
    sizes = members.groupBy(F.col("key").alias("of"), "component").count()
    keys = (sizes.groupBy("of").agg(F.max(F.struct("count", "component")).alias("largest"), F.sum("count").alias("n"),
                                    F.count("*").alias("components")).where("components > 1")
            .select("of", F.col("largest.component").alias("main"), F.ceil(F.col("n") / most).alias("parts"),
                    F.ceil((F.col("n") - F.col("largest.count")) / most).alias("asking_parts")))
    met = members.join(keys, F.col("key") == F.col("of"))

    def side(rows: DataFrame, own: str, others: str, asks: bool) -> DataFrame:
        mine, theirs = F.pmod(F.xxhash64("rep"), F.col(own)), F.col("with")
        order = (theirs, mine) if asks else (mine, theirs)
        return rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1))).select(
            F.xxhash64("key", *order).alias("block"), "key", "rep", "component", F.lit(asks).alias("asks"),
            (F.col("component") == F.col("main")).alias("once"))

    return side(met, "parts", "asking_parts", False).union(
        side(met.where("component <> main"), "asking_parts", "parts", True))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """For every document, the family of near copies that it belongs to.

    Documents are linked when at least ``LEAST_PERCENT`` percent of their
    shingles are common.  Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links reach, its own included) and ``kept`` (it is
    that document), one row per input row.  Texts without words, null ones
    included, have no shingles and no links.  Repeated rows belong together;
    rows without an id follow the texts equal to theirs.  Extra columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    profiles = stored(rows.mapInArrow(
        _profile, "doc_id bigint, n_shingles bigint, digest binary, signature binary, sketch binary"), "profiles")
    # Equal sets are linked as they are; their smallest id stands for all of them.
    sets = stored(profiles.where("digest is not null and doc_id is not null").groupBy("digest", "n_shingles", "signature", "sketch")
                  .agg(F.min("doc_id").alias("rep")), "shingle_sets")
    keyed = sets.select("rep", "signature").mapInArrow(_keys, "key bigint, rep bigint")
    shared = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_shared, "key bigint, rep bigint"),
                    "shared_keys")
    wanted = shared.select(F.col("rep").alias("wanted")).distinct()
    shingles = stored(rows.withColumnRenamed("doc_id", "rep").join(wanted, F.col("rep") == F.col("wanted"), "left_semi")
                      .dropDuplicates(["rep"]).mapInArrow(_sets, "rep bigint, shingles binary"), "shingles")

    facts = sets.select(F.col("rep").alias("member"), "n_shingles", "signature", "sketch")

    def confirmed(members: DataFrame, choose: Callable, connecting: bool = False) -> DataFrame:
        pairs = (members.join(facts, F.col("rep") == F.col("member")).drop("member")
                 .repartition("block").sortWithinPartitions("block", "rep")
                 .mapInArrow(_pairs(choose, connecting), "a bigint, b bigint").distinct())
        one = shingles.select(F.col("rep").alias("a"), F.col("shingles").alias("one"))
        other = shingles.select(F.col("rep").alias("b"), F.col("shingles").alias("other"))
        return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(_confirm, "a bigint, b bigint")

    known = components(confirmed(in_blocks(shared, block_members), first_and_previous))
    for connecting in (True, False):
        links = confirmed(between_components(shared, known, block_members), across_components, connecting)
        known = components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    families = (sets.select(F.col("digest").alias("set"), "rep").join(known, F.col("rep") == F.col("node"), "left")
             .select("set", F.coalesce("component", "rep").alias("family")))
    return profiles.join(families, F.col("digest") == F.col("set"), "left").select(
        "doc_id", "n_shingles", F.coalesce("family", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each family, the one with the smallest id; all columns pass through.

    Documents without an id stay.
    """
    dropped = near_duplicates(docs, text, doc_id).where("not kept").select(F.col("doc_id").alias("dropped_doc"))
    return docs.join(dropped, docs[doc_id] == dropped["dropped_doc"], "left_anti")


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates in the table ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
