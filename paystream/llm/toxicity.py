"""Toxicity from the nearest labelled examples, by exact TF-IDF cosine.

The terms are all words and word stems of the labelled examples, as 64-bit
hashes; stems reach forms of a word that no example has.  Every document
becomes a TF-IDF vector over them, with document frequencies counted over the
whole corpus.  A smooth factor raises the weight of a term with the share of
toxic examples among those that have it, so a few telling words outweigh a
long ordinary text.

The nearest examples come from a block-max inverted index.  Similar examples
stand side by side in blocks, and every posting list keeps the largest weight
in each block.  The terms that most examples have are multiplied out for all
examples at once; block maxima then bound what the other terms can add, and
their postings are read only in blocks that can still hold one of the nearest.
The labels of the ``neighbours`` nearest vote, weighted by cosine, and these
examples are returned as evidence.

The index is built from a bounded sample of labelled rows and is broadcast;
its size does not grow with the corpus.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.decontamination import GAPS
from paystream.llm.near_duplicates import BYTE_VALUES, Shingler, mix
from paystream.llm.quality_ranking import held_out, training_labels
from paystream.llm.staging import read_table, stored

#: Letters of the stems that count as terms beside the whole word.
STEMS = range(3, 8)
#: Examples at the base rate that are added to those of a term before its toxic share is taken.
PRIOR_ROWS = 5
#: Power of the toxic share, as a multiple of the base rate, in the weight of a term.
LABEL_POWER = 3
#: Documents that are hashed or compared at a time.
COMPARED = 256
#: Examples in a block of the index.
BLOCK = 128


class TermHasher(Shingler):
    """Hashes of the words and stems of texts, whole arrays at a time."""

    def distinct_words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words of ``texts`` and where they stand.

        Returns the terms of each distinct word in a row (the word, then its
        stems, 0 where it is no longer than the stem) and, for every word of
        the texts, the number of its text and of its row.
        """
        encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        raw = np.frombuffer(b" ".join(encoded).translate(GAPS), np.uint8)
        inside = np.concatenate(([False], raw != 32, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), start, "right")
        self._grow(len(raw) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * self.powers[:len(raw)], dtype=np.uint64)))
        _, sample, row = np.unique((sums[end] - sums[start]) * self.inverses[start], return_index=True, return_inverse=True)
        in_order = np.argsort(sample)
        start, end, row = start[sample[in_order]], end[sample[in_order]], np.argsort(in_order)[row]
        letters = np.flatnonzero((raw & 0xC0) != 0x80)
        first = np.searchsorted(letters, start)
        size = np.searchsorted(letters, end) - first
        terms = np.zeros((len(start), 1 + len(STEMS)), np.uint64)
        terms[:, 0] = mix((sums[end] - sums[start]) * self.inverses[start])
        for column, n in enumerate(STEMS, 1):
            longer = size > n
            at = start[longer]
            # One more than the same letters as a whole word: a stem is a term of its own.
            terms[longer, column] = mix((sums[letters[first[longer] + n]] - sums[at]) * self.inverses[at] + np.uint64(1))
        return terms, text, row

    def terms(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The distinct terms of one text, sorted, and how often it has each."""
        terms, _, row = self.distinct_words([text])
        found = terms[row]
        return np.unique(found[found != 0], return_counts=True)

    def places(self, texts: list[str | None], known: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the places of its terms in ``known`` (sorted), and how often it has each."""
        if not len(known):
            return [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(texts)
        terms, text, row = self.distinct_words(texts)
        place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
        place[(known[place] != terms) | (terms == 0)] = -1
        found = place[row]
        keys, counts = np.unique((found + text[:, None] * len(known))[found >= 0], return_counts=True)
        cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * len(known))
        return [(keys[a:b] - n * len(known), counts[a:b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def packed(terms: np.ndarray, counts: np.ndarray) -> bytes:
    """A vector as gaps and counts, which compress well."""
    return np.concatenate((np.diff(terms, prepend=0), counts)).astype(np.int32).tobytes()


def unpacked(vector: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, counts = np.frombuffer(vector, np.int32).reshape(2, -1)
    return np.cumsum(gaps), counts


def _hash_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = TermHasher()
    for batch in batches:
        found = [hasher.terms(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array([t.tobytes() for t, _ in found], pa.binary()),
             pa.array([c.astype(np.int32).tobytes() for _, c in found], pa.binary())], ["doc_id", "label", "terms", "counts"])


def _place_terms(vocabulary):
    """Each text as a packed vector over the places of its terms in the sorted vocabulary.

    The last row of a task has ``frequency`` instead: in how many of the
    task's texts each term occurs.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = TermHasher(), vocabulary.value
        frequency = np.zeros(len(known), np.int32)

        def rows(ids: pa.Array, vectors: list[bytes | None], frequencies: list[bytes | None]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([ids, pa.array(vectors, pa.binary()), pa.array(frequencies, pa.binary())],
                                              ["doc_id", "vector", "frequency"])

        for whole in batches:
            for start in range(0, whole.num_rows, COMPARED):
                batch = whole.slice(start, COMPARED)
                found = hasher.places(batch.column("text").to_pylist(), known)
                frequency += np.bincount(np.concatenate([places for places, _ in found]), minlength=len(known)).astype(np.int32)
                yield rows(batch.column("doc_id"), [packed(*vector) for vector in found], [None] * len(found))
        yield rows(pa.array([None], pa.int64()), [None], [frequency.tobytes()])
    return place


def _add_frequencies(size: int):
    """The sum of the ``frequency`` rows of a task, one row for each of ``size`` terms that occurs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(size, np.int64)
        for batch in batches:
            for frequency in batch.column("frequency"):
                rows += np.frombuffer(frequency.as_py(), np.int32)
        there = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(rows[there])], ["term", "rows"])
    return add


def label_factor(places: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Weight of each of ``size`` terms by the labels of its examples; ``places`` and ``toxic`` are one per posting."""
    rows, base = np.bincount(places, minlength=size), toxic.mean() if len(toxic) else 0
    if not base:
        return np.ones(size)
    return ((np.bincount(places, toxic, size) + PRIOR_ROWS * base) / (rows + PRIOR_ROWS) / base) ** LABEL_POWER


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def similar_together(rows: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """``rows`` cut into blocks, by halving them again and again along their main direction."""
    if len(rows) <= BLOCK:
        return [rows]
    centred = vectors[rows] - vectors[rows].mean(0)
    direction = centred[0]
    for _ in range(6):
        direction = centred.T @ (centred @ direction)
        direction = direction / (np.linalg.norm(direction) + 1e-30)
    rows = rows[np.argsort(centred @ direction, kind="stable")]
    half = (len(rows) // BLOCK + 1) // 2 * BLOCK
    return similar_together(rows[:half], vectors) + similar_together(rows[half:], vectors)


class ExampleIndex:
    """Block-max inverted index of labelled TF-IDF vectors; equal vectors share an entry."""

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]], idf: np.ndarray, common: int = 3_000):
        """``examples`` are (id, label, places of terms, counts); ``idf`` has the weight of every term.

        The ``common`` most frequent terms are multiplied out for all entries.
        """
        self.idf = idf
        self.base_rate = float(np.mean([label for _, label, *_ in examples])) if examples else 0.0
        entries: dict[bytes, list] = {}
        for doc_id, label, terms, counts in sorted(examples, key=lambda e: e[0]):
            entry = entries.setdefault(packed(terms, counts), [0, 0, doc_id])
            entry[0] += label
            entry[1] += 1
        self.without_terms = entries.pop(b"", [0, 0, None])
        vectors = [unpacked(v) for v in entries]
        term = np.concatenate([t for t, _ in vectors] or [np.zeros(0, np.int64)])
        weight = np.concatenate([self.weights(*v) for v in vectors] or [np.zeros(0)]).astype(np.float32)
        entry = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])

        often = np.argsort(-np.bincount(term, minlength=len(idf)), kind="stable")[:common]
        self.column = np.full(len(idf), -1, np.int32)
        self.column[often] = np.arange(len(often))
        dense = self.column[term] >= 0
        table = np.zeros((len(vectors), len(often)), np.float32)
        table[entry[dense], self.column[term[dense]]] = weight[dense]
        order = np.concatenate(similar_together(np.arange(len(vectors)), table))
        self.table = table[order].T
        self.toxic, self.rows, self.ids = (np.array([e[k] for e in entries.values()], np.int64)[order] for k in range(3))

        # Postings of the other terms, in runs of one term and block each.
        term, weight, entry = term[~dense], weight[~dense], np.argsort(order)[entry[~dense]]
        by_term = np.lexsort((entry, term))
        term, self.weight, self.entry = term[by_term], weight[by_term], entry[by_term].astype(np.int32)
        block = self.entry // BLOCK
        starts = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.runs = np.searchsorted(term[starts], np.arange(len(idf) + 1))
        self.block, self.postings = block[starts], np.append(starts, len(term))
        self.most = np.maximum.reduceat(self.weight, starts) if len(starts) else self.weight

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of unit length."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.linalg.norm(weights)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Cosines and entries of the ``k`` nearest to each vector, none at cosine 0; ties by id."""
        queries, others = np.zeros((len(vectors), len(self.table)), np.float32), []
        for query, (terms, counts) in zip(queries, vectors):
            weights, column = self.weights(terms, counts).astype(np.float32), self.column[terms]
            dense = column >= 0
            query[column[dense]] = weights[dense]
            others.append((terms[~dense], weights[~dense]))
        return [self._largest(self._complete(cosines, *other, k), k) for cosines, other in zip(queries @ self.table, others)]

    def _complete(self, cosines: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Add the postings of ``terms`` in every block that can hold one of the ``k`` largest."""
        if not len(cosines) or not len(terms):
            return cosines
        starts, ends = self.runs[terms], self.runs[terms + 1]
        runs, weights = ranges(starts, ends), np.repeat(weights, ends - starts)
        block = self.block[runs]
        bound = np.maximum.reduceat(cosines, np.arange(0, len(cosines), BLOCK))
        bound = bound + np.bincount(block, self.most[runs] * weights, len(bound))
        # The most promising blocks first: their cosines close most of the others.
        first = np.zeros(len(bound), bool)
        first[np.argsort(-bound)[:k // BLOCK + 2]] = True
        for rest in (False, True):
            least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
            blocks = (bound >= least - 1e-5) & ~first if rest else first
            read = np.flatnonzero(blocks[block])
            starts, ends = self.postings[runs[read]], self.postings[runs[read] + 1]
            at = ranges(starts, ends)
            cosines = cosines + np.bincount(self.entry[at], self.weight[at] * np.repeat(weights[read], ends - starts), len(cosines))
        return cosines

    def _largest(self, cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        least = np.partition(cosines, -k)[-k] - 1e-6 if len(cosines) > k else 0.0
        found = np.flatnonzero((cosines >= least) & (cosines > 0))
        best = found[np.lexsort((self.ids[found], -cosines[found].round(6)))][:k]
        return cosines[best], best

    def scores(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[float, list[int]]]:
        """Share of toxic votes, smoothed by one vote at the base rate, and the ids that voted."""
        toxic, rows, _ = self.without_terms
        out: list[tuple[float, list[int]]] = [((toxic + self.base_rate) / (rows + 1), [])] * len(vectors)
        compared = [n for n, (terms, _) in enumerate(vectors) if len(terms)]
        for n, (cosines, entries) in zip(compared, self.nearest([vectors[n] for n in compared], k)):
            votes = (cosines * self.rows[entries]).sum() + 1
            out[n] = float(((cosines * self.toxic[entries]).sum() + self.base_rate) / votes), self.ids[entries].tolist()
        return out


def _score(index_bytes, neighbours: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pickle.loads(index_bytes.value)
        for whole in batches:
            for start in range(0, whole.num_rows, COMPARED):
                batch = whole.slice(start, COMPARED)
                scored = index.scores([unpacked(v.as_py()) for v in batch.column("vector")], neighbours)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()),
                     pa.array([e for _, e in scored], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])
    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   neighbours: int = 15, sample_rows: int = 3_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``evidence`` (nearest examples) per row.

    ``labels`` has ``doc_id`` and ``label`` (0, 1 or null: left out); at most
    ``sample_rows`` of them are used, picked by a hash of the id.  A text
    without any term of the examples, such as a null or empty one, gets the
    share of toxic examples among those without terms.  Without any label
    every score is 0.  Repeated rows are scored alike, one result each; an
    empty table gives an empty result.  Extra columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    sample = stored(labels.where("label is not null").select(F.col("doc_id").alias("labelled"),
                                                             F.col("label").cast("int").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "toxicity_sample")
    found = (rows.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("doc_id", "label", "text")
             .mapInArrow(_hash_examples, "doc_id bigint, label int, terms binary, counts binary").toArrow())
    ids, toxic = found["doc_id"].to_pylist(), found["label"].to_pylist()
    hashes = [np.frombuffer(t.as_py(), np.uint64) for t in found["terms"]]
    counts = [np.frombuffer(c.as_py(), np.int32) for c in found["counts"]]
    del found
    terms = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    places = [np.searchsorted(terms, h) for h in hashes]
    del hashes

    placed = stored(rows.mapInArrow(_place_terms(context.broadcast(terms)), "doc_id bigint, vector binary, frequency binary"),
                    "toxicity_terms")
    vectors = placed.where("frequency is null").select("doc_id", "vector")
    counted = (placed.where("frequency is not null").select("frequency")
               .mapInArrow(_add_frequencies(len(terms)), "term bigint, rows bigint")
               .groupBy("term").agg(F.sum("rows").alias("rows")).toArrow())
    frequency = np.zeros(len(terms))
    frequency[counted["term"].to_numpy()] = counted["rows"].to_numpy()
    idf = np.log((1 + vectors.count()) / (1 + frequency)) + 1
    if places:
        idf *= label_factor(np.concatenate(places), np.repeat(toxic, [len(p) for p in places]), len(terms))
    index = ExampleIndex(list(zip(ids, toxic, places, counts)), idf)
    # Pickled with its class, so workers need no copy of this package.
    scoring = _score(context.broadcast(cloudpickle.dumps(index)), neighbours)
    return vectors.mapInArrow(scoring, "doc_id bigint, score double, evidence array<bigint>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the table ``documents``, learned from ``labels.toxic``."""
    labels = training_labels(read_table(spark, folder, "labels"), "toxic")
    scores = score_toxicity(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
