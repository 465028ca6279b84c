"""Document quality from preference pairs (Bradley-Terry).

A document's strength is a weighted sum of features of its whole text.  Of a
pair of labelled documents the better one should win with probability
``sigmoid(strength difference)``, so the weights follow from a logistic loss on
feature differences.  The threshold rejects as many of the labelled documents as
are marked as poor.  Scores are placed so that this threshold stands at
``ACCEPTED_FROM``.

Features are worked out once for every document and kept in the shared folder.
Every labelled document takes part in the fit and in the threshold, which both run on
Spark; only weights and counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.staging import read_table, stored
from paystream.operators.ordered import running_aggregates

#: Documents with this score or more are good enough.
ACCEPTED_FROM = 0.3
#: Labelled documents that one task puts in order.
ROWS_PER_RANGE = 100_000
#: Characters whose shares of a text are features, one group each.
GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n",
          b".,;:", b"!?", b"|", b"#$%&*", b"()[]{}<>\\/=_~^@+-", b"'\"`", bytes(range(128, 256)))
_GROUP_OF = np.zeros((256, len(GROUPS)))
for _k, _group in enumerate(GROUPS):
    _GROUP_OF[list(_group), _k] = 1.0


def text_features(text: str) -> list[float]:
    """Features of a whole text; all of them are 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * (len(GROUPS) + 7)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.bincount(raw, minlength=256) @ _GROUP_OF / len(raw)
    lines = [line for line in text.split("\n") if line]
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    return [*np.sqrt(shares).tolist(), 1.0, np.log1p(len(words)) / 10, len(text) / len(words) / 10,
            distinct / len(words), np.log1p(distinct) / np.log1p(len(words)), pairs / max(1, len(words) - 1),
            len(set(lines)) / max(1, len(lines))]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [text_features(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made, pa.list_(pa.float32()))],
                                         ["doc_id", "features"])


def document_features(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``features`` of every row, kept in the shared folder."""
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(_features, "doc_id bigint, features array<float>"), "features")


def preference_pairs(labelled: DataFrame, n_good: int, n_poor: int, pairs_each: int = 20) -> DataFrame:
    """Pairs of a good and a poor document: their ``difference`` in features, and ``won`` (1 if the first is the good one).

    ``labelled`` has ``features`` and ``good``.  Every document is in a pair, and those of the
    rarer label are in ``pairs_each`` or more.
    """
    # Hashes are spread evenly, so ranges of one width hold about as many documents each.
    width = 2 ** 64 / -(-(n_good + n_poor) // ROWS_PER_RANGE)
    mixed = labelled.withColumn("at", F.xxhash64("doc_id", "features"))
    numbered = running_aggregates(mixed, ["good"], ["at"], {"nth": ("count", "at")}, F.col("at"), width)
    rarer = n_good <= n_poor
    few, many = min(n_good, n_poor), max(n_good, n_poor)
    rounds = -(-few * pairs_each // many)
    one = numbered.where(F.col("good") != rarer).select(
        F.col("features").alias("one"), F.explode(F.sequence(F.col("nth"), F.col("nth") + (rounds - 1))).alias("turn"))
    other = numbered.where(F.col("good") == rarer).select(F.col("features").alias("other"), (F.col("nth") % few).alias("place"))
    # Half of the pairs name the poor document first.
    won = (F.col("turn") % 2).cast("double")
    sign = F.when((won == 1) == F.lit(rarer), -1.0).otherwise(1.0)
    return one.join(other, F.col("turn") % few == F.col("place")).select(
        F.zip_with("one", "other", lambda x, y: (x - y) * sign).alias("difference"), won.alias("won"))


def value_at(values: DataFrame, rank: int, bins: int = 1000) -> float:
    """The ``value`` that stands after ``rank`` others in order.

    Each pass counts the rows by bins and goes on inside the one that holds the rank.
    """
    value = F.col("value")
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        place = F.least(F.floor((value - low) / ((high - low) / bins)), F.lit(bins - 1))
        counted = values.where(value.between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for found in sorted(counted.collect(), key=lambda r: r.bin):
            if rank < found.n:
                break
            rank -= found.n
        low, high = found.low, found.high
    return low


def strength(features: Column, weights: np.ndarray) -> Column:
    """The weighted sum of the features."""
    terms = F.zip_with(features, F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x.cast("double") * w)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def fit_ranking(features: DataFrame, labels: DataFrame, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and threshold from all of ``labels`` (``doc_id``, ``label`` 0 or 1).

    Null labels are left out.  All weights are 0 when one of the labels is missing.
    """
    known = labels.where("label is not null").select(F.col("doc_id").alias("labelled"), (F.col("label") == 1).alias("good"))
    labelled = stored(features.join(known, F.col("doc_id") == F.col("labelled")).select("doc_id", "features", "good"), "labelled")
    counts = {r.good: r["count"] for r in labelled.groupBy("good").count().collect()}
    if len(counts) < 2:
        return np.zeros(len(GROUPS) + 7), 0.0
    pairs = stored(preference_pairs(labelled, counts[True], counts[False]), "preference_pairs")
    fitted = LogisticRegression(featuresCol="difference", labelCol="won", family="binomial", fitIntercept=False,
                                standardization=False, regParam=ridge).fit(
        pairs.select(array_to_vector("difference").alias("difference"), "won"))
    weights = fitted.coefficients.toArray()
    strengths = stored(labelled.select(strength(F.col("features"), weights).alias("value")), "strengths")
    return weights, value_at(strengths, counts[False])


def quality_score(features: Column, weights: np.ndarray, threshold: float) -> Column:
    """Score from 0 to 1; the threshold stands at ``ACCEPTED_FROM``."""
    shift = float(np.log(ACCEPTED_FROM / (1 - ACCEPTED_FROM)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(threshold - shift) - strength(features, weights)))


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Only the text counts; null and empty texts get the score of a text
    without words.  With no usable labels every score is ``ACCEPTED_FROM``.
    """
    features = document_features(docs, text, doc_id)
    weights, threshold = fit_ranking(features, labels)
    return features.select("doc_id", quality_score(F.col("features"), weights, threshold).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` of the rows that may be learned from."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that score below ``ACCEPTED_FROM``; all columns pass through.

    Documents without an id stay.
    """
    scores = score_quality(docs, labels, text, doc_id)
    poor = scores.where(F.col("score") < ACCEPTED_FROM).select(F.col("doc_id").alias("poor_doc"))
    return docs.join(poor, docs[doc_id] == poor["poor_doc"], "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the table ``documents``, learned from ``labels.quality``."""
    labels = training_labels(read_table(spark, folder, "labels"), "quality")
    scores = score_quality(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"))
