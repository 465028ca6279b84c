"""Credentials in documents, judged by who else in the corpus holds them.

Patterns find candidates in each text: values assigned to a password, secret,
token or API key; access key ids; long hexadecimal strings.  The hash of every
candidate is then counted over the corpus by distinct repository and owner.  A
value that many owners hold is an example that everybody copies; a value of
few owners looks live.  A live value is also reported where it stands bare,
outside any pattern.  Only hashes leave a document, never the values.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.staging import read_table, stored

#: Kinds in the order in which they are listed for one position; ``reused`` is a live value outside any pattern.
KINDS = ("assign", "access", "hex", "reused")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
#: Bare strings that could be a credential: long, with digits among the letters.
BARE = re.compile(r"(?<![A-Za-z0-9+/_=.-])(?=[A-Za-z+/_=.-]*[0-9])[A-Za-z0-9+/_=.-]{12,}")


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, number of the kind, secret value) of all candidates, in code points."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(*m.span(), 0, m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1, m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), 2, m[0]) for m in HEXADECIMAL.finditer(text)]
    taken = sorted((start, end) for start, end, _, _ in found)
    at = 0
    for m in BARE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            found.append((*m.span(), 3, m[0]))
    return sorted(found, key=lambda c: (c[0], c[2]))


SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("digest", pa.binary())])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"start": start, "kind": kind, "end": end,
                   "digest": hashlib.sha256(value.rstrip(".=").encode()).digest()[:16]}
                  for start, end, kind, value in find_candidates(text.as_py() or "")]
                 for text in batch.column("text")]
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(spans, pa.list_(SPAN))],
                                         [*rest, "found"])


def find_secrets(docs: DataFrame, repository: Column, owner: Column, text: str = "text", doc_id: str = "doc_id",
                 copied_from_owners: int = 3) -> DataFrame:
    """Credentials of every document, with how widely each value is held.

    Returns ``doc_id`` and ``secrets``, one row per input row: an array of
    ``start``, ``kind`` (its number in ``KINDS``), ``end`` (code points, end
    exclusive), ``owners``, ``repositories`` and ``live`` (fewer than
    ``copied_from_owners`` owners hold the value), ordered by start and kind.
    Null texts are empty.  A null owner or repository counts as one that is
    named by the empty string.  Repeated rows do not make a value more
    widely held.  Extra columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                       F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                       F.monotonically_increasing_id().alias("row"))
    kind = dict(rows.dtypes)["doc_id"]
    found = stored(rows.mapInArrow(
        _find, f"doc_id {kind}, repository string, owner string, row bigint, "
               "found array<struct<start:bigint,kind:int,end:bigint,digest:binary>>"), "secret_candidates")
    each = found.where(F.size("found") > 0).select("row", "repository", "owner", F.inline("found"))
    held = (each.groupBy("digest", "repository", "owner").agg(F.min("kind").alias("kind"))
            .groupBy("digest").agg(F.count_distinct("owner").alias("owners"),
                                   F.count_distinct("repository").alias("repositories"),
                                   F.min("kind").alias("best_kind"))
            .where(F.col("best_kind") < 3).withColumn("live", F.col("owners") < copied_from_owners))
    judged = (each.join(held, "digest").where("kind < 3 or live")
              .groupBy(F.col("row").alias("in_row"))
              .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live")))
                   .alias("secrets")))
    none = F.array().cast(judged.schema["secrets"].dataType)
    return found.join(judged, F.col("row") == F.col("in_row"), "left").select(
        "doc_id", F.coalesce("secrets", none).alias("secrets"))


def _listed(secrets: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the table ``documents``; a source is an owner, and its texts in one language a repository."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))

    def count(keep) -> Column:
        return F.size(F.filter("secrets", keep)).cast("bigint")

    def of_kind(kind: int):
        return lambda s: s["kind"] == kind

    return found.select(
        "doc_id", *[count(of_kind(k)).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"), count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"))
