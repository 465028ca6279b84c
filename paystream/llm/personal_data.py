"""Personal data in documents: certain spans by rule, doubtful ones by boosted trees.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers
whose form leaves no doubt.  Looser generators propose further spans, which may
overlap: numbers without a country code, masked addresses such as
``jo [at] mail [dot] org``, one card number of several in a row.  Gradient
boosted trees score each proposal by its form and by the text around it, and a
threshold per kind, calibrated on held-out proposals, selects what is added.

The trees learn from the corpus itself.  A proposal that keeps the strict rules
is an example, one that breaks them a counter-example, and copies of the examples
in the looser spellings teach what the rules do not cover.

All work on texts and spans is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.staging import read_table, stored
from paystream.operators.ordered import running_aggregates

#: Kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the tests of the character before take each run of characters once, however long it is.
CERTAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]{1,63}+"
             r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}+){0,8}+",
    "ip": r"(?<![0-9.])[0-9]{1,4}+(?:(?:\.|\[\.\])[0-9]{1,4}+){3}(?!\.?[0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9A-Za-z])",
}
#: What every text with a match of a kind, certain or proposed, contains.
HINTS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\[?\.", "card": r"(?:[0-9][\x20-]?){12}[0-9]", "phone": r"\+[0-9]|[0-9]{3}"}
#: Looser spellings of certain spans: a pattern and what replaces it.
SPELLINGS = {"email": ("@", " [at] "), "ip": (r"\.", "[.]"), "card": (r"([0-9]{4})(?=[0-9])", "$1 "),
             "phone": (r"^\+[0-9]{1,3}[\x20.-]?", "")}

#: Words before a span that speak for personal data, and those that speak for another kind of number.
SPEAKS_FOR = r"(?i)(?:mail|phone|tel|call|mobile|fax|contact|card|visa|iban|server|host|address|ip)\W*(?:\w+\W+)?$"
SPEAKS_AGAINST = r"(?i)(?:version|isbn|order|invoice|page|id|no|nr|number|token|secret|hash|release|v)\W*$"
AROUND = 24

FEATURES = ["kind_no", "n_chars", "n_digits", "n_letters", "n_marks", "n_groups", "checksum", "small_parts", "plus",
            "brackets", "masked", "glued_before", "glued_after", "digits_before", "speaks_for", "speaks_against"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _parts_fit(text: Column) -> Column:
    """Whether every dotted part is a number up to 255, whatever zeros lead it."""
    parts = F.split(F.regexp_replace(text, r"[\[\]]", ""), r"\.")
    return F.forall(parts, lambda p: p.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def keeps_rules(kind: Column, text: Column) -> Column:
    """Whether a span that a strict pattern matched is certain."""
    n = F.length(_digits(text))
    return (F.when(kind == 0, True).when(kind == 1, _parts_fit(text))
            .when(kind == 2, n.between(16, 19) & F.call_function("luhn_check", _digits(text))).otherwise(n.between(8, 15)))


def _matches(text: Column, kind: int, certain: bool) -> Column:
    """All matches of a kind, each with the text since the one before (its length, and its end) and the text after."""
    name = KINDS[kind]
    pattern = F.lit((CERTAIN if certain else PROPOSED)[name])
    gaps = F.split(text, (CERTAIN if certain else PROPOSED)[name], -1)
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m, k: F.struct(
        m.alias("found"), F.length(F.get(gaps, k)).alias("gap"), F.right(F.get(gaps, k), F.lit(AROUND)).alias("before"),
        F.left(F.get(gaps, k + 1), F.lit(1)).alias("after")))
    return F.struct(F.lit(kind).alias("kind"), F.lit(certain).alias("certain"),
                    F.when(text.rlike(HINTS[name]), found).alias("matches"))


def span_features(spans: DataFrame) -> DataFrame:
    """Adds ``FEATURES``, all numbers, to spans with ``kind``, ``found``, ``before`` and ``after``."""
    found, before = F.col("found"), F.col("before")
    flag = {
        "checksum": F.coalesce(F.call_function("luhn_check", _digits(found)), F.lit(False)), "small_parts": _parts_fit(found),
        "plus": found.startswith("+"), "brackets": found.contains("("), "masked": found.rlike(r"[\[(](?:at|dot|\.)[\])]"),
        "glued_before": before.rlike("[A-Za-z0-9_=/-]$"), "glued_after": F.col("after").rlike("[A-Za-z0-9_=/-]"),
        "digits_before": before.rlike(r"[0-9]\W?$"), "speaks_for": before.rlike(SPEAKS_FOR),
        "speaks_against": before.rlike(SPEAKS_AGAINST),
    }
    number = {
        "kind_no": F.col("kind"), "n_chars": F.length(found), "n_digits": F.length(_digits(found)),
        "n_letters": F.length(F.regexp_replace(found, "[^A-Za-z]", "")),
        "n_marks": F.length(F.regexp_replace(found, "[A-Za-z0-9]", "")), "n_groups": F.size(F.split(found, "[^A-Za-z0-9]+")),
    }
    return spans.withColumns({name: c.cast("double") for name, c in (number | flag).items()})


def _examples(proposals: DataFrame) -> DataFrame:
    """All proposals with a label, and the examples among them once more in a looser spelling."""
    found, kind = F.col("found"), F.col("kind")
    strict = F.when(kind == 0, found.rlike(f"^(?:{CERTAIN['email']})$")).when(kind == 1, ~found.contains("[")).when(
        kind == 2, True).otherwise(found.startswith("+"))
    # Numbers without a country code stay open, but not runs of bare digits; so do masked addresses.
    open_ = F.when(kind == 3, ~found.rlike("^[0-9]+$")).otherwise(found.rlike(r"[\[(]"))
    labelled = proposals.withColumn("label", F.when(strict & keeps_rules(kind, found), 1.0).when(strict | ~open_, 0.0))
    chosen = labelled.where("label is not null").select("kind", "found", "before", "after", "label")
    looser = F.coalesce(*[F.when(kind == k, F.regexp_replace(found, *SPELLINGS[name])) for k, name in enumerate(KINDS)])
    chosen = stored(chosen, "span_examples")
    return span_features(chosen.unionByName(chosen.where("label = 1").withColumn("found", looser))).withColumn(
        "held_out", F.pmod(F.xxhash64("before", "after"), F.lit(4)) == 0)


@dataclass
class SpanModel:
    """Boosted trees and the least score per kind from which a proposal is added."""

    trees: GBTClassificationModel
    least: dict[int, float]

    def scored(self, spans: DataFrame) -> DataFrame:
        """``spans`` with their ``score``."""
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(span_features(spans))
        return (self.trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
                .select(*spans.columns, "score"))

    def selected(self, spans: DataFrame) -> DataFrame:
        """The spans whose score reaches the threshold of their kind."""
        least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(v)) for k, v in self.least.items()], F.lit(2.0))
        return self.scored(spans).where(F.col("score") >= least)


def least_scores(tried: DataFrame, precision: float) -> dict[int, float]:
    """Per ``kind`` the least ``score`` from which at least the share ``precision`` of all rows have the ``label`` 1."""
    counts = tried.groupBy("kind", (-F.col("score")).alias("down")).agg(F.count("*").alias("n"), F.sum("label").alias("right"))
    so_far = running_aggregates(counts, ["kind"], ["down"], {"of": ("sum", "n"), "hits": ("sum", "right")})
    reached = so_far.where(F.col("hits") >= precision * F.col("of"))
    return {r.kind: -r.down for r in reached.groupBy("kind").agg(F.max("down").alias("down")).collect()}


def train(proposals: DataFrame, precision: float = 0.98) -> SpanModel | None:
    """A model from all labelled proposals; none if these are all of one label.

    A kind's threshold is the least score from which at least ``precision`` of
    the held-out proposals, a quarter of all, are examples.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_examples(proposals)).select(
        "kind", "label", "held_out", "features")
    rows = stored(rows, "span_features")
    seen = rows.where("not held_out")
    if seen.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(seen)
    tried = trees.transform(rows.where("held_out")).select("kind", "label", vector_to_array("probability")[1].alias("score"))
    return SpanModel(trees, least_scores(tried, precision))


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id`` and ``spans``, one row per input row: an array of
    ``kind`` (its number in ``KINDS``), ``start``, ``end`` (code points, end
    exclusive), ``certain`` (found by rule) and ``score`` (null if certain),
    ordered by kind and start.  An added span never overlaps a certain one, and
    of added ones that overlap the best stays.  The trees learn from all
    proposals of ``docs`` itself; without examples of both labels nothing is
    added.

    Null and empty texts have no spans, nor has an empty table rows.  Repeated
    rows are judged alike, rows without an id keep their null, and extra
    columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    searches = F.array(*[_matches(F.col("text"), k, certain) for certain in (True, False) for k in range(len(KINDS))])
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.filter(searches, lambda s: F.size(s["matches"]) > 0).alias("searches"))
    rows = stored(rows, "span_searches")

    # A match starts where the gaps and matches before it end.
    each = (rows.select("row", F.inline("searches")).select("row", "kind", "certain", F.posexplode("matches").alias("nth", "m"))
            .select("row", "kind", "certain", "nth", "m.*").withColumn("n", F.length("found")))
    so_far = Window.partitionBy("row", "kind", "certain").orderBy("nth")
    spans = stored(each.withColumn("end", F.sum(F.col("gap") + F.col("n")).over(so_far).cast("bigint"))
                   .withColumn("start", F.col("end") - F.col("n"))
                   .where(~F.col("certain") | keeps_rules(F.col("kind"), F.col("found")))
                   .select("row", "kind", "certain", "start", "end", "found", "before", "after"), "spans")

    certain = spans.where("certain").select("row", "kind", "start", "end", "certain", F.lit(None).cast("double").alias("score"))
    proposals = spans.where("not certain")
    model = train(proposals)
    kept = certain
    if model:
        added = model.selected(proposals).select("row", "kind", "start", "end", "certain", "score")
        # Spans that overlap, directly or through others, form an island.
        in_order = Window.partitionBy("row").orderBy("start", "end", "kind", "certain")
        before = in_order.rowsBetween(Window.unboundedPreceding, -1)
        islands = (certain.unionByName(added)
                   .withColumn("opens", (F.col("start") >= F.coalesce(F.max("end").over(before), F.lit(0))).cast("int"))
                   .withColumn("island", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
        best = Window.partitionBy("row", "island").orderBy(F.desc("certain"), F.desc("score"), "start", "end", "kind")
        kept = islands.withColumn("place", F.row_number().over(best)).where("certain or place = 1")
    listed = kept.groupBy(F.col("row").alias("in_row")).agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "end", "certain", "score"))).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return rows.select("row", "doc_id").join(listed, F.col("row") == F.col("in_row"), "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first is named."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    state = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        kept = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.struct(F.when(fresh, F.concat(done["out"], kept, F.get(names, s["kind"]))).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], s["end"]).alias("at"))

    return F.aggregate(by_start, state, step, lambda s: F.concat(
        s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the table ``documents``: how much is certain, and where all of it stands."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def certain(kind: int):
        return lambda s: s["certain"] & (s["kind"] == kind)

    return found.select(
        "doc_id", *[F.size(F.filter("spans", certain(k))).cast("bigint").alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(_listed(F.filter("spans", lambda s: s["certain"])), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
