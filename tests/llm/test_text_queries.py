"""Results of the text queries, column by column, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystream.llm import fill_in_middle, personal_data, secrets, whitening
from tests.llm.texts import odd_texts, prose, table


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def checksum_holds(digits: str) -> bool:
    """The Luhn test."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def n_digits(text: str) -> int:
    return len(re.sub("[^0-9]", "", text))


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+",
             lambda s: 16 <= n_digits(s) <= 19 and checksum_holds(re.sub("[^0-9]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= n_digits(s) <= 15),
}

#: Made up for the test.
PERSONAL_TEXTS = [
    "mail a.b@c.de_x@y.org, a@@b.c a@b.c.d- @x.y jo@host", "1.2.3.4.5.6.7.8 000255.1.1.01 256.1.1.1 1.2.3.4. 9.9.9",
    "4539 1488 0343 6467 and 4539148803436467, 4539148803436468; 4539148803436467 4539148803436467",
    "+1 (559) 555-3817 +49 30 12345678. +1-2 +123456789012345678 call (559) 555-3817", "é😀 +44 20 7946 0958 😀 x@y.example",
    "7" * 30_000, "a" * 30_000 + "@b" + ".c" * 20_000, "1." * 20_000, "+1" + "(" * 20_000,
]


def certain_spans(text: str) -> dict[str, list[str]]:
    return {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if holds(m[0])]
            for kind, (pattern, holds) in PERSONAL.items()}


def assert_personal_data(rows, texts: dict) -> None:
    assert len(rows) == len(texts)
    for r in rows:
        expected = certain_spans(texts[r.doc_id] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(s) for s in expected.values()]
        base = [s for spans in expected.values() for s in spans]
        assert r.base_sha256 == digest(",".join(base))
        listed = r.spans.split(",") if r.spans else []
        assert set(base) <= set(listed)
        assert listed == sorted(listed, key=lambda s: (list(PERSONAL).index(s.split(":")[0]), *map(int, s.split(":")[1:])))


def test_personal_data(spark, odd, scratch):
    stored = spark.read.parquet(f"{odd}/documents.parquet")
    assert_personal_data(personal_data.document_personal_data(spark, odd).collect(),
                         {r.doc_id: r.text for r in stored.select("doc_id", "text").collect()})
    texts = list(enumerate([*PERSONAL_TEXTS, None, "", prose(1, 30_000) + " x@y.zz"]))
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    assert_personal_data(personal_data.document_personal_data(spark, scratch).collect(), dict(texts))


def test_personal_data_with_gaps_between_digits(spark, scratch):
    """Numbers, all made up, without a long run of digits."""
    texts = {1: "+33 6 12 34 56 78", 2: "4 5 3 9 1 4 8 8 0 3 4 3 6 4 6 7", 3: "+1 2 3", 4: "45-39-14-88-03-43-64-67"}
    table(spark, list(texts.items())).write.parquet(f"{scratch}/documents.parquet")
    rows = personal_data.document_personal_data(spark, scratch).collect()
    assert_personal_data(rows, texts)
    assert {r.doc_id: (r.n_card, r.n_phone) for r in rows} == {1: (0, 1), 2: (1, 0), 3: (0, 0), 4: (1, 0)}


def test_masked_addresses_are_proposed(spark):
    text = "10[.]0[.]0[.]1"
    assert spark.range(1).select(F.lit(text).rlike(personal_data.HINTS["ip"])).first()[0]


def test_threshold_of_added_spans(spark):
    tried = spark.createDataFrame([(0, 0.9, 1.0)] * 3 + [(0, 0.5, 1.0), (0, 0.5, 0.0), (0, 0.1, 0.0), (1, 0.7, 0.0)],
                                  "kind int, score double, label double")
    assert personal_data.least_scores(tried, 0.98) == {0: 0.9}
    assert personal_data.least_scores(tried, 0.8) == {0: 0.5}


def test_personal_data_beyond_the_rules(spark):
    """Trees trained on plain spellings accept looser ones, and leave other numbers alone; all of it is made up."""
    rows = [(k, f"{prose(k, 9)} +1 (559) 555-{1000 + k} {prose(k + 1, 5)} jo{k}@mail{k % 7}.example.org {prose(k, 3)} "
                f"token {k * 7919:09d}ab {10 ** 15 + k} and {k + 10_000_000}") for k in range(400)]
    asked = [(1000, "call (559) 555-3817 now"), (1001, "write to jo [at] mail.example.org soon"), (1002, "part 12345678 of it")]
    docs = table(spark, rows + asked)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).where("doc_id >= 1000").collect()}
    assert [(s.kind, s.certain) for s in found[1000].spans] == [(3, False)]
    assert [(s.kind, s.certain) for s in found[1001].spans] == [(0, False)]
    assert found[1002].spans == []
    text = "😀 +1 (559) 555-3817, x@y.org"
    one = personal_data.find_personal_data(table(spark, [(1, text)]))
    assert one.count() == 1
    joined = table(spark, [(1, text)]).select("text").join(one)
    assert joined.select(personal_data.redact(joined.text, joined.spans)).first()[0] == "😀 [phone], [email]"


def test_personal_data_of_an_empty_table(spark):
    assert personal_data.find_personal_data(table(spark, [])).collect() == []


def test_secret_counts(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    kinds = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             "access": ("(AKIA[A-Z0-9]+)", 20), "hex": ("([0-9a-f]+)", 24)}
    several = 0
    for r in secrets.document_secrets(spark, odd).collect():
        spans = {kind: [(m.start(), n, f"{kind}:{m.start()}:{m.end()}")
                        for m in re.finditer(pattern, texts[r.doc_id], re.I * (kind == "assign")) if len(m[1]) >= least]
                 for n, (kind, (pattern, least)) in enumerate(kinds.items())}
        assert [r.n_assign, r.n_access, r.n_hex] == [len(s) for s in spans.values()]
        assert r.base_sha256 == digest(",".join(s[2] for s in sorted(sum(spans.values(), []))))
        several += len({len(s) for s in spans.values()}) > 1
    assert several


# ---------------------------------------------------------------- fill in the middle

def expected_rearrangement(doc_id, text: str) -> tuple:
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    name = digest(f"42:{'' if doc_id is None else doc_id}")
    h = [int(name[k:k + 8], 16) for k in range(0, 32, 8)]
    n = len(tokens)
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:first]), "".join(tokens[first:second]), "".join(tokens[second:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark, odd, scratch):
    extra = [(100 + k, t) for k, t in enumerate([" a", "a ", " ", "a <P> b", "<", "a b c \x1c", "x " * 80_000] * 4)]
    texts = [*odd_texts(), *extra]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    stored = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    for folder, given in ((scratch, texts), (odd, stored)):
        given = {i: t or "" for i, t in given}
        forms = set()
        for r in fill_in_middle.document_rearrangements(spark, folder).collect():
            n, form, prefix, middle, output = expected_rearrangement(r.doc_id, given[r.doc_id])
            assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
            assert (r.output_sha256, r.restored_sha256) == (digest(output), digest(given[r.doc_id]))
            forms.add(form)
        assert forms == {"plain", "spm", "psm"}
    assert fill_in_middle.rearrange_texts(table(spark, [])).collect() == []


@pytest.mark.parametrize("kind,offsets", [
    ("ArrayContainer", np.arange(0, 60_000, 50)), ("BitmapContainer", np.arange(0, 60_000, 3)),
    ("RunContainer", np.concatenate([np.arange(7, 9_000), np.arange(20_000, 65_536)])), ("ArrayContainer", np.array([65_535]))])
def test_boundary_set(kind, offsets):
    offsets = np.concatenate([offsets, offsets + (3 << 16)])
    found = fill_in_middle.BoundarySet(offsets)
    assert {type(c).__name__ for c in found.containers} == {kind}
    assert len(found) == len(offsets)
    assert [found.select(k) for k in range(0, len(offsets), 7)] == offsets[::7].tolist()
    assert len(fill_in_middle.BoundarySet(np.zeros(0, np.int64))) == 0


# ---------------------------------------------------------------- whitening

def test_whitening(spark, odd):
    stored = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {i: v for i, v in stored if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    x = np.floor(64 * np.array(list(vectors.values()), float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = centred @ directions / np.sqrt(values)
    deviation = ((n * x - sums) ** 2).sum(1)
    place = {i: k for k, i in enumerate(vectors)}
    rows = whitening.whitened_embeddings(spark, odd).collect()
    assert len(rows) == 32 * n and {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1
    found = np.zeros((n, 32))
    for r in rows:
        k = place[r.vec_id]
        found[k, r.component - 1] = r.whitened
        assert r.deviation == deviation[k]
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    signs = np.sign((found * expected[:, :32]).sum(0))
    np.testing.assert_allclose(found * signs, expected[:, :32], atol=1e-6)
    assert rows[0].identity_error < 1e-9


def test_whitening_of_odd_vectors(spark):
    def fit(vectors):
        return whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>"))

    assert fit([]) is None
    assert fit([None, [], [None], [float("nan")], [float("inf")]]) is None
    same = fit([[1.0, 2.0]] * 3)
    assert same.n == 3 and [r.whitened for r in same.rows.collect()] == [[]] * 3
    flat = fit([[0.0, 1.0], [1.0, 1.0], [1.0, 1.0], [1.0, 2.0, 3.0]])
    assert flat.n == 3 and len(flat.variances) == 1
    assert sorted(abs(r.whitened[0]) for r in flat.rows.collect()) == pytest.approx([0.5 ** 0.5, 0.5 ** 0.5, 2 ** 0.5])
