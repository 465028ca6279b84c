"""Exact duplicates, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from paystream.llm import decontamination, exact_duplicates, near_duplicates, repeated_passages
from tests.llm.texts import SCHEMA, capitals, odd_texts, prose, table


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_exact_duplicates_and_spilled_texts(spark):
    texts = odd_texts() + [(k, capitals(prose(k % 7, 30)) if k % 2 else prose(k % 7, 30)) for k in range(20, 60)]
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[lower(text)].append(doc_id)
    want = sorted((str(i), max(d for d in groups[lower(t)] if d is not None), len(groups[lower(t)])) for i, t in texts)
    for budget in (64 << 20, 300):  # the second leaves most texts for further rounds
        got = exact_duplicates.exact_duplicates(table(spark, texts), budget_bytes=budget).collect()
        assert sorted((str(r.doc_id), r.keep_id, r.group_size) for r in got) == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_dropping_exact_duplicates_keeps_columns(spark):
    docs = table(spark, odd_texts())
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 5, 6, 7, 8]


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(3, 200).split()
    texts = odd_texts() + [(100 + k, prose(k, 80)) for k in range(20)]
    for k in range(40):  # copies with more and more words changed; neighbours are linked, the ends are not
        texts.append((200 + k, " ".join(f"new{i}" if i < 2 * k else w for i, w in enumerate(base))))
    sets = {i: shingle_set(t) for i, t in texts if i is not None}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = near_duplicates.near_duplicates(table(spark, texts)).where("doc_id is not null").collect()
    assert {(r.doc_id, r.component_id, r.n_shingles, r.kept) for r in got} == {
        (i, root[i], len(sets[i]), root[i] == i) for i in sets}
    in_small_blocks = near_duplicates.near_duplicates(table(spark, texts), block_members=5).where("doc_id is not null")
    assert sorted(in_small_blocks.collect()) == sorted(got)
    docs = table(spark, texts)
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_dropping_keeps_documents_without_an_id(spark):
    clean, passage = prose(70, 60), prose(71, 40)
    docs = table(spark, [(None, clean), (None, passage), (1, passage), (2, prose(72, 50))]).withColumns(
        {"dropped_doc": lit(1), "hit_doc": lit(1)})
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 4
    items = spark.createDataFrame([("q1", passage)], "item_id string, text string")
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(str(r.doc_id) for r in left.collect()) == ["2", "None", "None"]


def test_pairs_of_a_family_grow_with_its_size():
    """Members that each differ in one word, and that are all linked only through others."""
    shingler = near_duplicates.Shingler()

    def pairs(n: int) -> int:
        sets = [shingler.shingles(" ".join(f"new{k}" if i == k % 60 else w for i, w in enumerate(prose(4, 60).split())))
                for k in range(n)]
        rows = {"block": [0] * 2 * n, "rep": [*range(n)] * 2, "component": [*range(n)] * 2, "asks": [False] * n + [True] * n,
                "once": [False] * 2 * n, "n_shingles": [len(s) for s in sets] * 2,
                "sketch": [near_duplicates.sketch(s).tobytes() for s in sets] * 2,
                "signature": [near_duplicates.signature(np.arange(9, dtype=np.uint64)).tobytes()] * 2 * n}
        keys = near_duplicates.signature_keys(np.frombuffer(rows["signature"][0], np.uint32)[None])
        table = pa.table(rows | {"key": [int(keys.min())] * 2 * n})
        found = near_duplicates._pairs(near_duplicates.across_components, True)(table.to_batches())
        return sum(batch.num_rows for batch in found)

    assert 0 < pairs(400) < 400 and 0 < pairs(800) < 800


def test_signature_distance_is_covered_by_shared_keys():
    draw = np.random.default_rng(5)
    one = draw.integers(0, 1 << 32, (300, 25), dtype=np.uint32)
    other = one.copy()
    for row in other:  # any 14 of the 25 values may differ
        row[draw.permutation(25)[:14]] += 1
    assert (near_duplicates.signature_keys(one) == near_duplicates.signature_keys(other)).any(1).all()


def test_repeated_passages(spark):
    shared, short = prose(50, 70), prose(51, 30)
    texts = odd_texts() + [(20, f"{prose(60, 90)} {shared} {prose(61, 20)}"), (21, f"{capitals(shared)} {prose(62, 100)}"),
                           (22, f"{prose(63, 80)} {short}"), (23, f"{short} {prose(64, 80)}"), (24, prose(65, 300))]
    got = repeated_passages.repeated_passages(table(spark, texts)).collect()
    by_id = dict(texts)
    assert sorted((r.doc_id, lower(by_id[r.doc_id][r.start:r.end]), r.n_words, r.also_in) for r in got) == [
        (20, lower(shared), 70, [21]), (21, lower(shared), 70, [20])]


def test_passages_of_which_others_hold_a_part(spark):
    texts, want = [], []
    for k in range(12):  # the middle document has only the first or the last 45 of the 55 words that the others share
        shared = prose(500 + k, 55)
        part = " ".join(shared.split()[:45] if k % 2 else shared.split()[-45:])
        texts += [(100 + 10 * k + n, f"{prose(1000 + 10 * k + n, 70)} x{n} {passage} y{n} {prose(2000 + 10 * k + n, 70)}")
                  for n, passage in enumerate((shared, part, shared))]
        want += [(100 + 10 * k, 55, [102 + 10 * k], shared), (102 + 10 * k, 55, [100 + 10 * k], shared)]
    by_id = dict(texts)
    got = repeated_passages.repeated_passages(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_words, r.also_in, by_id[r.doc_id][r.start:r.end]) for r in got) == want


def without_earlier_runs(texts: dict[int, str]) -> dict[int, list[str]]:
    """Words that stay when every run of 50 words that an earlier text has is taken out."""
    earlier, stay = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = lower(text).split()
        runs = [tuple(words[at:at + 50]) for at in range(len(words) - 49)]
        gone = {at + k for at, run in enumerate(runs) if run in earlier for k in range(50)}
        stay[doc_id] = [w for k, w in enumerate(words) if k not in gone]
        earlier |= set(runs)
    return stay


def test_passages_stay_in_one_document(spark):
    shared, other = prose(700, 80), prose(701, 55)
    texts = {30: f"{prose(710, 40)} {shared} 😀 été", 31: capitals(shared), 32: f"{shared}\n{prose(711, 30)} {other}",
             33: f"{other}  {prose(712, 20)}", 34: f"{prose(713, 20)} {' '.join(shared.split()[20:])} {other} end", 35: prose(714, 49)}
    texts |= {40 + k: f"a{k} {shared} b{k}" for k in range(60)}
    odd = [(1, None), (2, ""), (None, shared), (50, "another text of a repeated id")]
    docs = table(spark, [*texts.items(), *odd]).withColumn("cut_text", lit("x")).withColumn("whole_text", lit(1))
    rows = repeated_passages.drop_repeated_passages(docs)
    assert rows.columns == docs.columns
    got = [(r.doc_id, r.text) for r in rows.collect()]
    assert len(got) == len(texts) + len(odd) and set(odd[:3]) <= set(got)
    want = without_earlier_runs(texts)
    del want[50]  # either of its texts may be the one that is read
    assert {k: lower(t).split() for k, t in got if k in want} == want
    assert (31, "") in got and (41, "a1 b1") in got


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (exact_duplicates.exact_duplicates, exact_duplicates.drop_exact_duplicates,
                near_duplicates.near_duplicates, near_duplicates.drop_near_duplicates,
                repeated_passages.repeated_passages, repeated_passages.drop_repeated_passages):
        assert job(none).count() == 0


def test_exact_duplicates_leave_a_partition_in_small_batches():
    rows = pa.table({"digest": [str(k).encode() for k in range(2000)], "text": [f"text {k}" for k in range(2000)],
                     "keep_id": range(2000), "keep_rows": [1] * 2000, "group_size": [1] * 2000})
    folded = list(exact_duplicates._fold(1 << 20, last=True)(iter(rows.to_batches())))
    assert max(batch.num_rows for batch in folded) <= 500
    assert sorted(k for batch in folded for k in batch.column("keep_id").to_pylist()) == list(range(2000))
