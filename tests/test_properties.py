"""Laws and brute-force checks over generated logs (copies, tombstones, disorder, hot keys)."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paystream.operators.joins import fk_join, interval_join
from paystream.operators.ordered import running_aggregates
from paystream.operators.routing import card_branches, first_match
from paystream.operators.tables import compact_log, current_table, latest_by_key

SCHEMA = ("key string, account string, card_type string, amount double, ts timestamp, "
          "log_partition int, log_offset bigint, deleted boolean")
T0 = dt.datetime(2026, 3, 2)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

row = st.tuples(
    st.sampled_from(["k1", "k2", "k3", "k4", "k5"]),
    st.sampled_from(["A", "A", "A", "B", "C", None]),
    st.sampled_from(["Debit", "Credit", "debit", " Credit", "", None]),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-10, 1000, allow_nan=False)),
    st.integers(0, 600),
    st.sampled_from([False, False, False, True]),
)


def build_log(spark, rows, copies):
    """Made-up log: offsets in arrival order per key partition, some rows stored twice."""
    out, offsets = [], defaultdict(int)
    for key, account, card, amount, secs, deleted in rows:
        part = int(key[1]) % 2
        offsets[part] += 1 + (secs % 3)
        rec = (key, None if deleted else account, None if deleted else card,
               None if deleted else amount, T0 + dt.timedelta(seconds=secs), part,
               offsets[part], deleted)
        out.append(rec)
        if copies and secs % 4 == 0:
            out.append(rec)
    return spark.createDataFrame(out, SCHEMA), out


def canon(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def rows_of(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=40), copies=st.booleans(), rnd=st.randoms())
def test_latest_and_compaction_laws(spark, rows, copies, rnd):
    log, raw = build_log(spark, rows, copies)
    want = {}
    for r in raw:
        if r[0] not in want or r[6] > want[r[0]][6]:
            want[r[0]] = r
    assert rows_of(latest_by_key(log, "key").select(*log.columns)) == sorted(
        (tuple(canon(x) for x in r) for r in want.values()), key=repr)
    compacted = compact_log(log, "key")
    assert rows_of(compact_log(compacted, "key")) == rows_of(compacted)
    assert rows_of(current_table(compacted, "key")) == rows_of(current_table(log, "key"))
    assert rows_of(current_table(current_table(log, "key"), "key")) == rows_of(current_table(log, "key"))
    shuffled = spark.createDataFrame(rnd.sample(raw, len(raw)), SCHEMA)
    assert rows_of(current_table(shuffled, "key")) == rows_of(current_table(log, "key"))


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_branches_partition_records(spark, rows):
    log, raw = build_log(spark, rows, False)
    tagged = log.select(first_match(card_branches(F.col("card_type"))).alias("b"), "card_type")
    got = [(r.b, r.card_type) for r in tagged.collect()]
    assert len(got) == len(raw)
    for b, card in got:
        assert b == {"Debit": "debit", "Credit": "credit"}.get(card, "undefined")


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=60), seconds=st.sampled_from([1, 60, 10_000, 10_000_000]))
def test_running_aggregates_equal_brute_force(spark, rows, seconds):
    log, raw = build_log(spark, rows, False)
    live = [r for r in raw if not r[7] and r[2] is not None]
    df = log.where(~F.col("deleted") & F.col("card_type").isNotNull())
    got = running_aggregates(
        df, by=["card_type"], order=["ts", "log_partition", "log_offset"],
        range_col=F.unix_micros("ts"),
        aggs={"n": ("count", "amount"), "total": ("sum", "amount"), "prior_max": ("max", "log_offset")},
        width=seconds * 1_000_000)
    got = {(r.log_partition, r.log_offset): (r.n, canon(r.total)) for r in got.collect()}
    want, groups = {}, defaultdict(list)
    for r in live:
        groups[r[2]].append(r)
    for items in groups.values():
        items.sort(key=lambda r: (r[4], r[5], r[6]))
        total = 0.0
        for i, r in enumerate(items):
            if r[3] is not None:
                total += r[3]
            want[(r[5], r[6])] = (i + 1, canon(0.0 + total))
    assert got.keys() == want.keys()
    for k, (n, total) in want.items():
        assert got[k][0] == n
        assert got[k][1] == total or (isinstance(total, float) and math.isclose(got[k][1], total, rel_tol=1e-9))


@SETTINGS
@given(pays=st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(-20, 20)), min_size=1, max_size=25),
       accts=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(-20, 20)), max_size=10),
       hot=st.booleans())
def test_interval_join_equals_brute_force(spark, pays, accts, hot):
    day = dt.timedelta(days=1)
    p = spark.createDataFrame([(i, a, T0 + d * day / 3) for i, (a, d) in enumerate(pays)],
                              "pid int, account string, ts timestamp")
    a = spark.createDataFrame([(j, k, T0 + d * day / 3) for j, (k, d) in enumerate(accts)],
                              "aid int, a_account string, a_ts timestamp")
    got = interval_join(p, a, "account", "a_account", "ts", "a_ts", 2 * 86400, "left",
                        hot={"A": 3} if hot else None, spread_by=["pid"])
    got = sorted((r.pid, r.aid) for r in got.collect())
    want = []
    for i, (acc, d) in enumerate(pays):
        matches = [j for j, (k, e) in enumerate(accts)
                   if acc is not None and k == acc and abs(e - d) * day / 3 <= 2 * day]
        want += [(i, j) for j in matches] or [(i, None)]
    assert got == sorted(want, key=lambda x: (x[0], -1 if x[1] is None else x[1]))


@SETTINGS
@given(pays=st.lists(st.sampled_from(["A", "A", "A", "B", "C", None]), min_size=1, max_size=30),
       parts=st.integers(1, 5))
def test_split_hot_keys_change_nothing(spark, pays, parts):
    p = spark.createDataFrame(list(enumerate(pays)), "pid int, account string")
    a = spark.createDataFrame([("A", "x"), ("B", "y")], "a_account string, name string")
    plain = sorted(fk_join(p, a, "account", "a_account").collect())
    split = sorted(fk_join(p, a, "account", "a_account", hot={"A": parts, "C": 2},
                           spread_by=["pid"]).collect())
    assert plain == split
