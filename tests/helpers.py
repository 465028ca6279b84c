"""Comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

TABLES = ["card_payments", "account_updates", "log_arrivals", "avro_records", "proto_records",
          "message_drafts", "schema_registry"]


def canon(v):
    """A value in a form that compares equal across engines (floats to 12 digits)."""
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.12g}")
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df):
    tbl = df.toArrow()
    return tbl.column_names, [tuple(canon(x) for x in r.values()) for r in tbl.to_pylist()]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if os.path.exists(os.path.dirname(path)) and (path.endswith("*.parquet") or os.path.exists(path)):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(x) for x in r) for r in cur.fetchall()]


def assert_same(df, folder: str, sql: str):
    """Spark result equals the SQL result as a multiset, column names included."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(folder, sql)
    assert scols == dcols
    only_s = Counter(srows) - Counter(drows)
    only_d = Counter(drows) - Counter(srows)
    assert not only_s and not only_d, (list(only_s)[:3], list(only_d)[:3])
    return len(srows)


def split_table(folder: str, name: str, out: str, parts: int, order: str = "log_offset") -> str:
    """Copy a table into ``out/<name>.parquet/`` as ``parts`` files cut along ``order``.

    Streamed one file per trigger, the files arrive as ``parts`` micro-batches.
    """
    tbl = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    tbl = tbl.take(pc.sort_indices(tbl, [(order, "ascending")]))
    target = os.path.join(out, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    n = tbl.num_rows
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        pq.write_table(tbl.slice(lo, hi - lo), os.path.join(target, f"part-{k:03d}.parquet"))
    return target


def write_table(rows: list[dict], schema: pa.Schema, out: str, name: str, part: int = 0) -> None:
    """Write made-up rows as one file of table ``name`` under ``out``."""
    target = os.path.join(out, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema),
                   os.path.join(target, f"part-{part:03d}.parquet"))
