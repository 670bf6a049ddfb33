"""Helpers to compare a Spark result with rows from DuckDB or Python as multisets."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["raw_customers", "raw_account", "raw_transactions", "landed_files", "change_messages", "refresh_runs", "posting_links"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return ("dec", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    return ("v", v)


def multiset(rows):
    out = {}
    for r in rows:
        k = tuple(norm(v) for v in r)
        out[k] = out.get(k, 0) + 1
    return out


def duckdb_rows(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff(spark_rows, other_rows, limit=5):
    a, b = multiset(spark_rows), multiset(other_rows)
    only_a = [k for k in a if a[k] != b.get(k, 0)]
    only_b = [k for k in b if b[k] != a.get(k, 0)]
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)
