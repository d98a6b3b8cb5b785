"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 5)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def same_rows(df, con, sql: str) -> tuple[bool, str]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    want = as_multiset(res.fetchall())
    got = as_multiset(df.collect())
    if cols != df.columns:
        return False, f"columns {df.columns} != {cols}"
    if got != want:
        g, w = set(got), set(want)
        return False, f"spark only {list(g - w)[:3]}; sql only {list(w - g)[:3]}; {len(got)} vs {len(want)} rows"
    return True, ""
