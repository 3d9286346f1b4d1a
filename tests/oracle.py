"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else "", str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, key: list[str] | None = None) -> None:
    """Multiset equality of rows (columns matched by name), floats within 1e-6 relative."""
    cols, drows = duck_rows(sql, tables_dir)
    srows = spark_df.collect()
    scols = spark_df.columns
    assert sorted(scols) == sorted(cols), (scols, cols)
    order = scols
    d = [tuple(_norm(r[cols.index(c)]) for c in order) for r in drows]
    s = [tuple(_norm(r[c]) for c in order) for r in srows]
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs sql {len(d)}"
    if key:
        idx = [order.index(k) for k in key]
        dk = {tuple(r[i] for i in idx): r for r in d}
        for r in s:
            k = tuple(r[i] for i in idx)
            assert k in dk, f"unexpected key {k}"
            assert _close(r, dk[k]), f"row differs for {k}:\n spark {r}\n sql   {dk[k]}"
        return
    d.sort(key=_key)
    s.sort(key=_key)
    for a, b in zip(s, d):
        assert _close(a, b), f"row differs:\n spark {a}\n sql   {b}"
