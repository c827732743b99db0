"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "sheet_rows",
    "landing_files",
    "listing_pages",
    "download_log",
    "progress_history",
    "archive_catalog",
    "crop_names",
    "state_names",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return "|".join(str(_norm(x)) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized_rows(rows, columns, ordered=False):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    if not ordered:
        out.sort(key=lambda t: tuple((x is None, str(x)) for x in t))
    return out


def spark_rows(df):
    return [r.asDict(recursive=False) for r in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, row)) for row in res.fetchall()], cols


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _coarse(row):
    """Sort key that ignores float noise below 1e-4."""
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def _exact_floats(rows, columns, ordered):
    out = []
    for r in rows:
        vals = []
        for c in columns:
            v = r[c]
            vals.append(None if isinstance(v, float) and math.isnan(v) else (v + 0.0 if isinstance(v, float) else _norm(v)))
        out.append(tuple(vals))
    return out if ordered else sorted(out, key=_coarse)


def compare(df, con, sql, ordered=False):
    """Return a list of differences (empty when equal); floats are compared with a relative
    tolerance of 1e-9, so summation order does not matter."""
    s_rows = spark_rows(df)
    d_rows, d_cols = duck_rows(con, sql)
    problems = []
    if list(df.columns) != d_cols:
        problems.append(f"columns differ: spark {df.columns} duckdb {d_cols}")
        return problems
    a = _exact_floats(s_rows, d_cols, ordered)
    b = _exact_floats(d_rows, d_cols, ordered)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        problems.append(f"first differing rows (spark, duckdb): {bad[:3]}")
    return problems
