"""Helpers for comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

from pyspark.sql import DataFrame

from arenaloom.sources.raw import RAW_TABLES


def duckdb_result(root: str, sql: str, tables=RAW_TABLES):
    """Run ``sql`` in DuckDB with the landed tables of ``root`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


def normalized_rows(rows, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(df: DataFrame, root: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between a Spark result and a DuckDB statement (empty when they agree).

    Columns are matched by name; values are compared after normalising decimals, floats
    (6 places) and timestamps.  With ``ordered`` the row order must agree too.
    """
    cols, drows = duckdb_result(root, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} duckdb {cols}")
        return problems
    srows = [tuple(r) for r in df.collect()]
    if ordered:
        s = [tuple(_norm(v) for v in r) for r in srows]
        d = [tuple(_norm(v) for v in r) for r in drows]
        if s != d:
            problems.append("row order or values differ")
    s = normalized_rows(srows, cols)
    d = normalized_rows(drows, cols)
    if s != d:
        ss, dd = set(s), set(d)
        problems.append(f"rows differ: spark {len(s)} duckdb {len(d)}; only spark {sorted(ss - dd, key=str)[:3]}; "
                        f"only duckdb {sorted(dd - ss, key=str)[:3]}")
    return problems
