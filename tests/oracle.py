"""Compare a DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_key(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def run_sql(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches(df, tables_dir: str, sql: str) -> int:
    got = [tuple(r) for r in df.collect()]
    cols, want = run_sql(tables_dir, sql)
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    g, w = rows_key(got), rows_key(want)
    if g != w:
        extra = [r for r in g if r not in w][:3]
        missing = [r for r in w if r not in g][:3]
        raise AssertionError(f"{len(g)} vs {len(w)} rows; only in Spark: {extra}; only in SQL: {missing}")
    return len(g)
