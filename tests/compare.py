"""Comparing a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "asDict"):
        return {k: _canon(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_canon(x) for x in v]
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def canonical_rows(rows, columns) -> list[str]:
    return sorted(json.dumps([_canon(r[c]) for c in columns], sort_keys=True, default=str) for r in rows)


def spark_rows(df):
    return [r.asDict(recursive=False) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def assert_same(df, con, sql):
    cols = df.columns
    got = canonical_rows(spark_rows(df), cols)
    want = canonical_rows(duck_rows(con, sql), cols)
    missing = [r for r in want if r not in set(got)]
    extra = [r for r in got if r not in set(want)]
    assert not missing and not extra and len(got) == len(want), (
        f"{len(got)} rows vs {len(want)}; missing {missing[:3]} extra {extra[:3]}")
