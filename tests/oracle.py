"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) or hasattr(v, "dtype") and "float" in str(getattr(v, "dtype", "")):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        # naive values come from Spark in the local zone; timestamp() inverts that
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, digits: int) -> list[tuple]:
    out = []
    for rec in records:
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> None:
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = rows_of(cur.fetchall(), digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
