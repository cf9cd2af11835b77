"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(tzinfo=None) if not isinstance(v, pd.Timestamp) else v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def compare(spark_df, sql: str, data_dir: str, tol: float = 1e-6) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as messages; empty when equal."""
    cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    con = duck(data_dir)
    res = con.execute(sql)
    sql_cols = [d[0] for d in res.description]
    exp = rows_of(res.fetchall())
    problems = []
    if [c.lower() for c in sql_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={cols} sql={sql_cols}")
    if len(got) != len(exp):
        problems.append(f"row count spark={len(got)} sql={len(exp)}")
    for g, e in zip(got, exp):
        if not _same(g, e, tol):
            problems.append(f"row differs:\n spark={g}\n   sql={e}")
            if len(problems) > 5:
                break
    return problems


def _same(a, b, tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
