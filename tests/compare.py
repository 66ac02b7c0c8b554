"""Comparing a Spark result with an equivalent SQL statement run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("sites", "sensor_registry", "sensor_readings", "sensor_messages", "landed_lines",
          "events", "lineitem")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if not isinstance(x, (int, float)) else (1, "%020.6f" % x)
                 for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def round_key(row, digits=6):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((1, round(x, digits)))
        elif x is None:
            out.append((0, 0))
        else:
            out.append((1, repr(x)))
    return tuple(out)


def assert_same(spark_rows, duck_rows, rel=1e-6, abs_=1e-9, key_cols=None):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    if key_cols is not None:
        sk = sorted(spark_rows, key=lambda r: round_key([r[i] for i in key_cols]))
        dk = sorted(duck_rows, key=lambda r: round_key([r[i] for i in key_cols]))
    else:
        sk = sorted(spark_rows, key=lambda r: round_key(r, 4))
        dk = sorted(duck_rows, key=lambda r: round_key(r, 4))
    bad = [(a, b) for a, b in zip(sk, dk) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def check(spark_df, con, sql, key_cols=None, rel=1e-6, abs_=1e-9):
    cols = spark_df.columns
    s = rows_of_spark(spark_df, cols)
    d = rows_of_duck(con, sql, cols)
    keys = None if key_cols is None else [cols.index(k) for k in key_cols]
    assert_same(s, d, rel, abs_, keys)
    return len(s)
