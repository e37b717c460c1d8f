"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "load_readings",
    "feed_blocks",
    "feed_index",
    "special_days",
    "scenario_presets",
    "model_specs",
    "issued_forecasts",
    "run_metrics",
    "validation_records",
]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row, idx):
    return tuple((r is None, r if r is not None else 0) for r in (row[i] for i in idx))


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, keys, rel=1e-6, abs_tol=1e-6):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    idx = [list(spark_cols).index(k) for k in keys]
    a.sort(key=lambda r: _key(r, idx))
    b.sort(key=lambda r: _key(r, idx))
    for ra, rb in zip(a, b):
        for c, x, y in zip(spark_cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or (
                    x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
                ), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
