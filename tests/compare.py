"""Compare a Spark DataFrame with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "sale_events", "weather_events", "stock_ticks", "stores", "products", "pos_orders", "forecasts",
    "alert_log", "model_requests", "monitor_log", "access_grants", "access_log",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    decs = [x for x in (a, b) if isinstance(x, decimal.Decimal)]
    if decs:
        # A value rounded to a decimal may differ by one unit in the last place at a near-tie,
        # since both engines sum doubles in different orders.
        quantum = max(float(decimal.Decimal(1).scaleb(d.as_tuple().exponent)) for d in decs)
        return abs(float(a) - float(b)) <= quantum * 1.0001
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, con, sql: str, key=None, rel=1e-6, abs_tol=1e-6):
    """Rows must match as multisets; numbers within tolerance. Columns must match by name."""
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    exp = con.execute(sql).df()
    assert list(got.columns) == list(exp.columns) or set(got.columns) == set(exp.columns), (
        f"columns differ: {list(got.columns)} vs {list(exp.columns)}")
    cols = list(exp.columns)
    g_rows = [tuple(_norm(r[c]) for c in cols) for _, r in got[cols].iterrows()]
    e_rows = [tuple(_norm(r[c]) for c in cols) for _, r in exp[cols].iterrows()]
    assert len(g_rows) == len(e_rows), f"row count {len(g_rows)} != {len(e_rows)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sk(row):
        return tuple((x is None, str(type(x)), x if not isinstance(x, (float, decimal.Decimal)) else round(float(x), 4)) for x in (row[i] for i in idx))

    g_rows.sort(key=sk)
    e_rows.sort(key=sk)
    for g, e in zip(g_rows, e_rows):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_tol), f"column {c}: {a!r} != {b!r}\n got {g}\n exp {e}"
