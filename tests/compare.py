"""Result comparison helpers: Spark DataFrames against DuckDB SQL or each other."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["polls", "archives", "places", "geo_replies", "prior_tables"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "to_pydatetime") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of(df) -> list[tuple]:
    """Collect a Spark DataFrame or pandas frame as sorted, normalised tuples."""
    if isinstance(df, list):
        raw = [tuple(r) for r in df]
    elif isinstance(df, pd.DataFrame):
        raw = [tuple(r) for r in df.itertuples(index=False, name=None)]
    else:
        raw = [tuple(r) for r in df.collect()]
    out = [tuple(_norm(v) for v in r) for r in raw]

    def key(r):
        return tuple((x is None, str(type(x)), round(x, 5) if isinstance(x, float) else
                      (x if x is not None else 0)) for x in r)
    return sorted(out, key=key)


def assert_same_rows(spark_df, expected, rel: float = 1e-9):
    got = rows_of(spark_df)
    exp = rows_of(expected)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e), (g, e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)


def duck_df(data_dir: str, sql: str) -> list[tuple]:
    """Rows of a DuckDB query as Python values (dates stay dates)."""
    return duck(data_dir).execute(sql).fetchall()
