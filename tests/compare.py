"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["property_events", "event_log", "listings", "listing_feed", "property_actions", "user_factors",
          "item_factors", "predict_requests", "heatmap_requests"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        first = s.dropna().iloc[0] if s.notna().any() else None
        if isinstance(first, dt.date) and not isinstance(first, dt.datetime):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype("object")
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None,
                                                           (list, np.ndarray)):
            out[c] = s.map(lambda v: None if v is None else tuple(float(x) for x in v))
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("object").where(s.notna(), None)
        else:
            out[c] = s.astype("object").where(s.notna(), None)
    return out


def _sort_key(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, tuple):
        return (2, tuple(round(x, 5) for x in v))
    return (3, str(v)) if isinstance(v, str) else (1, v)


def assert_same(spark_df: DataFrame, expected: pd.DataFrame, rtol: float = 1e-5, atol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), f"columns {list(got.columns)} != {list(expected.columns)}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g, e = _normalise(got), _normalise(expected)
    float_cols = [c for c in g.columns if pd.api.types.is_float_dtype(g[c]) or pd.api.types.is_float_dtype(e[c])]
    exact_cols = [c for c in g.columns if c not in float_cols]
    order = exact_cols + float_cols

    def rows(df):
        recs = [tuple(r) for r in df[order].itertuples(index=False, name=None)]
        return sorted(recs, key=lambda r: tuple(_sort_key(v) for v in r))

    gr, er = rows(g), rows(e)
    n_exact = len(exact_cols)
    for i, (a, b) in enumerate(zip(gr, er)):
        assert a[:n_exact] == b[:n_exact], f"row {i} differs: {a} != {b}"
        for x, y in zip(a[n_exact:], b[n_exact:]):
            if isinstance(x, tuple) or isinstance(y, tuple):
                assert (x is None) == (y is None) and (x is None or np.allclose(x, y, rtol=rtol, atol=atol)), \
                    f"row {i}: {a} != {b}"
                continue
            xn = x is None or (isinstance(x, float) and np.isnan(x))
            yn = y is None or (isinstance(y, float) and np.isnan(y))
            assert xn == yn, f"row {i}: {a} != {b}"
            if not xn:
                assert np.isclose(float(x), float(y), rtol=rtol, atol=atol), f"row {i}: {a} != {b}"
