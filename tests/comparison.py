"""Comparing a job's rows with those of a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

PROJECT_TABLES = (
    "loan_acquisitions", "loan_performance", "vehicle_purchases", "new_purchases", "expert_forecasts", "new_forecasts",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):
        return round(float(v), digits)
    return v


def rows_of(records, columns, digits):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c] if not isinstance(r, tuple) else r[i], digits) for i, c in enumerate(columns)))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, con, sql, digits=7):
    """The Spark result and the SQL result hold the same rows, doubles rounded."""
    columns = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], columns, digits)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == columns, (names, columns)
    want = rows_of(res.fetchall(), columns, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
