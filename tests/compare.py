"""Order-insensitive comparison of result tables with a float tolerance."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "measurements", "pair_lines", "series_lines", "vector_lines", "libsvm_lines", "dense_rows",
    "labeled_points", "matrix_entries", "weight_entries", "stratum_fractions", "expected_shares",
    "lineitem", "customer", "orders", "part", "embeddings",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v))
        for v in row
    )


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_rows, sql_rows, rel=1e-9, abs_tol=1e-9, label=""):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows against {len(right)}"
    for x, y in zip(left, right):
        assert close(x, y, rel, abs_tol), f"{label}: {x} != {y}"
