"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math

import duckdb

SOURCE_TABLES = ("crop_yield_raw", "crop_yield_new_year", "retail_orders", "zone_map")


def duckdb_rows(table_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.date):
        return a.date() == b
    return a == b


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets, floats within a relative 1e-6."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
