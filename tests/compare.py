"""Result comparison helpers: Spark rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("goodsale", "goodsdaily", "goods_sku_relation", "goodsinfo", "target_skus")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(x):
        if x is None:
            return (1, "", 0)
        if isinstance(x, float):
            return (0, "float", round(x, 3))
        if isinstance(x, tuple):
            return (0, "tuple", str([round(y, 3) if isinstance(y, float) else y for y in x]))
        return (0, type(x).__name__, x)
    return tuple(k(x) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
