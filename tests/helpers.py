"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from tests.conftest import TABLES


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and v == 0.0:
        return ("zero", math.copysign(1.0, v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(got, want) -> None:
    g, w = as_multiset(got), as_multiset(want)
    if g != w:
        only_g = list((g - w).items())[:5]
        only_w = list((w - g).items())[:5]
        raise AssertionError(f"{sum(g.values())} vs {sum(w.values())} rows; "
                             f"only ours: {only_g}; only expected: {only_w}")


def assert_close_rows(got, want, rel: float = 1e-9) -> None:
    """Row sets equal, with floats compared to a relative tolerance."""
    key = lambda r: tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else v) for v in r)
    g = sorted((tuple(r) for r in got), key=key)
    w = sorted((tuple(r) for r in want), key=key)
    assert len(g) == len(w), f"{len(g)} vs {len(w)} rows"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
                if x == 0.0 and y == 0.0:
                    assert math.copysign(1.0, x) == math.copysign(1.0, y), ("sign of zero", a, b)
            else:
                assert x == y, (a, b)
