"""Comparison helpers: DuckDB over the same Parquet tables, and tolerant row matching."""

from __future__ import annotations

import math
import os

TABLES = ["card_txns", "feed_lines", "score_requests", "run_requests"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _one_key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float) and math.isnan(v):
        return (4, 0)
    if isinstance(v, (int, float)):
        return (2, v)  # ints keep full precision: ids exceed a double's 53 bits
    return (3, repr(_norm(v)))


def _key(row):
    return tuple(_one_key(v) for v in row)


def close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: list, want: list, rel=1e-9, abs_=1e-12) -> None:
    """Order-insensitive multiset comparison with float tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(r) for r in got), key=_key)
    w = sorted((tuple(r) for r in want), key=_key)
    for i, (x, y) in enumerate(zip(g, w)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        assert all(close(a, b, rel, abs_) for a, b in zip(x, y)), f"row {i} differs:\n got {x}\nwant {y}"
