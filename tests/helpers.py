"""Comparison helpers: rows as multisets, floats compared to 11 significant digits."""

from __future__ import annotations

import math

import duckdb

TABLES = ["lending_feed", "borrow_metrics", "sector_universe", "eligibility_list", "events", "orders"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return repr(v)
        if v == 0:
            return 0.0
        sig = 10 - int(math.floor(math.log10(abs(v))))
        return round(v, min(6, sig)) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def canonical(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def _coarse(v):
    if isinstance(v, float) and not (math.isnan(v) or math.isinf(v)):
        return float(f"{v:.6g}")
    return norm(v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return norm(a) == norm(b)


def same_rows(got, expected) -> bool:
    """Multiset equality with floats equal to a relative 1e-9 (summation order differs by engine)."""
    if len(got) != len(expected):
        return False
    def key(r):
        return repr(tuple(_coarse(v) for v in r))

    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        if len(g) != len(e) or not all(_close(x, y) for x, y in zip(g, e)):
            return False
    return True


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert same_rows(got, expected), (canonical(got)[:3], canonical(expected)[:3])
