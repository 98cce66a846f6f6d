"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("title_basics", "title_ratings", "title_crew", "holdout_titles")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def normalise(rows, digits: int = 7) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def _close(a, b, digits: int) -> bool:
    """Equality where floating-point values may differ by one unit of the last digit, so no rounding border splits them."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) < 1.5 * 10**-digits
    return a == b


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 7) -> None:
    cols, expected = duck_rows(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalise(df.collect(), digits)
    want = normalise(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want) if not _close(g, w, digits)]
    assert not mismatched, mismatched[:5]
