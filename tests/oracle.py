"""Comparing a Spark result with its DuckDB reference query, as unordered multisets."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["visit_batch_01", "visit_batch_02", "visit_batch_03"]


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, sql: str, folder: str, ordered: bool = False) -> None:
    cols, expected = run_sql(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    e, g = normalized(expected), normalized(got)
    assert len(g) == len(e), (len(g), len(e))
    diff = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diff, diff[:5]


def percent(part, whole):
    """``part / whole`` in percent, rounded half up to two decimals."""
    if part is None or not whole:
        return None
    return float(decimal.Decimal(repr(part / whole * 100)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))
