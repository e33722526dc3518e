"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED = ("ratings_raw", "tags_raw", "movies_raw", "ratings_feed")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if hasattr(v, "as_tuple"):  # Decimal
        return ("num", float(v))
    return ("val", v)


def _key(row):
    out = []
    for v in row:
        kind, x = _norm(v)
        if x is None:
            out.append((0, ""))
        elif kind == "num":
            out.append((1, round(x, 6)))
        else:
            out.append((2, str(x)))
    return tuple(out)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    ka, xa = _norm(a)
    kb, xb = _norm(b)
    if xa is None or xb is None:
        return xa is None and xb is None
    if ka == "num" and kb == "num":
        return math.isclose(xa, xb, rel_tol=rel, abs_tol=abs_tol)
    return xa == xb


def assert_same_rows(spark_df, base_dir: str, sql: str, ordered: bool = False) -> None:
    """Assert the Spark DataFrame and the SQL give the same columns and rows."""
    cols, expected = duckdb_rows(base_dir, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            assert _same(x, y), (a, e)
