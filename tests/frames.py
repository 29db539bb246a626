"""Helpers for comparing Spark results with DuckDB statements as bags of
rows: order-free, repeats counted, doubles equal within a relative
tolerance."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

TABLES = (
    "account_sheets",
    "load_batches",
    "sheet_headers",
    "price_sheets",
    "budget_subfunctions",
    "index_base_map",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _split(row) -> tuple[tuple, tuple]:
    """(exact part, float part) of a row."""
    exact, floats = [], []
    for v in row:
        v = _plain(v)
        if isinstance(v, float):
            floats.append(v)
            exact.append("<f>")
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a: float | None, b: float | None, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)


def same_bag(got: list, expected: list, rel: float = 1e-9) -> str | None:
    """None when the two row lists are equal as bags, else a description
    of the difference."""
    if len(got) != len(expected):
        return f"row counts differ: {len(got)} vs {len(expected)}"
    groups: dict[tuple, list[tuple]] = defaultdict(list)
    for r in expected:
        e, f = _split(r)
        groups[e].append(f)
    for r in got:
        e, f = _split(r)
        bucket = groups.get(e)
        if not bucket:
            return f"unexpected row {r}"
        for i, cand in enumerate(bucket):
            if all(_close(x, y, rel) for x, y in zip(f, cand)):
                bucket.pop(i)
                break
        else:
            return f"no close match for {r}; candidates {bucket[:3]}"
    return None


def assert_same_bag(spark_df, sql: str, folder: str, rel: float = 1e-9) -> int:
    cols, expected = duckdb_rows(sql, folder)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = spark_df.collect()
    problem = same_bag(got, expected, rel)
    assert problem is None, problem
    return len(got)
