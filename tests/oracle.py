"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[: -len(".parquet")] for f in os.listdir(tables_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, allow_empty: bool = False) -> int:
    """Assert the Spark DataFrame and the DuckDB statement return the same multiset of rows."""
    cols = spark_df.columns
    got = sorted((tuple(_norm(v, 12) for v in r) for r in spark_df.collect()), key=_sort_key)
    ocols, orows = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in ocols] == [c.lower() for c in cols], (ocols, cols)
    want = sorted((tuple(_norm(v, 12) for v in r) for r in orows), key=_sort_key)
    if not allow_empty:
        assert want, "oracle returned no rows"
    assert len(got) == len(want), f"{len(got)} rows, oracle {len(want)}: {multiset(want) - multiset(got)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {g} differs from oracle row {w}"
    return len(want)
