"""Result comparison for tests: same rows as a multiset, doubles within tolerance."""

from __future__ import annotations

import decimal
import math

from pyspark.sql import DataFrame


def _cell(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert two row lists are equal as multisets, doubles compared with a tolerance."""
    a = sorted((tuple(_cell(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_cell(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n  actual   {x}\n  expected {y}")


def assert_matches_sql(df: DataFrame, con, sql: str) -> None:
    """Compare a DataFrame with a DuckDB query: column names, then rows."""
    rel = con.sql(sql)
    assert df.columns == rel.columns, f"columns {df.columns} != {rel.columns}"
    assert_same_rows(collect_rows(df), rel.fetchall())
