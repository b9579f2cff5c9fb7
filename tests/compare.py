"""Row-set comparison of a Spark result with rows from DuckDB, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, bool):
            return (1, str(v))
        if isinstance(v, int):
            return (2, float(v))
        if isinstance(v, float):
            return (2, round(v, 5))
        if isinstance(v, tuple):
            return (3, str([key(x) for x in v]))
        if isinstance(v, (dt.datetime, dt.date)):
            return (4, v.isoformat())
        return (5, str(v))
    return [key(v) for v in row]


def close(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(spark_rows, other_rows, limit: int = 5) -> list[str]:
    """Describe differences between two row multisets; empty when they agree."""
    a = sorted((normalize(r) for r in spark_rows), key=_sort_key)
    b = sorted((normalize(r) for r in other_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if not close(x, y):
            problems.append(f"{x!r} != {y!r}")
            if len(problems) >= limit:
                break
    return problems
