"""Comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_=1e-6) -> str | None:
    """None when both row lists hold the same multiset (doubles compared with tolerance)."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return f"width differs at row {i}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or x == "nan" or y == "nan":
                    if x != y:
                        return f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            elif x != y:
                return f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
    return None


def duck_rows(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same(actual_df, expected: list[tuple]) -> None:
    problem = same_rows(rows_of(actual_df), expected)
    assert problem is None, problem


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
