"""Multiset comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, dt.datetime) and v.time() == dt.time():
            out.append((2, str(v.date())))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a if not isinstance(a, dt.datetime) else a.date()
            b = b if not isinstance(b, dt.datetime) else b.date()
        return a == b
    return a == b


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None) -> None:
    """Assert the Spark DataFrame holds the same rows as ``expected``,
    as a multiset, comparing doubles with a small relative tolerance."""
    columns = list(columns or spark_df.columns)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    exp = rows_of(expected.to_dict("records"), columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n got {g}\n exp {e}"
