"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import numpy as np

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _sort_key(row, digits=6):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{v:.{digits}f}"))
        else:
            out.append((1, str(v)))
    return out


def int_or(v):
    """``v`` as a whole number, or None when it has none."""
    return int(v) if math.isfinite(v) and float(v).is_integer() else None


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and a == int_or(a) and b == int_or(b):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel=1e-6, abs_=1e-6) -> None:
    """Same columns (by name) and the same rows as a multiset, floats within tolerance."""
    left = spark_df.toPandas() if not isinstance(spark_df, pd.DataFrame) else spark_df
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a = sorted(_rows(left), key=_sort_key)
    b = sorted(_rows(duck_df), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def assert_same_by_key(spark_df, duck_df: pd.DataFrame, key: list[str], rel=1e-6, abs_=1e-6) -> None:
    """Same key set, and per key the same values within tolerance."""
    left = spark_df.toPandas() if not isinstance(spark_df, pd.DataFrame) else spark_df
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    assert not left.duplicated(key).any(), "key repeats in the result"
    assert len(left) == len(duck_df), f"row counts differ: {len(left)} vs {len(duck_df)}"
    m = left.merge(duck_df, on=key, how="outer", suffixes=("_s", "_d"), indicator=True)
    assert (m["_merge"] == "both").all(), "key sets differ"
    bad = []
    for c in left.columns:
        if c in key:
            continue
        for x, y in zip(m[f"{c}_s"], m[f"{c}_d"]):
            if not _close(_norm(x), _norm(y), rel, abs_):
                bad.append((c, x, y))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:5]}"
