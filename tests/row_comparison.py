"""Comparing query results from Spark and DuckDB, whatever their row order."""

from __future__ import annotations

import datetime as dt
import math


def normalize(value):
    """A value in a form that compares equal across Spark and DuckDB results."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return normalize(value.item())
        except (ValueError, TypeError):
            return value
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison of two lists of row tuples, floats within tolerance."""
    a = sorted((tuple(normalize(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(normalize(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            elif isinstance(va, tuple) and isinstance(ve, tuple):
                assert len(va) == len(ve)
                for x, y in zip(va, ve):
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)
