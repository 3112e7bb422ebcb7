"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    """A comparable form of a value from Spark or DuckDB."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows(records) -> list[tuple]:
    """Sorted, normalised rows."""
    return sorted((tuple(norm(x) for x in r) for r in records), key=_key)


def _close(x, y) -> bool:
    """Equal, or numbers that rounding to six places set apart."""
    return x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, abs_tol=1.5e-6)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, b = rows(actual), rows(expected)
    if len(a) != len(b) or not all(len(r) == len(s) and all(map(_close, r, s)) for r, s in zip(a, b)):
        sa, sb = set(a), set(b)
        extra = [r for r in a if r not in sb][:5]
        missing = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows; extra {extra}; missing {missing}")
