"""Comparing query results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((v is None, round(v, 4) if isinstance(v, float) else v if v is not None else 0) for v in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def same_bag(left, right, rel=1e-9, abs_tol=1e-6):
    """True when two row lists hold the same rows, floats compared loosely."""
    a, b = normalise(left), normalise(right)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row {i} widths differ"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"row {i}: {x} vs {y}"
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i}: {x} vs {y}"
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, ""
