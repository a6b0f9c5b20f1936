"""Comparison helpers: rows as sorted, float-rounded tuples."""

from __future__ import annotations

import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
