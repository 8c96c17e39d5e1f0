"""Order-insensitive comparison of Spark and DuckDB results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck_rows, key_len: int):
    """Returns a list of mismatch descriptions (empty when the results agree)."""
    a = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=lambda r: _sort_key(r[:key_len]) + _sort_key(r))
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=lambda r: _sort_key(r[:key_len]) + _sort_key(r))
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(same_value(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n duck {rb}")
            if len(problems) > 5:
                break
    return problems
