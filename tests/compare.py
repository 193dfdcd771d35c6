"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def normalize(rows, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits: int = 6):
    a, e = normalize(actual, digits), normalize(expected, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing.items())[:5]}; extra {len(extra)}: {list(extra.items())[:5]}"
    )
