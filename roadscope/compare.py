"""Comparing query results with reference results, independent of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _plain(value):
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value


def _order_key(value):
    """Total order over cells: NULL first, then numbers, then text, then nested values."""
    if value is None:
        return (0, 0)
    if isinstance(value, bool):
        return (1, float(value))
    if isinstance(value, (int, float)):
        return (1, -math.inf if value != value else float(value))
    if isinstance(value, str):
        return (2, value)
    if isinstance(value, tuple):
        return (3, tuple(_order_key(v) for v in value))
    return (4, str(value))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def differences(actual: Iterable[Sequence], expected: Iterable[Sequence], show: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal).

    Rows are sorted the same way on both sides and compared pairwise; floats
    match within a relative tolerance, everything else exactly.
    """
    a = sorted((_plain(tuple(r)) for r in actual), key=_order_key)
    e = sorted((_plain(tuple(r)) for r in expected), key=_order_key)
    if len(a) != len(e):
        return [f"{len(a)} rows, expected {len(e)}"]
    bad = [(x, y) for x, y in zip(a, e) if not _same(x, y)]
    if not bad:
        return []
    out = [f"{len(bad)} of {len(a)} rows differ"]
    for x, y in bad[:show]:
        out.append(f"  got:      {x}")
        out.append(f"  expected: {y}")
    return out
