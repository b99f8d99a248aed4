"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else repr(v)) for v in row)


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=sort_key)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = as_rows(actual), as_rows(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{context}: {x} != {y}"
