"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(values) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in values]


def same_rows(got, expected, ordered: bool = False) -> bool:
    g, e = rows(got), rows(expected)
    if ordered:
        return g == e
    return sorted(g, key=_key) == sorted(e, key=_key)


def diff(got, expected) -> str:
    g, e = rows(got), rows(expected)
    missing = [r for r in e if r not in g][:5]
    extra = [r for r in g if r not in e][:5]
    return f"got {len(g)} expected {len(e)}; missing {missing}; extra {extra}"
