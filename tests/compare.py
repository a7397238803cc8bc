"""Comparing query results as multisets of rows."""
from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import Row


def norm(v, places: int = 6):
    """A hashable, engine-neutral form of a value."""
    if isinstance(v, Row):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(norm(r, places) for r in df.collect())


def rows_of_duck(con, sql: str, places: int = 6) -> Counter:
    return Counter(norm(tuple(r), places) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
