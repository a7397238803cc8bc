"""Surrogate keys.

A key is the first 15 hex digits (60 bits) of the MD5 of a value's UTF-8
text, read as a bigint.  It is the same in every engine that has MD5, keeps
NULL as NULL, and can never equal the unknown member's key ``-1``.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1
NOT_DEFINED = "Not Defined"


def md5_key(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c.cast("string")), 1, 15), 16, 10).cast("bigint")


def not_defined(col: Column | str, default: str = NOT_DEFINED) -> Column:
    """NULL or empty text becomes a default (``Not Defined``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))
