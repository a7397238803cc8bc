"""Runtime types of JSON values held as variants."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings unquoted, null as NULL, anything else as
    its JSON text (booleans true/false, numbers, arrays, objects)."""
    return F.try_variant_get(v, "$", "string")


def variant_integer(v: Column) -> Column:
    """bigint of an integer JSON value or integral text; NULL otherwise."""
    s = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (F.when(s.isin(*INTEGER_VARIANT_TYPES) | ((s == "STRING") & text.rlike(r"^[+-]?[0-9]+\z")),
                   text.try_cast("bigint")))


def variant_double(v: Column) -> Column:
    """double of any JSON number; NULL otherwise."""
    s = F.schema_of_variant(v)
    return F.when(s.isin(*INTEGER_VARIANT_TYPES, "DOUBLE", "FLOAT") | s.startswith("DECIMAL"),
                  F.try_variant_get(v, "$", "double"))
