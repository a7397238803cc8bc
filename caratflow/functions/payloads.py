"""The product record embedded in a product page.

Pages assign a JSON object to a script variable (``var react_data = {...};``).
The payload is the first ``{`` after the assignment through the first ``}``
directly followed by ``;`` — even when that falls inside a JSON string, as
the page scripts themselves do.  A payload is valid when it is one JSON
object whose ``product_id`` is present and not null, false, zero, or an
empty string, list or object.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caratflow.functions.json_text import hold, with_strict_json

DEFAULT_VARIABLE = "react_data"


def payload_pattern(variable: str = DEFAULT_VARIABLE) -> str:
    return r"(?s)var\s+" + variable + r"\s*=\s*(\{.*?\});"


def payload_text(html: Column | str, variable: str = DEFAULT_VARIABLE) -> Column:
    """The payload text, or NULL when the page has no match."""
    c = F.col(html) if isinstance(html, str) else html
    t = F.regexp_extract(c, payload_pattern(variable), 1)
    return F.when(c.isNotNull() & (t != ""), t)


def truthy(v: Column) -> Column:
    """Whether a JSON value is present and not null, false, 0, "", [] or {}."""
    s = F.schema_of_variant(v)
    num = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | s.startswith("DECIMAL")
    return (F.when(v.isNull() | (s == "VOID"), False)
            .when(s == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(num, F.try_variant_get(v, "$", "double") != 0)
            .when(s == "STRING", F.try_variant_get(v, "$", "string") != "")
            .when(s.startswith("ARRAY"), F.try_variant_get(v, "$[0]", "variant").isNotNull())
            .when(s.startswith("OBJECT"), F.size(F.map_keys(
                F.try_variant_get(v, "$", "map<string,variant>"))) > 0)
            .otherwise(False))


def with_payload(df: DataFrame, html_col: str = "html", variable: str = DEFAULT_VARIABLE) -> DataFrame:
    """Add ``payload_text`` (NULL without a match), ``payload`` (the payload
    as a variant when it is one JSON object) and ``payload_valid``."""
    d = df.withColumn("payload_text", payload_text(F.col(html_col), variable))
    d = with_strict_json(d, "payload_text", "_json")
    d = d.withColumn("payload", F.when(
        F.coalesce(F.schema_of_variant("_json").startswith("OBJECT"), F.lit(False)), F.col("_json")))
    d = d.drop("_json").withColumn("payload_valid", payload_is_valid(F.col("payload")))
    return hold(d, "payload_valid")


def payload_is_valid(v: Column) -> Column:
    return F.coalesce(v.isNotNull() & truthy(F.try_variant_get(v, "$.product_id", "variant")), F.lit(False))
