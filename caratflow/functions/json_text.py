"""Strict JSON parsing of text columns.

``try_parse_json`` stops after the first complete value and ignores what
follows.  To accept only text that is exactly one JSON value (white space
around it allowed), the text is parsed wrapped as ``[text,hash]`` with its own
hash: that is the second element only if the text is one complete value, as a
list that ends early, or has more values, holds other text there.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_strict_json(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the variant of ``text_col`` when it is exactly one
    JSON value.  The wrapped text is parsed once, in its own projection."""
    mark = F.xxhash64(text_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text_col, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get("_wrapped", "$[1]", "bigint") == mark
    out = df.withColumn("_wrapped", wrapped).withColumn(
        out_col, F.when(whole, F.try_variant_get("_wrapped", "$[0]", "variant"))).drop("_wrapped")
    return hold(out, out_col)


def quoted_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string, which parsers leave as written.

    The pattern steps over whole strings, so digits inside them stay as they are.
    """
    other = r'[^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+'
    return F.regexp_replace(text, rf"\G({other})(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def json_shape(text: Column) -> Column:
    """JSON text with its values blanked: strings become ``""``, whole numbers 15, numbers with a
    fraction 1.5 and those with only an exponent 1e5.  Member names, lists and nulls stay.

    Texts of equal shape hold the same types at the same places.  Text that is no JSON stays invalid.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    before = rf'(?<before>[^"0-9-]*+(?:{string}[^"0-9-]*+)*+)'
    number = r"-?(?:0|[1-9][0-9]*+)(?=(?<kind>[.eE]?))(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9.eE+-])"
    numbers = F.regexp_replace(text, rf"(?s)\G{before}{number}", "${before}1${kind}5")
    names = rf'(?<names>(?:[^"]*+{string}\s*+:)*+[^"]*+)'
    return F.regexp_replace(numbers, rf"(?s)\G{names}{string}", '${names}""')


def hold(df: DataFrame, name: str) -> DataFrame:
    """Re-emit a computed column through a one-element ``explode``.

    Filters are pushed below projections with every alias replaced by its
    expression; for a column built from a large parse that would copy the
    parse into the filter.  A filter on a generated column stays above the
    generator, so the expression is computed once per row.
    """
    return df.withColumn(name, F.explode(F.array(F.col(name))))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def as_members(v: Column) -> Column:
    """An object variant as map<string, variant> (NULL for non-objects)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_elements(v: Column) -> Column:
    """An array variant as array<variant> (NULL for non-arrays)."""
    return F.try_variant_get(v, "$", "array<variant>")
