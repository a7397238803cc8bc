"""Profiles of geolocated addresses and crawled product documents."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.functions.json_text import as_members, is_object


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, n): exact distinct values per column, NULL counted as
    one value (a struct around the value is never NULL)."""
    agg = df.agg(*[F.count_distinct(F.struct(F.col(c))).alias(c) for c in cols])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n")) for c in cols]))
        .alias("r")).select("r.*")


def missing_counts(df: DataFrame, col_sets: list[list[str]], markers: tuple = ("-",)) -> DataFrame:
    """(columns, n): rows where every column of a set is NULL or a marker."""
    def missing(c):
        return F.col(c).isNull() | F.col(c).isin(*markers)
    aggs = []
    for cols in col_sets:
        cond = missing(cols[0])
        for c in cols[1:]:
            cond = cond & missing(c)
        aggs.append(F.count_if(cond).alias(",".join(cols)))
    agg = df.agg(*aggs)
    names = [",".join(cols) for cols in col_sets]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("columns"), F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias("n"))
        for n in names])).alias("r")).select("r.*")


def group_frequencies(df: DataFrame, cols: list[str], name: str = "number_of_doc") -> DataFrame:
    """Row count per value combination, largest first (NULLs group together)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), *cols)


def distinct_locales(docs: DataFrame) -> DataFrame:
    """Every name of an object-valued member of any document."""
    m = docs.select(F.explode(as_members(F.col("doc"))).alias("k", "v"))
    return m.filter(is_object(F.col("v"))).select(F.col("k").alias("value")).distinct()


def first_locale_fields(docs: DataFrame) -> DataFrame:
    """Member names of each document's first object-valued member, first in
    the document's text order."""
    members = as_members(F.col("doc"))
    keys = F.json_object_keys(F.col("doc_text"))
    first = F.try_element_at(F.filter(keys, lambda k: is_object(F.element_at(members, k))), F.lit(1))
    listing = F.element_at(members, first)
    return (docs.select(F.explode(F.map_keys(as_members(listing))).alias("value")).distinct())


def profile_product_documents(docs: DataFrame) -> DataFrame:
    return (distinct_locales(docs).select(F.lit("domain_name").alias("profile"), "value")
            .unionByName(first_locale_fields(docs).select(F.lit("product_field").alias("profile"), "value")))
