"""Data-quality checks.

Single checks return the failing rows or values, so they can be inspected.
:func:`run_checks` evaluates a declared suite over several tables and returns
one row per check with its failure count: per table, all row-level checks
(not-null, accepted values, ranges) are counted in one aggregation, and all
uniqueness checks in one more, instead of one job per check.
"""
from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """Rows whose ``col`` is NULL (columns ``keep`` returned)."""
    return df.filter(F.col(col).isNull()).select(*keep)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """(value, n): non-null values occurring more than once."""
    return (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))


def check_accepted_values(values: DataFrame, col: str, accepted: DataFrame, accepted_col: str) -> DataFrame:
    """(value, n): non-null values absent from ``accepted`` (exact match)."""
    acc = accepted.select(F.col(accepted_col).alias("_acc")).distinct()
    v = values.select(F.col(col).alias("value")).filter(F.col("value").isNotNull())
    return (v.join(acc, F.col("value") == F.col("_acc"), "left_anti")
            .groupBy("value").agg(F.count(F.lit(1)).alias("n")))


def check_between(df: DataFrame, col: str, lo=None, hi=None, keep: list[str] | None = None) -> DataFrame:
    """Rows whose ``col`` lies outside the inclusive bounds (NULL passes)."""
    return df.filter(out_of_range(F.col(col), lo, hi)).select(*(keep or []), col)


def out_of_range(c: Column, lo=None, hi=None) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < lo)
    if hi is not None:
        cond = cond | (c > hi)
    return F.coalesce(cond, F.lit(False))


@dataclass
class TableChecks:
    """The checks declared on one table."""
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    accepted_values: dict[str, list] = field(default_factory=dict)
    accepted_range: dict[str, tuple] = field(default_factory=dict)


REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint"


def run_checks(tables: dict[str, DataFrame], suite: dict[str, TableChecks]) -> DataFrame:
    """One row per declared check: (table_name, column_name, check_name,
    failures).  For uniqueness, failures counts values occurring more than
    once; for the others, failing rows (NULL passes values and ranges).  A
    column missing from its table raises, naming it."""
    parts = []
    for name, checks in suite.items():
        df = tables[name]
        for col in (checks.not_null + checks.unique + list(checks.accepted_values)
                    + list(checks.accepted_range)):
            if col not in df.columns:
                raise ValueError(f"check on missing column {name}.{col}")
        row_checks = []
        for col in checks.not_null:
            row_checks.append(("not_null", col, F.col(col).isNull()))
        for col, values in checks.accepted_values.items():
            row_checks.append(("accepted_values", col,
                               F.coalesce(~F.col(col).isin(*values), F.lit(False))))
        for col, (lo, hi) in checks.accepted_range.items():
            row_checks.append(("accepted_range", col, out_of_range(F.col(col), lo, hi)))
        if row_checks:
            agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(row_checks)])
            parts.append(agg.select(F.explode(F.array(*[
                F.struct(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                         F.lit(check).alias("check_name"), F.col(f"c{i}").cast("bigint").alias("failures"))
                for i, (check, col, _) in enumerate(row_checks)])).alias("r")).select("r.*"))
        if checks.unique:
            # every checked column's values in one shuffle: (column, value)
            pairs = df.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in checks.unique])).alias("p")).select("p.*").filter(F.col("value").isNotNull())
            dup = (pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                   .filter("n > 1").groupBy("column_name").agg(F.count(F.lit(1)).alias("failures")))
            wanted = df.sparkSession.createDataFrame([(c,) for c in checks.unique], "column_name string")
            parts.append(wanted.join(dup, "column_name", "left").select(
                F.lit(name).alias("table_name"), "column_name", F.lit("unique").alias("check_name"),
                F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(table_name: str, table: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Count the rows whose key has no row in its dimension (NULL passes), one report row per key column."""
    parts = [check_accepted_values(table, col, dim, col).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
             .select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit("relationships").alias("check_name"), "failures") for col, dim in keys.items()]
    return reduce(DataFrame.unionByName, parts)


WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKDAY_SHORT = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def star_suite(star_columns: dict[str, list[str]], year: int = 2020) -> dict[str, TableChecks]:
    """The declared suite of the sales star.

    Not-null on every column of the dimensions and the fact, except the
    optional product attributes after ``max_price`` and the fact's audit
    times; uniqueness on the keys and names the marts join or show; calendar
    values and ranges; non-negative money.
    """
    optional = {"dim_product": ["collection_id", "product_type_value", "product_subtype_id", "store_code",
                                "gender"],
                "fact_sales": ["date_inserted", "date_updated"]}
    unique = {"dim_color": ["color_id", "color_code"], "dim_customer": ["customer_id"],
              "dim_date": ["date_id"], "dim_location": ["location_id"],
              "dim_metal": ["metal_id", "metal_code", "metal_name"], "dim_product": ["product_id"],
              "dim_stone": ["stone_id", "sku", "stone_name"], "dim_store": ["store_id"],
              "fact_sales": ["sale_id"]}
    suite = {}
    for table, cols in star_columns.items():
        skip = set(optional.get(table, []))
        suite[table] = TableChecks(not_null=[c for c in cols if c not in skip], unique=unique.get(table, []))
    suite["dim_date"].accepted_values = {"date_of_week": WEEKDAY_NAMES, "date_of_week_short": WEEKDAY_SHORT,
                                         "is_weekday_or_weekend": ["weekday", "weekend"], "year_number": [year]}
    suite["dim_date"].accepted_range = {"day_of_month": (1, 31), "day_of_year": (1, 366),
                                        "week_of_year": (1, 53), "quarter_number": (1, 4)}
    suite["fact_sales"].accepted_range = {"price": (0, None), "total_in_usd": (0, None)}
    return suite
