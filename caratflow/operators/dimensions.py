"""Dimensions of the sales star.

Each dimension is a small distinct set drawn from a large input: the
distinct (or grouped) step runs with map-side partial aggregation, so the
shuffle carries at most one row per key per task.  Dimensions with an
unknown member get one extra row with key ``-1`` and text ``Not Defined``.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.functions.calendar import date_id, sunday_week, utc_date
from caratflow.functions.keys import NOT_DEFINED, UNKNOWN_KEY, md5_key, not_defined
from caratflow.operators.dedupe import keep_one_per_key
from caratflow.operators.geo import location_key_text


def _unknown(spark, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


# ---------------------------------------------------------------- date

def dim_date(events: DataFrame) -> DataFrame:
    """One row per observed UTC date with calendar attributes."""
    d = (events.select(utc_date("time_stamp").alias("full_date"))
         .filter(F.col("full_date").isNotNull()).distinct())
    return d.select(
        date_id(F.col("full_date")).alias("date_id"), "full_date",
        F.date_format("full_date", "EEEE").alias("date_of_week"),
        F.date_format("full_date", "EEE").alias("date_of_week_short"),
        F.when(F.dayofweek("full_date").isin(1, 7), "weekend").otherwise("weekday")
        .alias("is_weekday_or_weekend"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofyear("full_date").alias("day_of_year"),
        sunday_week(F.col("full_date")).alias("week_of_year"),
        F.quarter("full_date").alias("quarter_number"),
        F.year("full_date").alias("year_number"),
        F.date_format("full_date", "yyyyMM").alias("year_month"))


# ---------------------------------------------------------------- customer

def dim_customer(events: DataFrame) -> DataFrame:
    """Distinct device and visitor attribute combinations plus the unknown
    member (added even if an equal row exists)."""
    d = events.select(
        F.coalesce(F.col("device_id"), F.lit("-1")).alias("customer_id"),
        not_defined("email_address").alias("email_address"),
        not_defined("user_agent").alias("user_agent"),
        not_defined("user_id_db").alias("user_id_db"),
        not_defined("resolution").alias("resolution")).distinct()
    unknown = _unknown(events.sparkSession,
                       "customer_id string, email_address string, user_agent string, "
                       "user_id_db string, resolution string",
                       ("-1",) + (NOT_DEFINED,) * 4)
    return d.unionByName(unknown)


# ---------------------------------------------------------------- store

def dim_store(events: DataFrame) -> DataFrame:
    d = events.select("store_id").distinct().select(
        "store_id", F.concat(F.lit("Store "), F.col("store_id")).alias("store_name"))
    return d.unionByName(_unknown(events.sparkSession, "store_id string, store_name string",
                                  ("-1", NOT_DEFINED)))


# ---------------------------------------------------------------- location

def ip_location_bridge(locations: DataFrame) -> DataFrame:
    """Every geolocated address with its location key and cleaned names."""
    def clean(c):
        return F.when(F.col(c).isNull() | (F.col(c) == "-"), F.lit(NOT_DEFINED)).otherwise(F.col(c))
    b = locations.select(
        md5_key(location_key_text()).alias("location_id"), F.col("ip").alias("ip_address"),
        clean("country").alias("country_name"), clean("country_short").alias("country_short"),
        clean("region").alias("region_name"), clean("city").alias("city_name"))
    return b.unionByName(_unknown(
        locations.sparkSession,
        "location_id bigint, ip_address string, country_name string, country_short string, "
        "region_name string, city_name string", (UNKNOWN_KEY,) + (NOT_DEFINED,) * 5))


def dim_location(bridge: DataFrame) -> DataFrame:
    return bridge.drop("ip_address").distinct()


# ---------------------------------------------------------------- colour, metal

def option_values(events: DataFrame) -> DataFrame:
    """Distinct (option_label, value_label, diamond) of every page option
    element: one scan of the events' options feeds the colour, metal and
    observed-stone dimensions, and the distinct set is small.  The three
    fields are taken from the option list before it is exploded, so the
    Parquet scan reads only those fields of each element."""
    zipped = F.arrays_zip(F.col("option.option_label").alias("option_label"),
                          F.col("option.value_label").alias("value_label"),
                          F.col("option.diamond").alias("diamond"))
    o = events.select(F.explode(zipped).alias("o"))
    return o.select(F.col("o.option_label").alias("option_label"), F.col("o.value_label").alias("value_label"),
                    F.col("o.diamond").alias("diamond")).distinct()


def alloy_labels(values: DataFrame) -> DataFrame:
    """value_label of every page option element labelled exactly ``alloy``."""
    return values.filter(F.col("option_label") == "alloy").select(F.col("value_label").alias("label"))


def color_code(label):
    """Text before the first ``-`` (the whole label if none)."""
    return F.substring_index(label, "-", 1)


def metal_code(label):
    """After the first ``-`` (from the start if none) up to the first ``&``;
    empty when that ``&`` lies before the start."""
    start = F.instr(label, "-") + 1
    amp = F.instr(label, "&")
    return (F.when(amp == 0, label.substr(start, F.length(label)))
            .when(amp < start, F.lit(""))
            .otherwise(label.substr(start, amp - start)))


def _named_codes(codes: DataFrame, names: DataFrame, kind: str, prefix: str) -> DataFrame:
    lookup = (
        names.filter(F.col("kind") == kind).select(F.col("code").alias("_code"), F.col("name").alias("_name"))
        .distinct())
    d = codes.join(lookup, F.col("code") == F.col("_code"), "left")
    d = d.select(md5_key("code").alias(f"{prefix}_id"), F.col("code").alias(f"{prefix}_code"),
                 F.coalesce("_name", F.lit("Undefined")).alias(f"{prefix}_name"))
    return d.unionByName(_unknown(codes.sparkSession,
                                  f"{prefix}_id bigint, {prefix}_code string, {prefix}_name string",
                                  (UNKNOWN_KEY, NOT_DEFINED, NOT_DEFINED)))


def dim_color(values: DataFrame, code_names: DataFrame) -> DataFrame:
    """Colour codes of alloy labels; ``values`` is :func:`option_values`."""
    codes = (alloy_labels(values).select(color_code(F.col("label")).alias("code"))
             .filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct())
    return _named_codes(codes, code_names, "color", "color")


def dim_metal(values: DataFrame, code_names: DataFrame) -> DataFrame:
    """Metal codes of alloy labels; ``values`` is :func:`option_values`."""
    codes = (alloy_labels(values).select(metal_code(F.col("label")).alias("code"))
             .filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct())
    return _named_codes(codes, code_names, "metal", "metal")


# ---------------------------------------------------------------- product

PICKED_TEXT = ["suffix", "product_name", "sku", "type_id", "min_price", "max_price", "collection_id",
               "product_type_value", "gender"]
PICKED_COLUMNS = ["product_id", "tier", "suffix", "product_name", "sku", "attribute_set_id", "type_id",
                  "min_price", "max_price", "collection_id", "product_type_value", "category",
                  "store_code", "gender", "stone", "color", "alloy"]
# Names made of ASCII letters, digits, white space, '-', '.' and ','.
PLAIN_NAME = r"^[A-Za-z0-9 \t\n\r\f.,-]+\z"


def pick_product_listing(listings: DataFrame) -> DataFrame:
    """One listing per product by three tiers, defaults filled.

    Tier 1: a ``$`` price, smallest price text; tier 2: a plain ASCII name,
    smallest name; tier 3: the smallest suffix.  Ties go to the smaller
    suffix.  A single window per product picks the winner.
    """
    tier = (F.when(F.col("min_price").startswith("$"), 1)
            .when(F.col("product_name").rlike(PLAIN_NAME), 2).otherwise(3))
    rank_key = (F.when(F.col("tier") == 1, F.col("min_price"))
                .when(F.col("tier") == 2, F.col("product_name")).otherwise(F.lit("")))
    p = (listings.filter(F.col("product_id").isNotNull())
         .select("product_id", "suffix", "product_name", "sku", "attribute_set_id", "type_id",
                 "min_price", "max_price", "collection_id", "product_type_value", "category",
                 "store_code", "gender", "stone", "color", "alloy")
         .withColumn("tier", tier).withColumn("_rank_key", rank_key))
    p = keep_one_per_key(p, ["product_id"], ["tier", "_rank_key", "suffix"])
    cols = {c: not_defined(c) for c in PICKED_TEXT}
    cols["store_code"] = not_defined("store_code", "-1")
    cols["attribute_set_id"] = F.coalesce("attribute_set_id", F.lit(UNKNOWN_KEY).cast("bigint"))
    cols["category"] = F.coalesce("category", F.lit(UNKNOWN_KEY).cast("bigint"))
    cols["gender"] = F.when((F.col("tier") == 3) & (F.col("gender") == "false"), F.lit(NOT_DEFINED)) \
        .otherwise(not_defined("gender"))
    return p.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in PICKED_COLUMNS])


def dim_product(picked: DataFrame) -> DataFrame:
    pid = F.when(F.col("product_id").rlike(r"^[+-]?[0-9]+\z"), F.col("product_id").try_cast("bigint"))
    d = picked.select(
        pid.alias("product_id"), "suffix", "product_name", "sku", "attribute_set_id", "type_id",
        "min_price", "max_price", "collection_id", "product_type_value",
        F.col("category").alias("product_subtype_id"), "store_code", "gender")
    unknown = _unknown(
        picked.sparkSession,
        "product_id bigint, suffix string, product_name string, sku string, attribute_set_id bigint, "
        "type_id string, min_price string, max_price string, collection_id string, "
        "product_type_value string, product_subtype_id bigint, store_code string, gender string",
        (UNKNOWN_KEY, NOT_DEFINED, NOT_DEFINED, NOT_DEFINED, UNKNOWN_KEY, NOT_DEFINED, NOT_DEFINED,
         NOT_DEFINED, NOT_DEFINED, NOT_DEFINED, UNKNOWN_KEY, "-1", NOT_DEFINED))
    return d.unionByName(unknown)


# ---------------------------------------------------------------- stone

# Stone titles preferred as display names, ahead of shorter titles.
PREFERRED_STONE_TITLES = ["Black Diamond", "Zirconia", "Brilliant", "Fire Opal", "Green Diamond",
                          "Sapphire", "Smoky Quartz", "Sultan Stone"]


def catalog_stones(picked: DataFrame) -> DataFrame:
    """One row per raw stone SKU of the picked listings with its best title."""
    s = picked.select(F.explode("stone").alias("s")).select("s.*")
    t = F.col("default_title")
    order = F.when(t.isNotNull(), F.struct(
        F.when(t.isin(*PREFERRED_STONE_TITLES), 0).otherwise(1).alias("p"),
        F.length(t).alias("n"), t.alias("t")))
    g = s.groupBy("sku").agg(F.min_by(t, order).alias("default_title"),
                             F.min("configure_quality").alias("configure_quality"),
                             F.min("stone_group").alias("stone_group"))
    return g.select(F.lower("sku").alias("sku"), "default_title", "configure_quality", "stone_group")


def observed_stones(values: DataFrame) -> DataFrame:
    """Lower-cased stone values chosen in page options; ``values`` is
    :func:`option_values`."""
    lab, val = F.col("option_label"), F.col("value_label")
    picked = F.when(lab.isNotNull() & ~lab.isin("alloy", "pear") & val.isNotNull() & (val != ""),
                    F.lower(val))
    diamond = F.when(F.col("diamond").isNotNull(), F.lower("diamond"))
    both = values.select(F.explode(F.array(picked, diamond)).alias("stone_sku"))
    return both.filter(F.col("stone_sku").isNotNull()).distinct()


def dim_stone(catalog: DataFrame, observed: DataFrame) -> DataFrame:
    """Catalogue stones keyed by title, then observed uncatalogued SKUs, then
    the unknown member; one row per stone name."""
    cat = catalog.select(md5_key("default_title").alias("stone_id"), "sku",
                         F.col("default_title").alias("stone_name"), "configure_quality", "stone_group",
                         F.lit(0).alias("_src"))
    known = catalog.select(F.col("sku").alias("_sku")).filter(F.col("_sku").isNotNull()).distinct()
    obs = (observed.join(known, F.col("stone_sku") == F.col("_sku"), "left_anti")
           .select(md5_key("stone_sku").alias("stone_id"), F.col("stone_sku").alias("sku"),
                   F.col("stone_sku").alias("stone_name"), F.lit(NOT_DEFINED).alias("configure_quality"),
                   F.lit(NOT_DEFINED).alias("stone_group"), F.lit(1).alias("_src")))
    unknown = _unknown(catalog.sparkSession,
                       "stone_id bigint, sku string, stone_name string, configure_quality string, "
                       "stone_group string, _src int",
                       (UNKNOWN_KEY, NOT_DEFINED, NOT_DEFINED, NOT_DEFINED, NOT_DEFINED, 2))
    rows = cat.unionByName(obs).filter(F.col("sku").isNotNull() & (F.col("sku") != "")).unionByName(unknown)
    order = ["_src", F.col("sku").asc_nulls_last(), F.col("configure_quality").asc_nulls_last(),
             F.col("stone_group").asc_nulls_last()]
    return (keep_one_per_key(rows, ["stone_name"], order)
            .select("stone_id", "sku", "stone_name", "configure_quality", "stone_group"))
