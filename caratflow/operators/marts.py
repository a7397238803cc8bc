"""Marts over the sales star."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def revenue_analysis(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                     dim_location: DataFrame) -> DataFrame:
    """One denormalised row per sale: date, month, store name, country,
    quantity and USD revenue.  Dimensions are small: adaptive execution
    broadcasts them from their measured size."""
    d = dim_date.select(F.col("date_id").alias("_d"), "full_date", "year_month")
    s = dim_store.select(F.col("store_id").alias("_s"), "store_name")
    loc = dim_location.select(F.col("location_id").alias("_l"), "country_name")
    j = (fact.join(d, F.col("date_id") == F.col("_d"), "left")
         .join(s, F.col("store_id") == F.col("_s"), "left")
         .join(loc, F.col("location_id") == F.col("_l"), "left"))
    return j.select("sale_id", "order_id", "customer_id", "date_id", "full_date", "year_month",
                    "store_name", F.col("total_in_usd").alias("revenue"), "quantity", "country_name")


def product_performance(fact: DataFrame, dim_product: DataFrame, dim_color: DataFrame,
                        dim_metal: DataFrame, dim_stone: DataFrame) -> DataFrame:
    """Total quantity and USD revenue per catalogued product, colour, metal
    and stone name; sales of uncatalogued products pool under NULL."""
    p = dim_product.select(F.col("product_id").alias("_p"), F.col("product_id").alias("dim_product_id"),
                           "product_name", "sku")
    c = dim_color.select(F.col("color_id").alias("_c"), "color_name")
    m = dim_metal.select(F.col("metal_id").alias("_m"), "metal_name")
    s = dim_stone.select(F.col("stone_id").alias("_st"), "stone_name")
    j = (fact.join(p, F.col("product_id") == F.col("_p"), "left")
         .join(c, F.col("color_id") == F.col("_c"), "left")
         .join(m, F.col("metal_id") == F.col("_m"), "left")
         .join(s, F.col("stone_id") == F.col("_st"), "left"))
    return (j.groupBy(F.col("dim_product_id").alias("product_id"), "product_name", "sku", "color_name",
                      "metal_name", "stone_name")
            .agg(F.sum("quantity").alias("total_quantity"), F.sum("total_in_usd").alias("total_revenue")))


def monthly_revenue_rollup(revenue: DataFrame) -> DataFrame:
    """Revenue, quantity and sale counts by (month, country, store) with
    subtotals per (month, country), per month and a grand total."""
    r = revenue.rollup("year_month", "country_name", "store_name").agg(
        F.grouping_id().alias("_gid"),
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("sales"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return r.select(level.cast("int").alias("level"), "year_month", "country_name", "store_name",
                    "revenue", "quantity", "sales")
