"""The shop's Parquet tables.

Each table lives in ``<data_dir>/<name>.parquet``.  Readers return lazy
DataFrames: Catalyst prunes columns (nested ones included) and pushes filters
into the Parquet scan, so callers should select what they need and filter
early.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables that grow with the data set, and fixed lookups.
GROWING = ("shop_events", "event_lines", "fetch_log", "crawl_files")
LOOKUPS = ("ip_ranges", "currency_rates", "option_code_names", "public_suffixes")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class ShopTables:
    """Lazy access to the shop's tables in one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in GROWING or name in LOOKUPS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
