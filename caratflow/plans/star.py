"""The sales star built from one data folder.

``Star`` wires the operators together lazily: each property is a DataFrame
plan, built once per instance, so a job that needs several outputs shares
their common subplans (Spark also reuses identical shuffles inside one
query).  Nothing is computed until an action or a write.
"""
from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caratflow.operators import dimensions as dims
from caratflow.operators import geo, marts, sales
from caratflow.session import apply_job_conf, new_run_dir
from caratflow.sources import crawl_files
from caratflow.sources.tables import ShopTables

# Default load time of the fact: 2020-08-05 00:00:00 UTC.
DEFAULT_AS_OF = _dt.datetime(2020, 8, 5, tzinfo=_dt.timezone.utc)


def as_of_column(when: _dt.datetime | None) -> Column:
    """A timestamp literal for an aware datetime (UTC when naive)."""
    when = when or DEFAULT_AS_OF
    if when.tzinfo is None:
        when = when.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(when.timestamp())))


class Star:
    """Lazy plans of every star table for one set of inputs."""

    def __init__(self, spark: SparkSession, data_dir: str, events: DataFrame | None = None,
                 as_of: _dt.datetime | None = None, listings: DataFrame | None = None):
        apply_job_conf(spark)
        self.spark = spark
        self.tables = ShopTables(spark, data_dir)
        self._events = events
        self._listings = listings
        self.as_of = as_of_column(as_of)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a step into the shared folder once, for all that builds on it."""
        path = new_run_dir(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # inputs -----------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        return self._events if self._events is not None else self.tables.shop_events

    @cached_property
    def ranges(self) -> DataFrame:
        return self.tables.ip_ranges

    @cached_property
    def rates(self) -> DataFrame:
        return self.tables.currency_rates

    @cached_property
    def code_names(self) -> DataFrame:
        return self.tables.option_code_names

    # catalogue --------------------------------------------------------
    @cached_property
    def listings(self) -> DataFrame:
        if self._listings is not None:
            return self._listings
        return crawl_files.load_product_files(self.tables.crawl_files)

    @cached_property
    def picked(self) -> DataFrame:
        return dims.pick_product_listing(self.listings)

    # geolocation ------------------------------------------------------
    @cached_property
    def visitor_ips(self) -> DataFrame:
        return geo.distinct_ips(self.events)

    @cached_property
    def locations(self) -> DataFrame:
        return geo.geolocate_ips(self.visitor_ips, self.ranges)

    @cached_property
    def invalid_ips(self) -> DataFrame:
        return geo.invalid_ips(self.visitor_ips)

    @cached_property
    def bridge(self) -> DataFrame:
        return dims.ip_location_bridge(self.locations)

    # dimensions -------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.events)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.events)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dims.dim_store(self.events)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dims.dim_location(self.bridge)

    @cached_property
    def option_values(self) -> DataFrame:
        return dims.option_values(self.events)

    @cached_property
    def dim_color(self) -> DataFrame:
        return dims.dim_color(self.option_values, self.code_names)

    @cached_property
    def dim_metal(self) -> DataFrame:
        return dims.dim_metal(self.option_values, self.code_names)

    @cached_property
    def catalog_stones(self) -> DataFrame:
        return dims.catalog_stones(self.picked)

    @cached_property
    def observed_stones(self) -> DataFrame:
        return dims.observed_stones(self.option_values)

    @cached_property
    def dim_stone(self) -> DataFrame:
        return dims.dim_stone(self.catalog_stones, self.observed_stones)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.picked)

    # sales ------------------------------------------------------------
    @cached_property
    def checkout_lines(self) -> DataFrame:
        return sales.checkout_lines(self.events)

    @cached_property
    def earliest(self) -> DataFrame:
        return sales.earliest_checkouts(self.checkout_lines)

    # Sales need these steps several times.  Each is computed once, and the events are
    # read once for the checkouts and once for the page options.
    @cached_property
    def kept_earliest(self) -> DataFrame:
        return self._keep(self.earliest, "earliest-checkouts")

    @cached_property
    def kept_picked(self) -> DataFrame:
        return self._keep(self.picked, "picked-listings")

    @cached_property
    def kept_options(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The colour, metal and stone dimensions."""
        values = self._keep(self.option_values, "option-values")
        stones = dims.dim_stone(dims.catalog_stones(self.kept_picked), dims.observed_stones(values))
        return (dims.dim_color(values, self.code_names), dims.dim_metal(values, self.code_names),
                self._keep(stones, "stones"))

    @cached_property
    def staged(self) -> DataFrame:
        return sales.staged_sales(self.kept_earliest, self.kept_picked, *self.kept_options, self.rates)

    @cached_property
    def sale_locations(self) -> DataFrame:
        """Location keys of just the addresses that have checkouts; the
        same keys as the full address bridge, for far fewer lookups."""
        ips = self.kept_earliest.select(F.col("ip_address").alias("ip")).distinct()
        return dims.ip_location_bridge(geo.geolocate_ips(ips, self.ranges))

    @cached_property
    def fact(self) -> DataFrame:
        return sales.fact_sales(self.staged, self.sale_locations, self.as_of)

    # marts ------------------------------------------------------------
    @cached_property
    def revenue(self) -> DataFrame:
        # the fact's location keys come from the sales' own addresses, so
        # their places are found among those addresses' locations
        return marts.revenue_analysis(self.fact, self.dim_date, self.dim_store,
                                      dims.dim_location(self.sale_locations))

    @cached_property
    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.fact, dims.dim_product(self.kept_picked), *self.kept_options)

    # the star as a dictionary of plans
    def dimensions(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_customer": self.dim_customer,
                "dim_store": self.dim_store, "dim_location": self.dim_location,
                "dim_color": self.dim_color, "dim_metal": self.dim_metal,
                "dim_product": self.dim_product, "dim_stone": self.dim_stone}
