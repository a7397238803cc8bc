"""The product crawl job: worklist, recorded crawl, listings and errors.

``Crawl`` builds the plans lazily from one data folder; :func:`run_product_crawl`
runs the whole job and writes its outputs:

  <out>/listings/suffix=<s>/     one listing per (product, locale)
  <out>/errors/bucket=<b>/       failed fetches by kind (404, 403, 429, other, retries)
  <out>/documents/               one document per product keyed by locale

On a rerun into the same folder, (product, locale) groups that already have a
stored listing are skipped, and new listings and errors are appended.
"""
from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caratflow.operators import catalog
from caratflow.session import apply_job_conf
from caratflow.sources import crawl_files, files
from caratflow.sources.tables import ShopTables


class Crawl:
    def __init__(self, spark: SparkSession, data_dir: str):
        apply_job_conf(spark)
        self.spark = spark
        self.tables = ShopTables(spark, data_dir)

    @cached_property
    def suffixes(self) -> DataFrame:
        return self.tables.public_suffixes

    @cached_property
    def pairs(self) -> DataFrame:
        return catalog.product_url_pairs(self.tables.shop_events)

    @cached_property
    def worklist(self) -> DataFrame:
        return catalog.build_product_worklist(self.pairs, self.suffixes)

    @cached_property
    def entries(self) -> DataFrame:
        return catalog.locale_worklist(self.worklist, self.suffixes)

    @cached_property
    def decided(self) -> DataFrame:
        return catalog.deciding_attempts(self.tables.fetch_log)

    @cached_property
    def entries_out(self) -> DataFrame:
        return catalog.worklist_outcomes(self.entries, self.decided)

    @cached_property
    def listings(self) -> DataFrame:
        return catalog.crawl_product_listings(self.entries_out)

    @cached_property
    def errors(self) -> DataFrame:
        return catalog.route_fetch_errors(self.entries_out)

    @cached_property
    def stored_listings(self) -> DataFrame:
        """Listings already stored by earlier crawl runs (the crawl files)."""
        return crawl_files.load_product_files(self.tables.crawl_files)


def run_product_crawl(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the crawl job into ``out_dir`` and return the listings it holds.

    Groups already present under ``out_dir/listings`` are not redone.
    """
    c = Crawl(spark, data_dir)
    listings_dir = f"{out_dir}/listings"
    schema = c.listings.schema
    stored = files.read_by_suffix(spark, listings_dir, schema)
    entries_out = c.entries_out
    if stored is not None:
        entries_out = entries_out.join(stored.select("product_id", "suffix").distinct(), ["product_id", "suffix"],
                                       "left_anti")
    # errors first: groups count as done once their listing is stored
    errors = catalog.route_fetch_errors(entries_out)
    known = files.read_stored(spark, f"{out_dir}/errors", errors.schema)
    if known is not None:
        errors = errors.subtract(known.select(errors.columns))
    errors.write.mode("append").partitionBy("bucket").parquet(f"{out_dir}/errors")
    files.write_by_suffix(catalog.crawl_product_listings(entries_out), listings_dir, "append")
    stored = files.read_by_suffix(spark, listings_dir, schema)
    catalog.nest_locales(stored).write.mode("overwrite").parquet(f"{out_dir}/documents")
    return stored
