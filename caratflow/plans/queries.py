"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  ``data_dir`` is
a folder holding the shop's Parquet tables (``shop_events.parquet``,
``crawl_files.parquet``, ...).  Queries are lazy; jobs that must write
outputs live in the other modules of this package.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caratflow.functions.numbers import parse_price
from caratflow.operators import (behaviour, catalog, geo, graph, marts, price_history, profile, quality, sales,
                                 shopping)
from caratflow.plans import jobs
from caratflow.plans.crawl import Crawl
from caratflow.plans.star import Star
from caratflow.session import apply_job_conf, new_run_dir
from caratflow.sources import crawl_files, files
from caratflow.sources.tables import ShopTables


# ----------------------------------------------------------------- sales

def checkout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed checkouts unnested to one row per cart line."""
    return Star(spark, data_dir).checkout_lines


def earliest_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout lines without replays: each sale at its earliest time."""
    return Star(spark, data_dir).earliest


def order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per sale before any option fan-out."""
    return sales.order_quantities(Star(spark, data_dir).earliest)


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cart price text parsed by the five locale rules."""
    return sales.normalize_prices(Star(spark, data_dir).events)


def attach_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD rate of each earliest checkout line by its raw currency symbol."""
    s = Star(spark, data_dir)
    return sales.attach_exchange_rates(s.earliest, s.rates)


def resolve_line_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stone, colour and metal keys of each sale's chosen options."""
    s = Star(spark, data_dir)
    return sales.resolve_line_options(s.earliest, s.picked, s.dim_color, s.dim_metal, s.dim_stone)


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One priced sale row per order, product and address."""
    return sales.stage_sales(Star(spark, data_dir).staged)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact at the default load time."""
    return Star(spark, data_dir).fact


def revenue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue mart: one denormalised row per sale."""
    return Star(spark, data_dir).revenue


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product mart: quantity and revenue per product, colour, metal, stone."""
    return Star(spark, data_dir).product_performance


# ----------------------------------------------------------------- geolocation

def distinct_visitor_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitor addresses: the lookup work for geolocation."""
    return Star(spark, data_dir).visitor_ips


def geolocate_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, region and city of every valid visitor address."""
    return Star(spark, data_dir).locations


def invalid_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor addresses that are not valid address text."""
    return Star(spark, data_dir).invalid_ips


def ip_location_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geolocated address with its location key."""
    return Star(spark, data_dir).bridge


# ----------------------------------------------------------------- dimensions

def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_date


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_customer


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_store


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_location


def dim_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_color


def dim_metal(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_metal


def pick_product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).picked


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_product


def catalog_stones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).catalog_stones


def observed_stones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).observed_stones


def dim_stone(spark: SparkSession, data_dir: str) -> DataFrame:
    return Star(spark, data_dir).dim_stone


def load_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed listing per product and locale from the crawl files."""
    return Star(spark, data_dir).listings


# ----------------------------------------------------------------- catalogue and crawl

def product_url_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event type, product, page URL) pairs revealed by browse events."""
    return Crawl(spark, data_dir).pairs


def urls_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.urls_by_event_type(Crawl(spark, data_dir).pairs)


def split_url_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Crawl(spark, data_dir)
    return catalog.split_url_domains(c.tables.shop_events, c.suffixes)


def build_product_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's sorted list of crawlable product-page URLs."""
    return Crawl(spark, data_dir).worklist


def locale_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return Crawl(spark, data_dir).entries


def canonicalize_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.canonicalize_product_urls(Crawl(spark, data_dir).pairs)


def templated_catalog_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.templated_catalog_urls(Crawl(spark, data_dir).entries)


def extract_product_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.extract_product_payloads(Crawl(spark, data_dir).tables.fetch_log)


def pivot_option_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.pivot_option_groups(Crawl(spark, data_dir).tables.fetch_log)


def classify_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.classify_fetches(Crawl(spark, data_dir).tables.fetch_log)


def first_successful_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.first_successful_listing(Crawl(spark, data_dir).entries_out)


def route_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Crawl(spark, data_dir).errors


def crawl_product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Crawl(spark, data_dir).listings


def nest_locales(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.nest_locales(Crawl(spark, data_dir).listings)


def crawl_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products worked, listings obtained and failures per locale suffix, kept in a fresh folder."""
    return jobs.crawl_fetch_summary(spark, data_dir, new_run_dir(spark, "crawl-summary"))


def skipped_crawl_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl files that the product load skips, each with a reason."""
    return crawl_files.skipped_files(Crawl(spark, data_dir).tables.crawl_files)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Crawl(spark, data_dir)
    return catalog.crawl_coverage(c.worklist, c.stored_listings)


def resume_product_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Crawl(spark, data_dir)
    return catalog.resume_product_crawl(c.entries, c.stored_listings)


# ----------------------------------------------------------------- landed lines and schemas


def event_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each field of the landed lines appeared or changed its type or mode."""
    return jobs.event_schema_history(ShopTables(spark, data_dir).event_lines, new_run_dir(spark, "schema-history"))


def _crawl_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return crawl_files.crawl_documents(ShopTables(spark, data_dir).crawl_files)


def profile_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locale suffixes used as document keys and field names of each
    document's first locale."""
    return profile.profile_product_documents(_crawl_docs(spark, data_dir))


# ----------------------------------------------------------------- location profiles

def location_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_counts(Star(spark, data_dir).locations, ["country", "country_short", "region", "ip"])


def location_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(Star(spark, data_dir).locations,
                                  [["country"], ["region"], ["country", "region"]])


def profile_ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses per (country, region), most frequent first."""
    return profile.group_frequencies(Star(spark, data_dir).locations, ["country", "region"])


def enrich_ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid visitor address geolocated (invalid ones are reported
    separately by ``invalid_ip_addresses``)."""
    return Star(spark, data_dir).locations


# ----------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events whose screen resolution is missing."""
    return quality.check_not_null(ShopTables(spark, data_dir).shop_events, "resolution", ["event_id"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids occurring more than once."""
    return quality.check_unique(ShopTables(spark, data_dir).shop_events, "event_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart currency symbols without an exchange rate."""
    t = ShopTables(spark, data_dir)
    values = t.shop_events.select(F.explode("cart_products.currency").alias("currency"))
    return quality.check_accepted_values(values, "currency", t.currency_rates, "symbol")


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation clicks with a clicked position outside 1-10."""
    return quality.check_between(ShopTables(spark, data_dir).shop_events, "recommendation_clicked_position",
                                 1, 10, keep=["event_id"])


def run_star_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimensions and the fact into a fresh folder and run the declared suite over
    them as they are stored, one row per check."""
    out, database = new_run_dir(spark, "star-checks"), "caratflow_star_checks"
    jobs.publish_dimensions_and_fact(Star(spark, data_dir), out, database)
    return jobs.check_published_star(spark, out, database).filter("check_name <> 'relationships'")


# ----------------------------------------------------------------- behaviour analytics

def busiest_visitor_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.busiest_visitor_addresses(ShopTables(spark, data_dir).shop_events)


def conversion_funnel_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.conversion_funnel_by_store(ShopTables(spark, data_dir).shop_events)


def recommendation_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.recommendation_click_through(ShopTables(spark, data_dir).shop_events)


def search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.search_term_counts(ShopTables(spark, data_dir).shop_events)


def replayed_checkout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.replayed_checkout_report(ShopTables(spark, data_dir).shop_events)


def store_price_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.store_price_format_mix(Star(spark, data_dir).checkout_lines)


def daily_visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return behaviour.daily_visitors_by_country(s.events, s.bridge)


def approx_distinct_visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return behaviour.approx_distinct_visitors_by_country(s.events, s.bridge)


def approx_price_quantiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD checkout line price quantiles per store."""
    s = Star(spark, data_dir)
    lines = sales.with_exchange_rates(s.earliest, s.rates).withColumn("_p", parse_price("price"))
    priced = lines.filter(F.col("_p").isNotNull()).select(
        "store_id", (F.col("_p") * F.col("exchange_rate")).cast("double").alias("usd"))
    return behaviour.approx_price_quantiles_by_store(priced)


def approx_top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.top_viewed_products(ShopTables(spark, data_dir).shop_events)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.device_sessions(ShopTables(spark, data_dir).shop_events)


def bot_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.bot_traffic_scores(ShopTables(spark, data_dir).shop_events)


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_revenue_rollup(Star(spark, data_dir).revenue)


# ----------------------------------------------------------------- prices and shopping

def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prices of each listing over all crawl runs, with the time in which they held."""
    apply_job_conf(spark)
    return price_history.listing_price_history(crawl_files.all_listings(ShopTables(spark, data_dir).crawl_files))


def sale_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sold cart line beside the price that its listing showed at the time of sale."""
    s = Star(spark, data_dir)
    return price_history.sale_list_prices(s.earliest, s.events, s.tables.public_suffixes,
                                          listing_price_history(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return shopping.products_bought_together(Star(spark, data_dir).earliest)


def monthly_device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return shopping.monthly_device_retention(ShopTables(spark, data_dir).shop_events)


def cart_abandonment_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Star(spark, data_dir)
    return shopping.cart_abandonment_by_product(s.events, s.earliest)


def recommendation_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    return shopping.recommendation_followups(ShopTables(spark, data_dir).shop_events)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shopper has bought over all of their devices."""
    return shopping.customer_value(Star(spark, data_dir).fact, customer_identity_components(spark, data_dir))


# ----------------------------------------------------------------- graphs and models

def customer_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices linked by a shared email or shop account form one identity."""
    ev = ShopTables(spark, data_dir).shop_events.filter(F.col("device_id").isNotNull())
    email = F.lower(F.trim("email_address"))
    links = (ev.select(F.col("device_id").alias("node"),
                       F.explode(F.array(
                           F.when(email != "", F.concat(F.lit("email:"), email)),
                           F.when(F.col("user_id_db") != "", F.concat(F.lit("user:"), F.col("user_id_db")))))
                       .alias("group"))
             .filter(F.col("group").isNotNull()))
    nodes = ev.select(F.col("device_id").alias("node"))
    cc = graph.connected_components(nodes, links)
    return cc.select(F.col("node").alias("device_id"), F.col("component").alias("identity_id"),
                     "component_size")


def product_recommendation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of products over recommendation clicks (viewed -> recommended)."""
    ev = ShopTables(spark, data_dir).shop_events
    clicks = behaviour.distinct_events(
        ev.filter(F.col("collection").isin(behaviour.CLICK_EVENT, "listing_page_recommendation_clicked")),
        ["viewing_product_id", "recommendation_product_id"])
    edges = (clicks.filter((F.col("viewing_product_id") != "") & (F.col("recommendation_product_id") != ""))
             .select(F.col("viewing_product_id").alias("src"), F.col("recommendation_product_id").alias("dst"),
                     F.lit(1.0).alias("weight")))
    return graph.pagerank(edges).select(F.col("node").alias("product_id"), "rank")


# ----------------------------------------------------------------- jobs with written outputs

def export_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the behaviour events as JSON lines into a fresh folder under
    the shared folder; returns the written lines."""
    return jobs.export_events_jsonl(spark, data_dir, new_run_dir(spark, "export-events"))


def replace_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the colour dimension twice from the same inputs; the table
    read back holds exactly one copy."""
    out = new_run_dir(spark, "published")
    dim = Star(spark, data_dir).dim_color
    jobs.replace_published_table(spark, dim, "caratflow_published.dim_color", out)
    return jobs.replace_published_table(spark, dim, "caratflow_published.dim_color", out)


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole star into a fresh folder; returns the fact."""
    return jobs.publish_star_schema(spark, data_dir, new_run_dir(spark, "star"))


def publish_crawled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension with the listings of a new crawl, published into a fresh folder."""
    return jobs.publish_crawled_products(spark, data_dir, new_run_dir(spark, "crawled-products"), "caratflow_crawled")


def reconcile_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact, then account for every checkout line in it as it is stored."""
    out, database = new_run_dir(spark, "reconciled-sales"), "caratflow_reconciled"
    files.publish_table(files.with_month(Star(spark, data_dir).fact), f"{database}.fact_sales", out, ["year_month"])
    return jobs.reconcile_sales_load(spark, data_dir, out, database)


def sale_option_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option elements of sold lines that match no listed option, written into a fresh folder."""
    return jobs.sale_option_rejects(spark, data_dir, new_run_dir(spark, "sale-options"))
