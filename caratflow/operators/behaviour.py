"""Behaviour analytics over the event history.

Rows sharing an event_id are copies of one event; each report removes them
with a distinct on the few columns it needs (the shuffle is spread by the
whole key, so no single address, device or store lands in one task).
Reports that group by a key that may be hot (the crawler address, a big
store) aggregate map-side first.
"""
from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caratflow.functions.calendar import utc_date
from caratflow.functions.numbers import normalize_order_id, parse_price, price_format

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SESSION_GAP_SECONDS = 1800
FUNNEL_STAGES = {"viewers": "view_product_detail", "adders": "add_to_cart_action",
                 "checkouts": "checkout", "buyers": "checkout_success"}
IMPRESSION_EVENT = "product_detail_recommendation_visible"
CLICK_EVENT = "product_view_all_recommend_clicked"
SEARCH_EVENT = "search_box_action"
VIEW_EVENT = "view_product_detail"
PURCHASE_EVENT = "checkout_success"


def distinct_events(events: DataFrame, cols: list[str]) -> DataFrame:
    """One row per event (copies share an event_id) with ``cols``."""
    return events.select("event_id", *[c for c in cols if c != "event_id"]).distinct()


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank 1..n.  The top-n is
    taken per task and merged (no global sort of all rows); ranks are then
    numbered on those n rows only."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ------------------------------------------------------------------ addresses and stores

def busiest_visitor_addresses(events: DataFrame, n: int = 20) -> DataFrame:
    e = distinct_events(events.filter(F.col("ip").isNotNull()), ["ip", "device_id"])
    per_ip = e.groupBy("ip").agg(F.count(F.lit(1)).alias("n_events"),
                                 F.count_distinct("device_id").alias("n_devices"))
    r = ranked(per_ip, [F.col("n_events").desc(), F.col("ip").asc()], n)
    return r.select("rank", "ip", "n_events", "n_devices")


def conversion_funnel_by_store(events: DataFrame) -> DataFrame:
    """Distinct devices per store reaching each funnel stage (zeros kept)."""
    stage = F.when(F.col("collection").isin(*FUNNEL_STAGES.values()), F.col("collection"))
    d = (events.filter(F.col("device_id").isNotNull())
         .select("store_id", stage.alias("stage"), "device_id").distinct())
    return d.groupBy("store_id").agg(*[
        F.count(F.when(F.col("stage") == coll, F.lit(1))).alias(name) for name, coll in FUNNEL_STAGES.items()])


def recommendation_click_through(events: DataFrame) -> DataFrame:
    e = distinct_events(events, ["store_id", "collection"])
    g = e.groupBy("store_id").agg(
        F.count(F.when(F.col("collection") == IMPRESSION_EVENT, F.lit(1))).alias("impressions"),
        F.count(F.when(F.col("collection") == CLICK_EVENT, F.lit(1))).alias("clicks"))
    return g.withColumn("ctr", F.when(F.col("impressions") > 0,
                                      F.col("clicks") / F.col("impressions")))


def store_price_format_mix(lines: DataFrame) -> DataFrame:
    """Checkout lines per (store, price rule) and how many are unreadable."""
    p = lines.filter(F.col("price").isNotNull())
    return (p.groupBy("store_id", price_format("price").alias("price_format"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(parse_price("price").isNull()).alias("n_unreadable")))


def replayed_checkout_report(events: DataFrame) -> DataFrame:
    """Orders whose checkout success was recorded more than once."""
    e = distinct_events(events.filter(F.col("collection") == PURCHASE_EVENT), ["order_id", "time_stamp"])
    e = e.withColumn("norm", normalize_order_id("order_id")).filter(F.col("norm").isNotNull())
    g = e.groupBy(F.col("norm").alias("order_id")).agg(
        F.count(F.lit(1)).alias("n_events"), F.min("time_stamp").alias("first_seen"),
        F.max("time_stamp").alias("last_seen"), F.count_distinct(F.col("order_id")).alias("n_raw_forms"))
    return g.filter("n_events > 1")


# ------------------------------------------------------------------ search

def _search_term(s: pd.Series) -> pd.Series:
    import unicodedata

    def one(x):
        if x is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", x).lower().split())
    return s.map(one)


search_term = F.pandas_udf(_search_term, StringType())


def search_term_counts(events: DataFrame) -> DataFrame:
    """Searches per normalised term: Unicode NFKC, full lower-casing, white
    space trimmed and collapsed.  The normalisation runs on Arrow batches of
    the search events only."""
    e = distinct_events(events.filter((F.col("collection") == SEARCH_EVENT) & F.col("key_search").isNotNull()),
                        ["key_search", "device_id"])
    t = e.withColumn("term", search_term("key_search")).filter(F.col("term") != "")
    return t.groupBy("term").agg(F.count(F.lit(1)).alias("n_searches"),
                                 F.count_distinct("device_id").alias("n_devices"))


# ------------------------------------------------------------------ visitors by country

def events_by_address(events: DataFrame) -> DataFrame:
    """Per (UTC date, address, device): the number of distinct events.

    The pre-aggregation shrinks the events before they meet the address
    table, so a crawler address with a large share of all events becomes a
    handful of rows per day."""
    e = distinct_events(events.filter(F.col("time_stamp").isNotNull()), ["time_stamp", "ip", "device_id"])
    return (e.groupBy(utc_date("time_stamp").alias("full_date"), "ip", "device_id")
            .agg(F.count(F.lit(1)).alias("n_events")))


def _country_by_ip(bridge: DataFrame) -> DataFrame:
    return bridge.select(F.col("ip_address").alias("_ip"), F.col("country_name").alias("_country"))


def daily_visitors_by_country(events: DataFrame, bridge: DataFrame, unknown: str = "Not Defined") -> DataFrame:
    per = events_by_address(events)
    j = per.join(_country_by_ip(bridge), F.col("ip") == F.col("_ip"), "left")
    j = j.withColumn("country_name", F.coalesce("_country", F.lit(unknown)))
    return j.groupBy("full_date", "country_name").agg(
        F.sum("n_events").alias("n_events"), F.count_distinct("device_id").alias("n_devices"))


def approx_distinct_visitors_by_country(events: DataFrame, bridge: DataFrame, lg_k: int = 14,
                                        unknown: str = "Not Defined") -> DataFrame:
    """Distinct devices per country, estimated with mergeable HLL sketches:
    one sketch per address, unioned per country (relative error about
    0.8% at lg_k 14), so no exact distinct set is ever held."""
    per_ip = (events.filter(F.col("device_id").isNotNull())
              .groupBy("ip").agg(F.hll_sketch_agg("device_id", lg_k).alias("sk")))
    j = per_ip.join(_country_by_ip(bridge), F.col("ip") == F.col("_ip"), "left")
    j = j.withColumn("country_name", F.coalesce("_country", F.lit(unknown)))
    g = j.groupBy("country_name").agg(F.hll_union_agg("sk").alias("sk"))
    return g.select("country_name", F.hll_sketch_estimate("sk").cast("bigint").alias("devices"))


# ------------------------------------------------------------------ approximate reports

def approx_price_quantiles_by_store(priced_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of USD line prices per store.

    ``priced_lines`` has store_id and usd.  percentile_approx keeps a
    bounded summary per store; its rank error is 1/accuracy of the store's
    lines."""
    g = priced_lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("usd", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("store_id", "n_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def top_viewed_products(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed products with their view counts (distinct
    events).  The counts are exact: per-product counting aggregates map-side
    and only the top ``n`` reach the final step."""
    v = distinct_events(events.filter((F.col("collection") == VIEW_EVENT) & F.col("product_id").isNotNull()
                                      & (F.col("product_id") != "")), ["product_id"])
    per = v.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    r = ranked(per, [F.col("views").desc(), F.col("product_id").asc()], n)
    return r.select("rank", "product_id", "views")


# ------------------------------------------------------------------ sessions

def device_sessions(events: DataFrame, gap: int = SESSION_GAP_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Browsing sessions per device: a gap over ``gap`` seconds starts one.

    A device's events are first split by time bucket (an hour), so even a
    crawler device holding a large share of all events is sorted in many
    tasks.  Inside a bucket, consecutive events form fragments; fragments
    are summarised, and only the (small) fragment table is ordered per
    device to stitch fragments across bucket edges into sessions.
    """
    e = distinct_events(events.filter(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull()),
                        ["device_id", "time_stamp", "collection"])
    e = e.withColumn("bucket", F.floor(F.col("time_stamp") / bucket_seconds))
    w = Window.partitionBy("device_id", "bucket").orderBy("time_stamp", "event_id")
    prev = F.lag("time_stamp").over(w)
    e = e.withColumn("_new", F.when(prev.isNull() | (F.col("time_stamp") - prev > gap), 1).otherwise(0))
    e = e.withColumn("frag", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    frags = e.groupBy("device_id", "bucket", "frag").agg(
        F.min("time_stamp").alias("start"), F.max("time_stamp").alias("end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("collection") == VIEW_EVENT).alias("n_product_views"),
        F.max(F.col("collection") == PURCHASE_EVENT).alias("has_checkout"))
    fw = Window.partitionBy("device_id").orderBy("start", "bucket", "frag")
    prev_end = F.lag("end").over(fw)
    frags = frags.withColumn("_new", F.when(prev_end.isNull() | (F.col("start") - prev_end > gap), 1)
                             .otherwise(0))
    frags = frags.withColumn("session_no", F.sum("_new").over(
        fw.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return frags.groupBy("device_id", "session_no").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("n_events").alias("n_events"), F.sum("n_product_views").alias("n_product_views"),
        F.coalesce(F.max("has_checkout"), F.lit(False)).alias("has_checkout"))


# ------------------------------------------------------------------ bots

# User-agent words that announce automated clients.
BOT_AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|scrap|fetch|headless|python-requests|curl|wget)"


def _traffic_features(e: DataFrame, key: str) -> DataFrame:
    return e.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct(F.floor(F.col("time_stamp") / 3600)).alias("active_hours"),
        F.count_distinct("product_id").alias("distinct_products"),
        (F.count_if(F.col("collection") == VIEW_EVENT) / F.count(F.lit(1))).alias("view_share"),
        F.max(F.col("collection") == PURCHASE_EVENT).alias("has_purchase"),
        F.max(F.col("user_agent").rlike(BOT_AGENT_PATTERN)).alias("bot_agent"))


def bot_traffic_scores(events: DataFrame) -> DataFrame:
    """A 0-1 crawler score for every device and address.

    The score adds evidence: an automated user agent, a high event rate per
    active hour, many distinct products, browsing made almost only of
    product views, and no purchase.  Rates are compared with the median of
    all entities of the same kind, so the score adapts to the shop's traffic.
    """
    e = distinct_events(events, ["device_id", "ip", "time_stamp", "collection", "product_id", "user_agent"])
    parts = []
    for kind, key in (("device", "device_id"), ("address", "ip")):
        f = _traffic_features(e.filter(F.col(key).isNotNull()), key)
        f = f.withColumn("rate", F.col("n_events") / F.greatest(F.col("active_hours"), F.lit(1)))
        med = f.agg(F.percentile_approx("rate", 0.5).alias("m_rate"),
                    F.percentile_approx("distinct_products", 0.5).alias("m_prod")).withColumn("_one", F.lit(1))
        # one row of medians, shipped to every task
        f = f.withColumn("_one", F.lit(1)).join(F.broadcast(med), "_one", "left").drop("_one")
        score = (0.4 * F.col("bot_agent").cast("double")
                 + 0.2 * F.least(F.lit(1.0), F.col("rate") / (10 * F.greatest(F.col("m_rate"), F.lit(1.0))))
                 + 0.15 * F.least(F.lit(1.0), F.col("distinct_products")
                                  / (10 * F.greatest(F.col("m_prod"), F.lit(1.0))))
                 + 0.15 * F.when(F.col("view_share") > 0.9, 1.0).otherwise(0.0)
                 + 0.1 * F.when(F.col("has_purchase"), 0.0).otherwise(1.0))
        parts.append(f.select(F.lit(kind).alias("entity_type"), F.col(key).alias("entity"), "n_events",
                              "active_hours", "distinct_products", "view_share", "bot_agent", "has_purchase",
                              F.round(score, 4).alias("score")))
    return parts[0].unionByName(parts[1])
