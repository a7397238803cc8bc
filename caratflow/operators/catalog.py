"""Catalogue enrichment: from browse events to a crawl worklist, and from a
recorded crawl to product listings.

Browse events reveal (product, page URL) pairs; the pairs become a sorted URL
worklist per product, then one ordered entry per (product, locale suffix).
The recorded crawl (one row per fetch attempt) is reduced to one outcome per
URL, the first good URL per (product, locale) is chosen, and its page payload
becomes the listing.  Nothing here fetches pages: the fetch log is the input.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caratflow.functions.json_text import quoted_numbers
from caratflow.functions.payloads import with_payload
from caratflow.functions.urls import host_tails, url_host
from caratflow.functions.json_values import variant_text
from caratflow.sources.crawl_files import ALLOY_TYPE, STONE_TYPE, listing_fields, options_as_written

# Event types that reveal product pages, and which ids and URL each gives.
PRODUCT_PAGE_EVENTS = ["view_product_detail", "select_product_option", "select_product_option_quality",
                       "add_to_cart_action", "product_detail_recommendation_visible",
                       "product_detail_recommendation_noticed"]
RECOMMEND_CLICK_EVENT = "product_view_all_recommend_clicked"

# Where the shop serves its canonical catalogue pages.
CATALOG_URL_TEMPLATE = "https://www.glintora.{suffix}/catalog/product/view/id/{product_id}"

# Page payload members renamed on extraction: payload name -> column.
PAYLOAD_RENAMES = {"name": "product_name", "min_price_format": "min_price",
                   "max_price_format": "max_price"}
PAYLOAD_COLUMNS = ["product_id", "product_name", "sku", "attribute_set_id", "attribute_set", "type_id",
                   "min_price", "max_price", "gold_weight", "none_metal_weight", "fixed_silver_weight",
                   "material_design", "collection", "collection_id", "product_type", "product_type_value",
                   "category", "category_name", "store_code", "gender"]
OPTION_GROUPS = {"stone": STONE_TYPE, "color": ALLOY_TYPE, "alloy": ALLOY_TYPE}

# Fetch outcomes and the error bucket of each failure.
OK, NOT_FOUND = "ok", "404"
ERROR_BUCKETS = {"403": "403", "429": "429", "not load": "other", "href": "other",
                 "fail many attempt": "retries"}


# ------------------------------------------------------------------ pairs and URLs

def product_url_pairs(events: DataFrame) -> DataFrame:
    """Distinct (collection, product_id, url) pairs of product-page events."""
    c = F.col("collection")
    cands = F.when(c == RECOMMEND_CLICK_EVENT, F.array(
        F.struct(F.col("viewing_product_id").alias("p"), F.col("referrer_url").alias("u")))) \
        .otherwise(F.array(
            F.struct(F.col("product_id").alias("p"), F.col("current_url").alias("u")),
            F.struct(F.col("viewing_product_id").alias("p"), F.col("current_url").alias("u"))))
    pairs = (events.filter(c.isin(RECOMMEND_CLICK_EVENT, *PRODUCT_PAGE_EVENTS))
             .select("collection", F.explode(cands).alias("x"))
             .select("collection", F.col("x.p").alias("product_id"), F.col("x.u").alias("url")))
    return (pairs.filter(F.col("product_id").isNotNull() & (F.col("product_id") != "")
                         & F.col("url").isNotNull() & (F.col("url") != ""))
            .distinct())


def sorted_url_lists(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct URLs per key, sorted by code point."""
    return (pairs.select(*keys, "url").distinct().groupBy(*keys)
            .agg(F.array_sort(F.collect_list("url")).alias("list_url")))


def urls_by_event_type(pairs: DataFrame) -> DataFrame:
    return sorted_url_lists(pairs, ["collection", "product_id"])


def with_url_parts(df: DataFrame, suffixes: DataFrame, url_col: str = "url") -> DataFrame:
    """Add subdomain, domain and suffix (the longest matching public suffix)
    of each row's URL host.

    The host's last label finds the suffixes that end in it, listed in one row,
    so every URL stays in its place and is matched once.
    """
    cols = df.columns
    known = (suffixes.groupBy(F.substring_index("suffix", ".", -1).alias("_top"))
             .agg(F.collect_set("suffix").alias("_known")))
    hosts = df.withColumn("_host", url_host(F.col(url_col)))
    hosts = hosts.join(known, F.substring_index("_host", ".", -1) == F.col("_top"), "left")
    hits = F.filter(host_tails(F.col("_host")), lambda t: F.array_contains("_known", t["tail"]))
    hosts = hosts.withColumn("_k", F.coalesce(F.array_max(F.transform(hits, lambda t: t["n_labels"])), F.lit(0)))
    labels = F.split(F.col("_host"), r"\.")
    n = F.size(labels)
    k = F.col("_k")
    suffix = F.when(k > 0, F.array_join(F.slice(labels, n - k + 1, k), ".")).otherwise(F.lit(""))
    domain = F.when(k >= n, F.lit("")).otherwise(F.element_at(labels, n - k))
    sub = F.when(n - k - 1 > 0, F.array_join(F.slice(labels, 1, n - k - 1), ".")).otherwise(F.lit(""))
    return hosts.select(*cols, sub.alias("subdomain"), domain.alias("domain"), suffix.alias("suffix"))


def split_url_domains(events: DataFrame, suffixes: DataFrame) -> DataFrame:
    urls = events.select(F.col("current_url").alias("url")).filter(F.col("url").isNotNull()).distinct()
    return with_url_parts(urls, suffixes).select("url", "subdomain", "domain", "suffix")


def crawlable_pairs(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """(product_id, url) pairs worth crawling: no checkout pages, and only
    the bare or ``www`` host of a shop."""
    p = pairs.select("product_id", "url").filter(~F.col("url").contains("checkout")).distinct()
    parts = with_url_parts(p, suffixes)
    return parts.filter(F.col("subdomain").isin("", "www")).select("product_id", "url", "suffix")


def build_product_worklist(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Each product's sorted list of distinct crawlable URLs."""
    return sorted_url_lists(crawlable_pairs(pairs, suffixes), ["product_id"])


def locale_worklist(worklist: DataFrame, suffixes: DataFrame) -> DataFrame:
    """One entry per (product, URL) with its locale suffix and its position
    among the product's URLs of that suffix (code-point order)."""
    e = worklist.select("product_id", F.explode("list_url").alias("url"))
    e = with_url_parts(e, suffixes)
    w = Window.partitionBy("product_id", "suffix").orderBy("url")
    return e.select("product_id", "suffix", F.row_number().over(w).cast("int").alias("position"), "url")


def canonicalize_product_urls(pairs: DataFrame) -> DataFrame:
    """Product URLs cut at their query string, deduplicated."""
    return pairs.select("product_id", F.substring_index("url", "?", 1).alias("url")).distinct()


def templated_catalog_urls(entries: DataFrame, template: str = CATALOG_URL_TEMPLATE) -> DataFrame:
    """One templated catalogue URL per (product, suffix)."""
    fmt = template.replace("{suffix}", "%1$s").replace("{product_id}", "%2$s")
    d = entries.select("product_id", "suffix").distinct()
    return d.select("product_id", "suffix", F.format_string(fmt, "suffix", "product_id").alias("url"))


# ------------------------------------------------------------------ page payloads

def payload_columns(v: Column, text: Column, renames: dict[str, str] | None = None) -> list[Column]:
    """Typed listing columns from a payload variant and its text, members renamed."""
    cols = listing_fields(v, quoted_numbers(text), PAYLOAD_RENAMES if renames is None else renames)
    cols["product_id"] = variant_text(F.try_variant_get(v, "$.product_id", "variant"))
    return [cols[c].alias(c) for c in PAYLOAD_COLUMNS]


def fetch_attempts(log: DataFrame) -> DataFrame:
    """Each fetch attempt judged: payload (variant), whether it decides the
    URL's outcome, and the outcome it gives."""
    t = with_payload(log.select("url", "attempt", "status", "html")).drop("html")
    status, last = F.col("status"), F.col("attempt") >= 3
    outcome = (F.when(status.isin(404, 403), status.cast("string"))
               .when(status == 429, F.when(last, F.lit("429")))
               .when(status.isNull(), F.when(last, F.lit("not load")))
               .when(F.col("payload_valid"), F.lit(OK))
               .when(F.col("payload_text").isNotNull(), F.lit("href"))
               .when(last, F.lit("fail many attempt")))
    return t.withColumn("outcome", outcome)


def deciding_attempts(log: DataFrame) -> DataFrame:
    """Per URL, the first attempt (by number) that decides its outcome, with
    its payload; URLs without one keep a single row with NULL outcome."""
    a = fetch_attempts(log)
    w = Window.partitionBy("url")
    first = F.min(F.when(F.col("outcome").isNotNull(), F.col("attempt"))).over(w)
    lowest = F.min("attempt").over(w)
    a = a.withColumn("_first", first).withColumn("_lowest", lowest)
    keep = F.when(F.col("_first").isNull(), F.col("attempt") == F.col("_lowest")) \
        .otherwise(F.col("attempt") == F.col("_first"))
    d = a.filter(keep)
    return d.select("url", F.when(F.col("_first").isNotNull(), F.col("attempt")).alias("attempts"),
                    "outcome", *(F.when(F.col("outcome") == OK, F.col(c)).alias(c) for c in ("payload", "payload_text")))


def classify_fetches(log: DataFrame) -> DataFrame:
    return deciding_attempts(log).select("url", "outcome", F.col("attempts").cast("int").alias("attempts"))


def extract_product_payloads(log: DataFrame) -> DataFrame:
    """Typed product records of every fetch whose page holds a valid payload."""
    t = with_payload(log.select("url", "attempt", "html")).filter("payload_valid")
    return t.select("url", "attempt", *payload_columns(F.col("payload"), F.col("payload_text")))


def option_group_columns(v: Column, text: Column) -> list[Column]:
    """stone, color and alloy lists from the option groups of a payload and its text: the
    values of the last group of each name (NULL if none), numbers as written."""
    def last_values(payload: Column, name: str) -> Column:
        mine = F.filter(F.try_variant_get(payload, "$.options", "array<variant>"),
                        lambda o: F.try_variant_get(o, "$.group", "string") == F.lit(name))
        return F.try_variant_get(F.try_element_at(mine, F.lit(-1)), "$.values", "variant")

    written = F.try_parse_json(quoted_numbers(text))
    return [options_as_written(last_values(v, name), last_values(written, name), kind).alias(name)
            for name, kind in OPTION_GROUPS.items()]


def pivot_option_groups(log: DataFrame) -> DataFrame:
    t = with_payload(log.select("url", "attempt", "html")).filter("payload_valid")
    return t.select("url", "attempt", *option_group_columns(F.col("payload"), F.col("payload_text")))


# ------------------------------------------------------------------ choosing listings

def worklist_outcomes(entries: DataFrame, decided: DataFrame) -> DataFrame:
    """Worklist entries whose URL has an outcome, with outcome and payload."""
    d = decided.filter(F.col("outcome").isNotNull())
    return entries.join(d, "url", "inner")


def _group_stops(entries_out: DataFrame) -> DataFrame:
    """Per (product, suffix): first ok position, first 404 position, and the
    first entry that is either (the stop).  An aggregation, combined
    map-side, so a product with very many URLs is not sorted in one task."""
    stop = F.min(F.when(F.col("outcome").isin(OK, NOT_FOUND),
                        F.struct(F.col("position").alias("p"), F.col("outcome").alias("o"))))
    return entries_out.groupBy("product_id", "suffix").agg(
        F.min(F.when(F.col("outcome") == OK, F.col("position"))).alias("_ok"),
        F.min(F.when(F.col("outcome") == NOT_FOUND, F.col("position"))).alias("_nf"),
        stop.alias("_stop"))


def first_successful(entries_out: DataFrame, stop_on_404: bool = True) -> DataFrame:
    """Per (product, suffix) the first entry with outcome ok, unless a 404
    comes before it (when ``stop_on_404``).  Rows keep their payload."""
    g = _group_stops(entries_out)
    chosen = F.col("_ok").isNotNull()
    if stop_on_404:
        chosen = chosen & (F.col("_nf").isNull() | (F.col("_nf") > F.col("_ok")))
    picks = g.filter(chosen).select("product_id", "suffix", F.col("_ok").alias("position"))
    return entries_out.join(picks, ["product_id", "suffix", "position"])


def first_successful_listing(entries_out: DataFrame, stop_on_404: bool = True) -> DataFrame:
    return first_successful(entries_out, stop_on_404).select("product_id", "suffix", "position", "url")


def route_fetch_errors(entries_out: DataFrame) -> DataFrame:
    """Failures before each group's stop (first ok or 404) by bucket; a 404
    stop also puts every entry of the group in bucket 404."""
    stops = _group_stops(entries_out).select("product_id", "suffix", "_stop")
    e = entries_out.join(stops, ["product_id", "suffix"])
    before = F.col("_stop").isNull() | (F.col("position") < F.col("_stop.p"))
    mapping = F.create_map(*[x for kv in ERROR_BUCKETS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    by_kind = e.filter(before).select(F.element_at(mapping, F.col("outcome")).alias("bucket"),
                                      "product_id", "suffix", "url").filter(F.col("bucket").isNotNull())
    not_found = e.filter(F.col("_stop.o") == NOT_FOUND).select(
        F.lit(NOT_FOUND).alias("bucket"), "product_id", "suffix", "url")
    return by_kind.unionByName(not_found).distinct()


def crawl_fetch_summary(entries: DataFrame, entries_out: DataFrame) -> DataFrame:
    """Per locale suffix of the worklist: products with a fetched URL, listings obtained and
    failures by bucket.  A suffix that was not fetched yet has zeros."""
    def counted(rows: DataFrame, what: Column) -> DataFrame:
        return rows.select("suffix", what.alias("what"))

    rows = (counted(entries, F.lit(None).cast("string")).distinct()
            .unionByName(counted(entries_out.select("suffix", "product_id").distinct(), F.lit("products")))
            .unionByName(counted(first_successful_listing(entries_out), F.lit("listings")))
            .unionByName(counted(route_fetch_errors(entries_out), F.concat(F.lit("failed_"), "bucket"))))
    names = ["products", "listings", *(f"failed_{bucket}" for bucket in ("403", "404", "429", "retries", "other"))]
    return rows.groupBy("suffix").agg(*(F.count_if(F.coalesce(F.col("what") == n, F.lit(False))).alias(n) for n in names))


def crawl_product_listings(entries_out: DataFrame, stop_on_404: bool = True) -> DataFrame:
    """One listing per (product, suffix) with a chosen URL, read from that
    URL's deciding attempt.  product_id and suffix come from the worklist."""
    c = first_successful(entries_out, stop_on_404)
    v = F.col("payload")
    cols = payload_columns(v, F.col("payload_text"))[1:]
    return c.select("product_id", "suffix", "url", *cols, *option_group_columns(v, F.col("payload_text")))


def nest_locales(listings: DataFrame) -> DataFrame:
    """One document per product: suffix -> (url, name, sku, prices)."""
    entry = F.struct(F.col("suffix"), F.struct("url", "product_name", "sku", "min_price", "max_price"))
    return listings.groupBy("product_id").agg(F.map_from_entries(F.collect_list(entry)).alias("locales"))


def crawl_coverage(worklist: DataFrame, listings: DataFrame) -> DataFrame:
    """Products in the worklist with no stored listing."""
    wanted = worklist.select("product_id").distinct()
    obtained = listings.select("product_id").distinct()
    return wanted.join(obtained, "product_id", "left_anti")


def resume_product_crawl(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Worklist entries whose (product, suffix) has no stored listing."""
    done = listings.select("product_id", "suffix").distinct()
    return entries.join(done, ["product_id", "suffix"], "left_anti") \
        .select("product_id", "suffix", "position", "url")
