"""Sales: from completed checkouts to the staged sale rows and the fact.

A sale is (normalised order id, product id, visitor address).  The chain is

  checkout_lines -> earliest_checkouts -> (order_quantities, normalize_prices,
  attach_exchange_rates, resolve_line_options) -> stage_sales -> fact_sales

Everything after ``earliest_checkouts`` is keyed by the sale, so the join that
removes replays and the aggregation that stages a sale share one hash
partitioning on the sale key; small lookups are broadcast by the planner, which
knows their size, and others are joined by their own keys.
"""
from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caratflow.functions.calendar import date_id, utc_date
from caratflow.functions.keys import UNKNOWN_KEY, md5_key
from caratflow.functions.numbers import normalize_order_id, parse_price, price_format

SALE_KEY = ["order_id", "product_id", "ip_address"]

LINE_COLUMNS = ["event_id", "position", "time_stamp", "order_id", "ip_address", "device_id",
                "local_time", "store_id", "product_id", "amount", "option", "price", "currency"]


def checkout_lines(events: DataFrame) -> DataFrame:
    """One row per cart line of each distinct ``checkout_success`` event.

    Rows sharing an event_id are copies; the distinct runs on the few
    checkout events only, after the filter reaches the Parquet scan.
    """
    ev = (events.filter(F.col("collection") == "checkout_success")
          .select("event_id", "time_stamp", "order_id", F.col("ip").alias("ip_address"),
                  "device_id", "local_time", "store_id", "cart_products")
          .distinct())
    lines = ev.select("*", F.posexplode("cart_products").alias("pos", "line")).drop("cart_products")
    return lines.select(
        "event_id", (F.col("pos") + 1).cast("int").alias("position"), "time_stamp", "order_id",
        "ip_address", "device_id", "local_time", "store_id",
        F.col("line.product_id").alias("product_id"), F.col("line.amount").alias("amount"),
        F.col("line.option").alias("option"), F.col("line.price").alias("price"),
        F.col("line.currency").alias("currency"))


def checkout_rejects(lines: DataFrame) -> DataFrame:
    """Checkout lines set aside, with the reason: an order id that is not a
    number (the line is dropped from sales), or a price text that cannot be
    read (the line adds no price to its sale)."""
    bad_order = lines.filter(F.col("order_id").isNotNull() & normalize_order_id("order_id").isNull()) \
        .select("event_id", "position", "order_id", "price", F.lit("order id is not a number").alias("reason"))
    bad_price = lines.filter(F.col("price").isNotNull() & parse_price("price").isNull()) \
        .select("event_id", "position", "order_id", "price", F.lit("price cannot be read").alias("reason"))
    return bad_order.unionByName(bad_price)


def earliest_checkouts(lines: DataFrame) -> DataFrame:
    """Keep each sale's lines at its earliest checkout time (ties kept).

    Order ids are normalised first, so ``910`` and ``910.0`` are one sale and
    a later replay in either form is removed.  The earliest time per sale is
    an aggregation (combined map-side) joined back on the sale key: a sale
    replayed very many times is a skewed join key, which adaptive execution
    splits, where a window would sort all its lines in one task.  The result
    stays partitioned by the sale key for the per-sale steps that follow.
    Lines without a time are never a sale's earliest; leaving them out on both
    sides of the join lets Spark read and shuffle the checkouts once for both.
    """
    norm = (lines.withColumn("order_id", normalize_order_id("order_id"))
            .filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
                    & F.col("ip_address").isNotNull() & F.col("time_stamp").isNotNull()))
    first = norm.groupBy(*SALE_KEY).agg(F.min("time_stamp").alias("_first"))
    return (norm.join(first, SALE_KEY)
            .filter(F.col("time_stamp") == F.col("_first"))
            .select(*LINE_COLUMNS))


def reconcile_sales_load(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """What became of every checkout line: (event_id, position, outcome, sale_id).

    ``outcome`` is ``no_order`` (no order id, or one that is not a number), ``no_product``,
    ``no_address``, ``replay`` (its sale has an earlier line), ``unpriced`` (its sale is not
    in ``fact``) or ``sold``; the first that applies.  Only sold lines have a sale_id.
    The lines join one narrow row per sale, so a sale replayed very often is split.
    """
    lines = lines.select("event_id", "position", "time_stamp", "product_id", "ip_address",
                         normalize_order_id("order_id").alias("order_id"))
    loaded = (lines.dropna(subset=SALE_KEY).groupBy(*SALE_KEY).agg(F.min("time_stamp").alias("first"))
              .join(fact.select(*SALE_KEY, "sale_id"), SALE_KEY, "left"))
    outcome = (F.when(F.col("order_id").isNull(), "no_order").when(F.col("product_id").isNull(), "no_product")
               .when(F.col("ip_address").isNull(), "no_address").when(F.col("time_stamp") > F.col("first"), "replay")
               .when(F.col("sale_id").isNull(), "unpriced").otherwise("sold"))
    return lines.join(loaded, SALE_KEY, "left").select(
        "event_id", "position", outcome.alias("outcome"), F.when(outcome == "sold", F.col("sale_id")).alias("sale_id"))


def order_quantities(earliest: DataFrame) -> DataFrame:
    """Quantity per sale, summed over its lines before any option fan-out."""
    return earliest.groupBy(*SALE_KEY).agg(F.sum("amount").alias("quantity"))


def normalize_prices(events: DataFrame) -> DataFrame:
    """Every distinct cart price text with its parsing rule and value."""
    texts = (events.select(F.explode("cart_products.price").alias("price_text"))
             .filter(F.col("price_text").isNotNull()).distinct())
    return texts.select("price_text", parse_price("price_text").alias("price"),
                        price_format("price_text").alias("price_format"))


def _rates(rates: DataFrame) -> DataFrame:
    return (rates.select(
        F.col("symbol").alias("_symbol"),
        F.col("exchange_rate").cast("decimal(9,6)").alias("_rate")))


def with_exchange_rates(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add currency (``$`` for NULL or empty), the decimal USD rate of the
    exactly matching symbol (1 when none) and whether a symbol matched."""
    joined = lines.join(_rates(rates), F.col("currency") == F.col("_symbol"), "left")
    return (joined
            .withColumn("rate_matched", F.col("_symbol").isNotNull())
            .withColumn("exchange_rate", F.coalesce("_rate", F.lit(1).cast("decimal(9,6)")))
            .withColumn("currency", F.coalesce(F.nullif("currency", F.lit("")), F.lit("$")))
            .drop("_symbol", "_rate"))


def attach_exchange_rates(earliest: DataFrame, rates: DataFrame) -> DataFrame:
    return (with_exchange_rates(earliest, rates)
            .select("event_id", "position", "currency",
                    F.col("exchange_rate").cast("double").alias("exchange_rate_to_usd"),
                    "rate_matched"))


def listing_option_keys(picked: DataFrame, dim_color: DataFrame, dim_metal: DataFrame) -> DataFrame:
    """Per (product, option id, option type id) of the picked listings, the
    largest colour and metal keys found in the ``color`` list and in the
    ``alloy`` list, counting only codes the dimensions know."""
    colors = dim_color.filter(F.col("color_id") != UNKNOWN_KEY).select(
        F.col("color_code").alias("_c_code"), F.col("color_id").alias("_c_id"))
    metals = dim_metal.filter(F.col("metal_id") != UNKNOWN_KEY).select(
        F.col("metal_code").alias("_m_code"), F.col("metal_id").alias("_m_id"))
    elems = (picked.select("product_id", F.lit("color").alias("kind"), F.explode("color").alias("e"))
             .unionByName(picked.select("product_id", F.lit("alloy").alias("kind"),
                                        F.explode("alloy").alias("e")))
             .select("product_id", "kind", F.col("e.option_id").alias("option_id"),
                     F.col("e.option_type_id").alias("option_type_id"),
                     F.col("e.colour").alias("colour"), F.col("e.metal").alias("metal")))
    elems = (elems.join(colors, F.col("colour") == F.col("_c_code"), "left")
             .join(metals, F.col("metal") == F.col("_m_code"), "left"))

    def best(kind: str, c: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(c)))

    return (elems.groupBy("product_id", "option_id", "option_type_id")
            .agg(best("color", "_c_id").alias("color_from_color"),
                 best("alloy", "_c_id").alias("color_from_alloy"),
                 best("color", "_m_id").alias("metal_from_color"),
                 best("alloy", "_m_id").alias("metal_from_alloy")))


def checkout_options(earliest: DataFrame, picked: DataFrame) -> DataFrame:
    """Every option element of the lines, with ``matched``: whether the product's picked
    listing offers its option and value ids in any list.  A missing id matches nothing."""
    offered = reduce(DataFrame.unionByName, (
        picked.select(F.col("product_id").alias("_product"), F.explode(kind).alias("e"))
        .select("_product", F.col("e.option_id").alias("_option"), F.col("e.option_type_id").alias("_value"))
        for kind in ("stone", "color", "alloy"))).distinct()
    elements = earliest.select("event_id", "position", "order_id", "product_id",
                               F.posexplode("option").alias("at", "o")).select(
        "event_id", "position", (F.col("at") + 1).alias("option_position"), "order_id", "product_id",
        "o.option_label", "o.option_id", "o.value_label", "o.value_id")
    same = ((F.col("product_id").cast("string") == F.col("_product")) & (F.col("option_id").cast("string") == F.col("_option"))
            & (F.col("value_id").cast("string") == F.col("_value")))
    return elements.join(offered, same, "left").select(*elements.columns, F.col("_product").isNotNull().alias("matched"))


def _line_option_candidates(earliest: DataFrame, picked: DataFrame, dim_color: DataFrame,
                            dim_metal: DataFrame, dim_stone: DataFrame) -> DataFrame:
    """Earliest lines with one row per option element (or one row with no
    option), each carrying its stone, colour and metal candidates."""
    rows = earliest.select("*", F.posexplode_outer("option").alias("opt_pos", "opt"))
    # derived lookups: adaptive execution broadcasts them once their
    # measured size is known, and keeps a sort-merge join otherwise
    keys = listing_option_keys(picked, dim_color, dim_metal)
    stones = (dim_stone.filter(F.col("stone_id") != UNKNOWN_KEY)
              .select(F.col("stone_name").alias("_s_name"), F.col("stone_id").alias("_s_id")))
    j = rows.join(
        keys,
        (rows["product_id"].cast("string") == keys["product_id"])
        & (rows["opt.option_id"].cast("string") == keys["option_id"])
        & (rows["opt.value_id"].cast("string") == keys["option_type_id"]),
        "left").drop(keys["product_id"]).drop(keys["option_id"]).drop(keys["option_type_id"])
    j = j.join(stones, F.col("opt.value_label") == F.col("_s_name"), "left")
    return (j.withColumn("stone_cand", F.col("_s_id"))
            .withColumn("color_cand", F.coalesce("color_from_color", "color_from_alloy"))
            .withColumn("metal_cand", F.coalesce("metal_from_color", "metal_from_alloy")))


def _option_key_aggs() -> list[Column]:
    return [F.coalesce(F.max("stone_cand"), F.lit(UNKNOWN_KEY)).alias("stone_id"),
            F.coalesce(F.max("color_cand"), F.lit(UNKNOWN_KEY)).alias("color_id"),
            F.coalesce(F.max("metal_cand"), F.lit(UNKNOWN_KEY)).alias("metal_id")]


def resolve_line_options(earliest: DataFrame, picked: DataFrame, dim_color: DataFrame,
                         dim_metal: DataFrame, dim_stone: DataFrame) -> DataFrame:
    """Per sale, the largest stone, colour and metal key among its options'
    catalogue matches, -1 without a match."""
    cands = _line_option_candidates(earliest, picked, dim_color, dim_metal, dim_stone)
    return cands.groupBy(*SALE_KEY).agg(*_option_key_aggs())


def staged_sales(earliest: DataFrame, picked: DataFrame, dim_color: DataFrame,
                 dim_metal: DataFrame, dim_stone: DataFrame, rates: DataFrame) -> DataFrame:
    """Staged sales with exact decimal price and rate (for the fact).

    One aggregation per sale computes quantity (each line once), the average
    price over (line, option element) pairs, the option keys and the
    attributes of the line with the smallest (event_id, position).
    """
    lines = with_exchange_rates(earliest, rates).withColumn("price_value", parse_price("price"))
    cands = _line_option_candidates(lines, picked, dim_color, dim_metal, dim_stone)
    has_opt = F.col("opt_pos").isNotNull()
    priced_pair = has_opt & F.col("price_value").isNotNull()
    first_of_line = F.col("opt_pos").isNull() | (F.col("opt_pos") == 0)
    attrs = F.min_by(
        F.struct("store_id", "device_id", "local_time", "currency", "exchange_rate"),
        F.struct("event_id", "position"))
    agg = cands.groupBy(*SALE_KEY).agg(
        F.sum(F.when(first_of_line, F.col("amount"))).alias("quantity"),
        F.sum(F.when(priced_pair, F.col("price_value"))).alias("_price_sum"),
        F.count(F.when(priced_pair, F.lit(1))).alias("_pairs"),
        F.min("time_stamp").alias("_ts"),
        attrs.alias("_a"),
        *_option_key_aggs())
    price = (F.col("_price_sum").cast("decimal(38,6)") / F.col("_pairs").cast("decimal(20,0)"))
    sale_text = F.concat_ws("-", "order_id", F.col("product_id").cast("string"), "ip_address")
    return (agg.filter(F.col("_pairs") > 0)
            .select(md5_key(sale_text).alias("sale_id"), "order_id", "product_id",
                    date_id(utc_date("_ts")).alias("date_id"),
                    F.col("_a.store_id").alias("store_id"), "stone_id", "color_id", "metal_id",
                    F.col("_a.device_id").alias("customer_id"), "ip_address",
                    F.col("_a.local_time").alias("local_time"), "quantity",
                    F.round(price, 6).cast("decimal(18,6)").alias("price_value"),
                    F.col("_a.currency").alias("currency"),
                    F.col("_a.exchange_rate").alias("exchange_rate")))


def stage_sales(staged: DataFrame) -> DataFrame:
    """The staged sale rows with double price and rate."""
    return staged.select(
        "sale_id", "order_id", "product_id", "date_id", "store_id", "stone_id", "color_id",
        "metal_id", "customer_id", "ip_address", "local_time", "quantity",
        F.col("price_value").cast("double").alias("price"), "currency",
        F.col("exchange_rate").cast("double").alias("exchange_rate_to_usd"))


def usd_total(quantity: Column, price: Column, rate: Column) -> Column:
    """quantity x price x rate computed exactly, rounded half away from zero
    to cents."""
    unit = F.try_multiply(price.cast("decimal(18,6)"), rate.cast("decimal(9,6)"))
    total = F.try_multiply(quantity.cast("decimal(12,0)"), unit.cast("decimal(26,12)"))
    return F.round(total, 2).cast("double")


FACT_COLUMNS = ["sale_id", "order_id", "product_id", "date_id", "store_id", "stone_id", "color_id",
                "metal_id", "customer_id", "location_id", "ip_address", "local_time", "quantity",
                "price", "total_in_usd", "date_inserted", "date_updated"]


def fact_sales(staged: DataFrame, locations: DataFrame, as_of: Column) -> DataFrame:
    """The sales fact: location key by address (-1 when unknown), the USD
    total and both audit times set to ``as_of``.

    ``locations`` maps ``ip_address`` to ``location_id`` (the address bridge,
    or the same keys computed for just the sales' addresses).
    """
    loc = locations.select(F.col("ip_address").alias("_ip"), F.col("location_id").alias("_loc"))
    j = staged.join(loc, F.col("ip_address") == F.col("_ip"), "left")
    return j.select(
        "sale_id", "order_id", "product_id", "date_id", "store_id", "stone_id", "color_id",
        "metal_id", "customer_id", F.coalesce("_loc", F.lit(UNKNOWN_KEY)).alias("location_id"),
        "ip_address", "local_time", "quantity", F.col("price_value").cast("double").alias("price"),
        usd_total(F.col("quantity"), F.col("price_value"), F.col("exchange_rate")).alias("total_in_usd"),
        as_of.alias("date_inserted"), as_of.alias("date_updated"))


def merge_fact_sales(existing: DataFrame, incoming: DataFrame, as_of: Column) -> DataFrame:
    """Upsert on sale_id: incoming rows win and get ``date_updated = as_of``,
    keeping the first ``date_inserted``; sales only in ``existing`` stay."""
    old = existing.select(F.struct(*FACT_COLUMNS).alias("old"))
    new = incoming.select(F.struct(*FACT_COLUMNS).alias("new"))
    times = {"date_inserted": F.coalesce("old.date_inserted", as_of),
             "date_updated": F.when(F.col("new").isNotNull(), as_of).otherwise(F.col("old.date_updated"))}
    return old.join(new, F.col("old.sale_id") == F.col("new.sale_id"), "full").select(*(
        times.get(c, F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}"))).alias(c)
        for c in FACT_COLUMNS))
