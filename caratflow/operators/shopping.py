"""What shoppers do over several events: carts, orders, return visits and followed recommendations."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.functions.calendar import utc_date
from caratflow.operators.behaviour import CLICK_EVENT, IMPRESSION_EVENT

ORDER_PART = 200  # products of one order that meet all others in a task
FOLLOWED_WITHIN = 1800  # seconds from seeing recommendations to following one


def products_bought_together(earliest: DataFrame) -> DataFrame:
    """Pairs of products in one order, with how many orders hold both and either.

    An order with very many products is dealt out: each part of it meets the whole order
    in a task of its own.  Counts are combined before they are shuffled.
    """
    held = earliest.select("order_id", "product_id").distinct()
    parts = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / ORDER_PART).alias("parts"), F.count(F.lit(1)).alias("n"))
    several = held.join(parts.filter("n > 1"), "order_id")
    left = several.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"),
                          F.col("product_id").alias("product_a"))
    right = several.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                           F.col("product_id").alias("product_b"))
    pairs = (left.join(right, ["order_id", "part"]).filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return (pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b"))


def monthly_device_retention(events: DataFrame) -> DataFrame:
    """How many devices of each first month are active in it and in each later month.

    One pass gathers the few months of every device; events are combined before the shuffle.
    """
    day = utc_date("time_stamp")
    months = (events.filter("device_id is not null and time_stamp is not null")
              .groupBy("device_id").agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months")))
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode("months").alias("month"))
    cohort = F.format_string("%04d%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return (active.groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
            .agg(F.count(F.lit(1)).alias("devices")).select(cohort.alias("cohort_month"), "months_later", "devices"))


def cart_abandonment_by_product(events: DataFrame, earliest: DataFrame) -> DataFrame:
    """Per product, the devices that put it into the cart and those that did not buy it from then on.

    A purchase in the same second as the first add counts.
    """
    added = (events.filter((F.col("collection") == "add_to_cart_action") & (F.col("product_id") != "")
                           & F.col("device_id").isNotNull())
             .groupBy("product_id", "device_id").agg(F.min("time_stamp").alias("first_added")))
    bought = (earliest.groupBy(F.col("product_id").cast("string").alias("product_id"), "device_id")
              .agg(F.max("time_stamp").alias("last_bought")))
    left = ~F.coalesce(F.col("last_bought") >= F.col("first_added"), F.lit(False))
    return (added.join(bought, ["product_id", "device_id"], "left").groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("adders"), F.count_if(left).alias("abandoners")))


def recommendation_followups(events: DataFrame, within: int = FOLLOWED_WITHIN) -> DataFrame:
    """Which recommended products shoppers open after a product's page showed recommendations.

    A click follows every impression that the same device had at most ``within`` seconds
    before.  Both are joined on the device and a span of that length, so the events of a
    crawler spread over its spans.  Events of one device, product and second travel as one
    row with their number.
    """
    seen = _at_once(events.filter(F.col("collection") == IMPRESSION_EVENT), "product_id", "seen")
    clicked = _at_once(events.filter(F.col("collection").isin(CLICK_EVENT, "listing_page_recommendation_clicked")),
                       "recommendation_product_id", "clicked")
    span = F.floor(F.col("seen_at") / within)
    pairs = (seen.withColumn("span", F.explode(F.array(span, span + 1)))
             .join(clicked.withColumn("span", F.floor(F.col("clicked_at") / within)), ["device_id", "span"])
             .filter(F.col("clicked_at").between(F.col("seen_at"), F.col("seen_at") + within)))
    products = ["product_id", "recommendation_product_id"]
    impressions = (pairs.groupBy(*products, "device_id", "seen_at").agg(F.first("seen").alias("seen"))
                   .groupBy(*products, "device_id").agg(F.sum("seen").alias("seen"))
                   .groupBy(*products).agg(F.sum("seen").alias("impressions"), F.count(F.lit(1)).alias("devices")))
    clicks = (pairs.groupBy(*products, "device_id", "clicked_at").agg(F.first("clicked").alias("clicked"))
              .groupBy(*products).agg(F.sum("clicked").alias("clicks")))
    return impressions.join(clicks, products).select(*products, "impressions", "clicks", "devices")


def _at_once(events: DataFrame, product: str, name: str) -> DataFrame:
    """Distinct events per device, product and second."""
    return (events.filter((F.col(product) != "") & F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())
            .select("event_id", "device_id", product, F.col("time_stamp").alias(f"{name}_at")).distinct()
            .groupBy("device_id", product, f"{name}_at").agg(F.count(F.lit(1)).alias(name)))


def customer_value(fact: DataFrame, identities: DataFrame) -> DataFrame:
    """What each shopper has bought over all of their devices.

    ``identities`` maps each device to its shopper, as customer_identity_components returns
    them.  One row per shopper with a sale; amounts are added as exact cents, and a sum
    without any value is NULL.
    """
    sold = fact.select(F.col("customer_id").alias("device_id"), "order_id", "quantity", "date_id",
                       F.col("total_in_usd").cast("decimal(28,2)").alias("usd"))
    # orders first: a shopper with very many of them is added up in many tasks
    orders = sold.join(identities, "device_id").groupBy("identity_id", "component_size", "order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("usd").alias("usd"), F.min("date_id").alias("first"), F.max("date_id").alias("last"))
    return orders.groupBy("identity_id", F.col("component_size").alias("devices")).agg(
        F.count("order_id").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("usd").cast("double").alias("revenue"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))
