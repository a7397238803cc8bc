"""What each product listing cost over time, and at the time of a sale."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caratflow.operators.catalog import with_url_parts
from caratflow.operators.dedupe import keep_one_per_key

PRICES = ["min_price", "max_price"]


def listing_price_history(copies: DataFrame) -> DataFrame:
    """The spans of time in which a listing kept its prices.

    ``copies`` has a row for every time a crawl wrote a listing.  A version starts where
    a price text differs from the copy before, also if it returns to an older one, and ends
    where the next version starts.  Of copies with one time the last written counts.
    A listing has one copy for each crawl run at most, so the windows stay small.
    """
    last = keep_one_per_key(copies.select("product_id", "suffix", "written_at", "file_name", "doc_pos", *PRICES),
                            ["product_id", "suffix", "written_at"], [F.desc("file_name"), F.desc("doc_pos")])
    in_time = Window.partitionBy("product_id", "suffix").orderBy("written_at")
    prices = F.struct(*PRICES)
    starts = last.withColumn("before", F.lag(prices).over(in_time)).filter(~F.col("before").eqNullSafe(prices))
    return starts.select("product_id", "suffix", F.row_number().over(in_time).alias("version"), *PRICES,
                         F.col("written_at").alias("valid_from"), F.lead("written_at").over(in_time).alias("valid_to"))


def sale_list_prices(earliest: DataFrame, events: DataFrame, suffixes: DataFrame, history: DataFrame) -> DataFrame:
    """The listed prices of each sold cart line when it was sold, in the shop where it was sold.

    The versions of a listing travel as one list, so every line is joined once and finds
    its version in place.  A line older than all versions takes the first one, with
    ``known_then`` false; without a listing these columns are null.
    """
    pages = (events.filter(F.col("collection") == "checkout_success").select("event_id", F.col("current_url").alias("url"))
             .dropDuplicates(["event_id"]))
    lines = (earliest.select("event_id", "position", "product_id", "price", "time_stamp").join(
        with_url_parts(pages, suffixes).select("event_id", "suffix"), "event_id", "left"))
    versions = history.groupBy(F.col("product_id").alias("listed_id"), F.col("suffix").alias("listed_suffix")).agg(
        F.sort_array(F.collect_list(F.struct("version", "valid_from", *PRICES))).alias("versions"))
    sold_at = F.timestamp_seconds("time_stamp")
    before = F.filter("versions", lambda v: v["valid_from"] <= sold_at)
    return (lines.join(versions, (F.col("product_id").cast("string") == F.col("listed_id"))
                       & (F.col("suffix") == F.col("listed_suffix")), "left")
            .withColumn("before", before)
            .withColumn("then", F.when(F.size("before") > 0, F.element_at("before", -1)).otherwise(F.col("versions")[0]))
            .select("event_id", "position", "product_id", "suffix", "price", F.col("then.version").alias("version"),
                    F.col("then.min_price").alias("min_price"), F.col("then.max_price").alias("max_price"),
                    F.when(F.col("versions").isNotNull(), F.size("before") > 0).alias("known_then")))
