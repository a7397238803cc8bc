"""Geolocation of visitor addresses against an address-range table.

The lookup is a range join (``ip_from <= address <= ip_to``).  A bare
``between`` would plan a nested-loop join, so both sides get equi-join keys:

* every address becomes (family, fixed-width hex), see
  :mod:`caratflow.functions.addresses`;
* the hex is cut into prefix levels of 2, 4, 6, ... digits;
* each range is listed under the prefixes it touches at the finest level where
  that is at most ``MAX_BUCKETS_PER_RANGE`` prefixes (wide ranges sit at a
  coarse level, narrow ones at a fine level), so the listing is bounded by
  ``MAX_BUCKETS_PER_RANGE`` rows per range;
* each address probes its own prefix at every level, and the join on
  (family, level, prefix) is followed by the exact ``between`` on the hex.

Ranges never overlap, so at most one range contains an address.  The range
listing is broadcast when its checked size allows and shuffled otherwise.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.functions.addresses import address_error, address_family, address_hex

MAX_BUCKETS_PER_RANGE = 256
# Prefix levels in hex digits: IPv4 addresses have 8 digits, IPv6 32; levels
# stop at 12 digits so a prefix always fits a long.
LEVELS = {4: [2, 4, 6], 6: [2, 4, 6, 8, 10, 12]}
PLACE_COLUMNS = ["country_short", "country", "region", "city"]


def distinct_ips(events: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-empty visitor addresses, exact text."""
    return (events.select("ip").filter(F.col("ip").isNotNull() & (F.col("ip") != ""))
            .distinct())


def invalid_ips(ips: DataFrame) -> DataFrame:
    """Addresses that are not valid address text, with a short reason."""
    return (ips.select(F.col("ip").alias("ip_address"), address_error("ip").alias("error_message"))
            .filter(F.col("error_message").isNotNull()))


def _prefix_value(hex_col, digits: int):
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("bigint")


def range_buckets(ranges: DataFrame) -> DataFrame:
    """The range table listed under equi-join prefixes (see module doc)."""
    r = (ranges
         .withColumn("family", address_family("ip_from"))
         .filter(F.col("family").isNotNull() & (F.col("family") == address_family("ip_to")))
         .withColumn("lo", address_hex("ip_from", F.col("family")))
         .withColumn("hi", address_hex("ip_to", F.col("family"))))
    parts = []
    for fam, levels in LEVELS.items():
        rf = r.filter(F.col("family") == fam)
        # choose the finest level whose prefix span is small enough
        level = F.lit(levels[0])
        for d in levels[1:]:
            span = _prefix_value("hi", d) - _prefix_value("lo", d) + 1
            level = F.when(span <= MAX_BUCKETS_PER_RANGE, F.lit(d)).otherwise(level)
        rf = rf.withColumn("level", level)
        rf = rf.withColumn("prefix", F.explode(F.sequence(
            F.conv(F.expr("substring(lo, 1, level)"), 16, 10).cast("bigint"),
            F.conv(F.expr("substring(hi, 1, level)"), 16, 10).cast("bigint"))))
        parts.append(rf)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("family", "level", "prefix", "lo", "hi", *PLACE_COLUMNS)


def geolocate_ips(ips: DataFrame, ranges: DataFrame) -> DataFrame:
    """Country, region and city of each valid address; ``-`` in all four
    when no range contains it.  ``ips`` has a column ``ip``; invalid
    addresses are left out (see :func:`invalid_ips`)."""
    a = (ips.select("ip").withColumn("family", address_family("ip"))
         .filter(F.col("family").isNotNull())
         .withColumn("hex", address_hex("ip", F.col("family"))))
    probe_levels = F.when(F.col("family") == 4, F.array(*[F.lit(x) for x in LEVELS[4]])) \
        .otherwise(F.array(*[F.lit(x) for x in LEVELS[6]]))
    probes = (a.withColumn("level", F.explode(probe_levels))
              .withColumn("prefix", F.conv(F.expr("substring(hex, 1, level)"), 16, 10).cast("bigint")))
    buckets = range_buckets(ranges)
    cond = ((probes["family"] == buckets["family"]) & (probes["level"] == buckets["level"])
            & (probes["prefix"] == buckets["prefix"])
            & (probes["hex"] >= buckets["lo"]) & (probes["hex"] <= buckets["hi"]))
    hit = probes.join(buckets, cond, "left").select(
        "ip", F.when(buckets["lo"].isNotNull(), F.struct(*[buckets[c] for c in PLACE_COLUMNS]))
        .alias("place"))
    # every probe of an address lands in the task that holds the address
    # (the input is usually the output of a distinct on ip), and at most one
    # probe finds a range
    located = hit.groupBy("ip").agg(F.max("place").alias("place"))
    return located.select("ip", *[F.coalesce(F.col(f"place.{c}"), F.lit("-")).alias(c)
                                  for c in PLACE_COLUMNS])


def location_key_text():
    """country|region|city of the raw values, NULL parts written as ``-``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("-")) for c in ("country", "region", "city")])
