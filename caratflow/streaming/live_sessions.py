"""Browsing sessions kept current while event files land.

A session is a run of a device's events with at most half an hour between neighbours.  Two
parts of one device that overlap, or lie no further apart, belong to one session, whatever
the order in which they arrive.  Each batch therefore only joins its own events to the *live*
sessions, those that ended within the last day before it landed.  Older sessions are stored
as they are and not rewritten; an event that reaches one of them late is stored as a part
beside it, and :func:`device_sessions` joins the parts when it reads them.

Events without a device or a time belong to no session.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caratflow.operators.behaviour import PURCHASE_EVENT, SESSION_GAP_SECONDS
from caratflow.sources import files
from caratflow.streaming.landed_events import ingest_landed_events

CART_EVENT = "add_to_cart_action"
LIVE_SECONDS = 86_400
SESSION_COLUMNS = ["device_id", "session_start", "session_end", "n_events", "n_cart_adds", "has_checkout"]
STORED = ("device_id string, session_start bigint, session_end bigint, n_events bigint, n_cart_adds bigint, "
          "has_checkout boolean, live boolean")


def single_events(events: DataFrame) -> DataFrame:
    """Each event as a session of its own."""
    time, kind = F.col("time_stamp"), F.col("collection")
    return events.filter("device_id is not null and time_stamp is not null").select(
        "device_id", time.alias("session_start"), time.alias("session_end"), F.lit(1).cast("bigint").alias("n_events"),
        F.when(kind == CART_EVENT, 1).otherwise(0).cast("bigint").alias("n_cart_adds"),
        F.coalesce(kind == PURCHASE_EVENT, F.lit(False)).alias("has_checkout"))


def join_sessions(parts: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join the parts of each device that overlap or lie at most ``gap`` seconds apart.

    Parts that start in the same second are combined before the shuffle, then those that start
    in the same hour.  At most a few parts an hour are left to be put in order for a whole
    device, however many events it has.
    """
    totals = [F.max("session_end").alias("session_end"), F.sum("n_events").alias("n_events"),
              F.sum("n_cart_adds").alias("n_cart_adds"), F.max("has_checkout").alias("has_checkout")]
    joined = parts.groupBy("device_id", "session_start").agg(*totals)
    for keys in (["device_id", "hour"], ["device_id"]):
        in_order = Window.partitionBy(*keys).orderBy("session_start")
        ended = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        joined = (joined.withColumn("hour", F.floor(F.col("session_start") / 3600))
                  .withColumn("starts", F.when(F.col("session_start") - ended <= gap, 0).otherwise(1))
                  .withColumn("session", F.sum("starts").over(in_order))
                  .groupBy(*keys, "session").agg(F.min("session_start").alias("session_start"), *totals))
    return joined.select(*SESSION_COLUMNS)


def stream_sessions(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    live_seconds: int = LIVE_SECONDS, **options):
    """Load newly landed files as :func:`ingest_landed_events` does, and bring the sessions up to date.

    Beside the event table it writes under ``table_dir``, a folder for each batch:

    * ``sessions``: the live sessions after the batch, and those that it closed
    * ``late``: events that happened over ``live_seconds`` before their file landed.  They count
      in their sessions as well.

    A batch that is repeated after a failure starts from the sessions before it and writes its
    own folders anew.  Returns the started query.
    """
    def update(number: int) -> None:
        events = spark.read.parquet(f"{table_dir}/events/batch={number}")
        landed = F.unix_seconds("landed_at")
        (events.filter(F.col("time_stamp") < landed - live_seconds)
         .write.mode("overwrite").parquet(f"{table_dir}/late/batch={number}"))
        parts = single_events(events)
        before = files.read_stored(spark, f"{table_dir}/sessions/batch={number - 1}", STORED)
        if before is not None:
            parts = parts.unionByName(before.filter("live").drop("live"))
        newest = events.agg(F.max(landed)).first()[0] or 0
        (join_sessions(parts).withColumn("live", F.col("session_end") >= newest - live_seconds)
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("live")
         .parquet(f"{table_dir}/sessions/batch={number}"))

    return ingest_landed_events(spark, landing_dir, table_dir, checkpoint_dir, then=update, **options)


def live_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sessions that the newest batch left live."""
    newest = files.newest_batch(spark, f"{table_dir}/sessions")
    return spark.read.schema(STORED).parquet(f"{table_dir}/sessions/batch={newest}").filter("live").drop("live")


def carts_left(spark: SparkSession, table_dir: str) -> DataFrame:
    """Live sessions that put something into the cart and have bought nothing so far."""
    return live_sessions(spark, table_dir).filter("n_cart_adds > 0 and not has_checkout")


def device_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All sessions of all devices so far."""
    closed = spark.read.schema(STORED).parquet(f"{table_dir}/sessions").filter("not live")
    return join_sessions(closed.select(*SESSION_COLUMNS).unionByName(live_sessions(spark, table_dir)))
