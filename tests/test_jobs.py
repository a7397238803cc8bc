"""Jobs with written outputs, and laws of the sales star."""
from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from caratflow.operators import sales
from caratflow.plans import jobs, queries
from caratflow.plans.star import Star, as_of_column
from caratflow.sources import files
from caratflow.sources.tables import read_table


OPTION_TYPE = "array<struct<option_label:string,option_id:bigint,value_label:string,value_id:bigint>>"


def extra_option():
    return F.struct(F.lit("extra").alias("option_label"), F.lit(1).cast("bigint").alias("option_id"),
                    F.lit("x").alias("value_label"), F.lit(2).cast("bigint").alias("value_id"))


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_export_round_trip(spark, odd):
    out = scratch() + "/export"
    lines = jobs.export_events_jsonl(spark, odd, out)
    events = read_table(spark, odd, "shop_events").drop("event_id")
    back = spark.read.schema(events.schema).json(out)
    assert sorted(map(str, back.collect())) == sorted(map(str, events.collect()))
    import json
    cols = set(events.columns)
    for r in lines.collect():
        assert set(json.loads(r.line)) == cols


def test_publish_twice_keeps_one_copy(spark, sf0001):
    out = scratch()
    dim = Star(spark, sf0001).dim_color
    jobs.replace_published_table(spark, dim, "tests_pub.dim_color", out)
    back = jobs.replace_published_table(spark, dim, "tests_pub.dim_color", out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, dim.collect()))


def test_revenue_totals_agree(spark, sf001):
    rev = queries.revenue_analysis(spark, sf001).agg(F.sum("revenue")).first()[0]
    perf = queries.product_performance(spark, sf001).agg(F.sum("total_revenue")).first()[0]
    assert abs(rev - perf) < 1e-6


def test_results_do_not_depend_on_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, queries.fact_sales(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, queries.fact_sales(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_replays_and_options_do_not_change_quantity(spark, sf001):
    events = read_table(spark, sf001, "shop_events")
    base = {(r.order_id, r.product_id, r.ip_address): r.quantity
            for r in sales.order_quantities(Star(spark, sf001).earliest).collect()}
    # replay every checkout a day later under a new storage id and a ".0"
    # order id, with an extra option on each cart line
    replay = (events.filter(F.col("collection") == "checkout_success")
              .withColumn("event_id", F.concat("event_id", F.lit("-replay")))
              .withColumn("time_stamp", F.col("time_stamp") + 86400)
              .withColumn("order_id", F.concat("order_id", F.lit(".0")))
              .withColumn("cart_products", F.transform("cart_products", lambda c: c.withField(
                  "option", F.concat(F.coalesce(c["option"], F.array().cast(OPTION_TYPE)), F.array(extra_option()))))))
    more = events.unionByName(replay)
    after = {(r.order_id, r.product_id, r.ip_address): r.quantity
             for r in sales.order_quantities(Star(spark, sf001, events=more).earliest).collect()}
    assert after == base


def test_merge_fact_sales_laws(spark):
    t1 = as_of_column(dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc))
    t2 = as_of_column(dt.datetime(2020, 8, 5, tzinfo=dt.timezone.utc))
    cols = ", ".join(f"{c} {'bigint' if c in ('sale_id', 'product_id', 'stone_id', 'color_id', 'metal_id', 'location_id', 'quantity') else 'double' if c in ('price', 'total_in_usd') else 'timestamp' if c.startswith('date_') and c != 'date_id' else 'string'}"
                     for c in sales.FACT_COLUMNS)

    def fact(rows, when):
        df = spark.createDataFrame([(sid, "o", 1, "20200101", "1", -1, -1, -1, "c", -1, "ip", "t", q, 1.0, 1.0, None, None)
                                    for sid, q in rows], cols)
        return df.withColumn("date_inserted", when).withColumn("date_updated", when)
    existing = fact([(1, 1), (2, 1)], t1)
    incoming = fact([(2, 5), (3, 1)], t2)
    merged = sales.merge_fact_sales(existing, incoming, t2)
    got = {r.sale_id: (r.quantity, r.date_inserted, r.date_updated) for r in merged.collect()}
    d1, d2 = dt.datetime(2020, 6, 1), dt.datetime(2020, 8, 5)
    assert got == {1: (1, d1, d1), 2: (5, d1, d2), 3: (1, d2, d2)}
    again = sales.merge_fact_sales(merged, incoming, t2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_publish_star_schema(spark, sf0001):
    out = scratch()
    fact = jobs.publish_star_schema(spark, sf0001, out, database="tests_star")
    want = sorted(map(tuple, queries.fact_sales(spark, sf0001).collect()))
    assert sorted(map(tuple, fact.collect())) == want
    for t in jobs.STAR_DIMENSIONS + ["revenue_analysis", "product_performance", "check_report", "checkout_rejects"]:
        assert spark.catalog.tableExists(f"tests_star.{t}")
    again = jobs.publish_star_schema(spark, sf0001, out, database="tests_star")
    assert sorted(map(tuple, again.collect())) == want
    report = spark.table("tests_star.check_report")
    assert report.filter("check_name = 'unique' AND table_name = 'fact_sales'").first().failures == 0


def test_rate_seed_round_trip(spark, odd):
    path = scratch() + "/rates"
    rates = read_table(spark, odd, "currency_rates")
    rates.coalesce(1).write.option("header", True).csv(path)
    back = files.read_csv_table(spark, path, files.RATE_SEED_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rates.collect()))


def test_checkout_rejects(spark):
    rows = [("e1", 1, 1, "910.0", "1.2.3.4", "d", "t", "1", 5, 1, None, "12d", "$"),
            ("e1", 2, 1, "abc", "1.2.3.4", "d", "t", "1", 6, 1, None, "10", "$"),
            ("e2", 1, 1, "911", "1.2.3.4", "d", "t", "1", 7, 1, None, "1.234,56", "€")]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        sales.LINE_COLUMNS, ["string", "int", "bigint", "string", "string", "string", "string", "string", "bigint",
                             "bigint", "array<struct<option_label:string,option_id:bigint,value_label:string,value_id:bigint>>",
                             "string", "string"])))
    got = {(r.event_id, r.position, r.reason) for r in sales.checkout_rejects(lines).collect()}
    assert got == {("e1", 1, "price cannot be read"), ("e1", 2, "order id is not a number")}


def test_republishing_a_partitioned_table_replaces_every_partition(spark):
    out = scratch()
    first = spark.createDataFrame([(1, "202004", "old"), (2, "202005", "old")], "k int, year_month string, v string")
    files.publish_table(first, "tests_parts.t", out, ["year_month"])
    second = spark.createDataFrame([(1, "202004", "new"), (3, "202006", "new")], "k int, year_month string, v string")
    files.publish_table(second, "tests_parts.t", out, ["year_month"])
    got = sorted((r.k, r.year_month, r.v) for r in spark.table("tests_parts.t").collect())
    assert got == [(1, "202004", "new"), (3, "202006", "new")]
