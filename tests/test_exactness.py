"""Results that must stay exact at their edges; all rows are made up for the tests."""
from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from caratflow.functions.numbers import normalize_order_id
from caratflow.operators import catalog, sales
from caratflow.operators.graph import connected_components
from caratflow.plans import crawl, queries
from caratflow.session import apply_job_conf
from caratflow.sources import crawl_files, files
from caratflow.sources.tables import read_table


def test_order_ids_round_once_and_keep_any_length(spark):
    want = {"910.4999999": "910", "910.5": "911", "-0.4": "0", "-2.5": "-3", "9.9996e2": "1000", "12e-1": "1", "007": "7", "00910.00": "910",
            "000.": "0",
            ".5": "1", "9" * 40 + ".9": "1" + "0" * 40, "1" * 40: "1" * 40, "5e-3": "0", "1e5": "100000", "x": None, "": None}
    got = spark.createDataFrame([(t,) for t in want], "t string").select("t", normalize_order_id("t")).collect()
    assert dict(map(tuple, got)) == want


def test_long_chains_are_one_component(spark):
    nodes = spark.range(300).select(F.format_string("n%03d", "id").alias("node"))
    links = nodes.select("node", F.explode(F.array(*(F.substring("node", 2, 3).cast("int") + i for i in (0, 1)))).alias("group"))
    assert {(r.component, r.component_size) for r in connected_components(nodes, links).collect()} == {("n000", 300)}


def test_files_with_one_document_are_loaded(spark):
    apply_job_conf(spark)
    listing = '{"com": {"product_name": "Ring", "gold_weight": 1.50, "collection": 3.0}, "product_id": "%s"}'
    rows = [("a", f"[{listing % 'p1'}]"), ("b", listing % "p2"), ("c", listing[:40])]
    frame = spark.createDataFrame(rows, "file_name string, content string").withColumn("written_at", F.current_timestamp())
    got = crawl_files.load_product_files(frame).select("product_id", "product_name", "gold_weight", "collection")
    assert sorted(map(tuple, got.collect())) == [(p, "Ring", "1.50", "3.0") for p in ("p1", "p2")]
    assert [r.file_name for r in crawl_files.skipped_files(frame).collect()] == ["c"]


def test_page_numbers_stay_as_written(spark):
    apply_job_conf(spark)
    page = 'var react_data = {"product_id": 5, "type_id": 1.50, "gold_weight": 3.0, "material_design": 1e3};'
    log = spark.createDataFrame([("u", 1, 200, page)], "url string, attempt int, status int, html string")
    [row] = catalog.extract_product_payloads(log).select("type_id", "gold_weight", "material_design").collect()
    assert tuple(row) == ("1.50", "3.0", "1e3")


def test_option_values_stay_as_written(spark):
    apply_job_conf(spark)
    values = '[{"sku": 1.50, "option_id": 7, "stone_group": "2.0", "default_title": [1.0]}, {}]'
    page = f'var react_data = {{"product_id": 5, "options": [{{"group": "stone", "values": {values}}}, {{"group": "color", "values": []}}]}};'
    log = spark.createDataFrame([("u", 1, page)], "url string, attempt int, html string")
    [row] = catalog.pivot_option_groups(log).collect()
    first, second = row.stone
    assert (first.sku, first.option_id, first.stone_group, set(second)) == ("1.50", "7", "2.0", {None})
    assert row.color == [] and row.alloy is None
    content = f'{{"product_id": "p", "com": {{"stone": {values}}}}}'
    files_read = spark.createDataFrame([("f", content)], "file_name string, content string").withColumn("written_at", F.current_timestamp())
    [listing] = crawl_files.load_product_files(files_read).collect()
    assert listing.stone == row.stone


def test_queries_see_replaced_input(spark, sf0001, tmp_path):
    for name in ("shop_events", "option_code_names"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert queries.dim_color(spark, str(tmp_path)).count() > 1
    spark.read.parquet(f"{sf0001}/shop_events.parquet").limit(0).write.mode("overwrite").parquet(f"{tmp_path}/shop_events.parquet")
    assert queries.dim_color(spark, str(tmp_path)).count() == 1


def test_crawl_reruns_add_nothing(spark, sf0001, tmp_path):
    first = crawl.run_product_crawl(spark, sf0001, str(tmp_path)).count()
    errors = spark.read.parquet(f"{tmp_path}/errors")
    before = errors.count()
    assert crawl.run_product_crawl(spark, sf0001, str(tmp_path)).count() == first
    errors = spark.read.parquet(f"{tmp_path}/errors")
    assert errors.count() == errors.distinct().count() == before


@pytest.mark.parametrize("status", [404, None])
def test_crawl_reruns_after_a_run_without_listings(spark, sf0001, tmp_path, status):
    """All pages are gone, or none was fetched yet."""
    for table in ("shop_events", "public_suffixes"):
        read_table(spark, sf0001, table).write.parquet(f"{tmp_path}/in/{table}.parquet")
    log = read_table(spark, sf0001, "fetch_log")
    log = log.withColumn("status", F.lit(status)).withColumn("html", F.lit(None).cast("string")) if status else log.limit(0)
    log.write.parquet(f"{tmp_path}/in/fetch_log.parquet")
    counts = []
    for _ in range(2):
        assert crawl.run_product_crawl(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 0
        counts.append(spark.read.schema("bucket string").parquet(f"{tmp_path}/out/errors").count())
    assert counts[0] == counts[1] and (counts[0] > 0) == bool(status)


def test_listings_without_suffix_are_read_back(spark, tmp_path):
    rows = spark.createDataFrame([("p", ""), ("p", "com")], "product_id string, suffix string")
    files.write_by_suffix(rows, f"{tmp_path}/l", "append")
    assert {r.suffix for r in files.read_by_suffix(spark, f"{tmp_path}/l", rows.schema).collect()} == {"", "com"}
    assert files.read_by_suffix(spark, f"{tmp_path}/none", rows.schema) is None


def test_longest_suffix_wins(spark):
    suffixes = spark.createDataFrame([("uk",), ("co.uk",), ("com",), ("shop.com",)], "suffix string")
    want = {"https://www.ring.co.uk/a": ("www", "ring", "co.uk"), "http://a.b.shop.com?x": ("a", "b", "shop.com"),
            "ring.uk": ("", "ring", "uk"), "co.uk": ("", "", "co.uk"), "https://m.ring.example/": ("m.ring", "example", "")}
    urls = spark.createDataFrame([(u,) for u in want], "url string")
    got = {r.url: (r.subdomain, r.domain, r.suffix) for r in catalog.with_url_parts(urls, suffixes).collect()}
    assert got == want


def test_merged_sales_keep_their_first_load_time(spark):
    times = [F.timestamp_seconds(F.lit(n)) for n in (1, 2)]

    def fact(ids, price, when):
        rows = spark.createDataFrame([(i,) for i in ids], "sale_id long")
        return rows.select("sale_id", *(F.lit(price).alias(c) for c in sales.FACT_COLUMNS[1:-2]), *(when.alias(c) for c in sales.FACT_COLUMNS[-2:]))

    merged = sales.merge_fact_sales(fact([1, 2], 5, times[0]), fact([2, 3], None, times[1]), times[1])
    got = merged.select("sale_id", "price", F.unix_timestamp("date_inserted"), F.unix_timestamp("date_updated")).collect()
    assert sorted(map(tuple, got)) == [(1, 5, 1, 1), (2, None, 1, 2), (3, None, 2, 2)]


def test_earliest_checkouts_read_the_events_once(spark, tmp_path):
    """Lines without a time belong to no sale, and both sides of the join share one shuffle."""
    cart = [(7, 1, None, "5.00", "$")]
    rows = [("a", 30, "1", cart), ("b", 20, "1.0", cart), ("b", 20, "1.0", cart), ("c", None, "1", cart), ("d", None, "2", cart),
            ("e", 20, "1", cart), ("f", 5, None, cart), ("g", 5, "3", []), ("h", 5, "3", None)]
    line = "struct<product_id:bigint,amount:bigint,option:array<struct<option_label:string>>,price:string,currency:string>"
    spark.createDataFrame(rows, f"event_id string, time_stamp long, order_id string, cart_products array<{line}>").selectExpr(
        "*", "'checkout_success' collection", "'192.0.2.1' ip", "'d' device_id", "'t' local_time", "'s' store_id").write.parquet(f"{tmp_path}/events")
    earliest = sales.earliest_checkouts(sales.checkout_lines(spark.read.parquet(f"{tmp_path}/events")))
    assert sorted((r.event_id, r.order_id, r.time_stamp) for r in earliest.collect()) == [("b", "1", 20), ("e", "1", 20)]
    assert "ReusedExchange" in earliest._jdf.queryExecution().executedPlan().toString()
