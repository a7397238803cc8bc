"""Recorded crawl: payload extraction, option groups, fetch outcomes, the
first good URL per locale and error routing, on rows the tests build."""
from __future__ import annotations

import json

from pyspark.sql import functions as F

from caratflow.operators import catalog
from caratflow.session import apply_job_conf

LOG_SCHEMA = "url string, attempt int, status int, fetched_at timestamp, html string"


def page(payload: str) -> str:
    # a made-up product page around a script payload
    return f"<html><body><p>text</p><script>\n  var react_data = {payload};\n  boot();\n</script></body></html>"


def obj(**fields) -> str:
    return json.dumps(fields)


GOOD = obj(product_id="100", name="Ring", sku="R1", attribute_set_id=12, min_price_format="$1.00",
           max_price_format="$2.00", category="31", fixed_silver_weight=1.5, gender=False,
           options=[{"group": "stone", "values": [{"option_id": 1, "sku": "ruby", "default_title": "Ruby"}]},
                    {"group": "alloy", "values": [{"option_id": "2", "option_type_id": "3", "colour": "red"}]},
                    {"group": "stone", "values": []},
                    {"group": "other", "values": [{"x": 1}]}])

PAGES = {
    "valid": page(GOOD),
    "no_script": "<html>nothing here</html>",
    "cut": page('{"product_id": "1", "name": "x",}'),
    "brace_in_string": page('{"product_id": "7", "name": "a};b"}'),
    "zero": page(obj(product_id=0)), "empty": page(obj(product_id="")), "null": page(obj(product_id=None)),
    "false": page(obj(product_id=False)), "list": page(obj(product_id=[])), "missing": page(obj(name="x")),
    "numeric": page(obj(product_id=55, category=2.5, attribute_set_id="7")),
}


def log_df(spark, rows):
    apply_job_conf(spark)
    return spark.createDataFrame([(u, a, s, None, h) for u, a, s, h in rows], LOG_SCHEMA)


def test_extract_product_payloads(spark):
    log = log_df(spark, [(k, 1, 200, v) for k, v in PAGES.items()])
    got = {r.url: r for r in catalog.extract_product_payloads(log).collect()}
    assert set(got) == {"valid", "numeric"}
    v = got["valid"]
    assert (v.product_id, v.product_name, v.sku, v.attribute_set_id, v.min_price, v.max_price, v.category,
            v.fixed_silver_weight, v.gender) == ("100", "Ring", "R1", 12, "$1.00", "$2.00", 31, 1.5, "false")
    n = got["numeric"]
    assert (n.product_id, n.category, n.attribute_set_id, n.product_name) == ("55", None, 7, None)


def test_pivot_option_groups(spark):
    log = log_df(spark, [("valid", 1, 200, PAGES["valid"]), ("numeric", 1, 200, PAGES["numeric"])])
    got = {r.url: r for r in catalog.pivot_option_groups(log).collect()}
    assert got["valid"].stone == []  # the last stone group wins, and it is empty
    assert [tuple(x) for x in got["valid"].alloy] == [("2", "3", "red", None)]
    assert got["valid"].color is None
    assert got["numeric"].stone is None


def test_classify_fetches(spark):
    rows = [
        ("a", 1, 429, None), ("a", 2, 429, None), ("a", 3, 200, PAGES["valid"]),      # ok on attempt 3
        ("b", 1, 404, None),                                                          # 404 at once
        ("c", 1, 500, "<html/>"), ("c", 2, 200, PAGES["cut"]),                       # href on attempt 2
        ("d", 1, None, None), ("d", 2, None, None), ("d", 3, None, None),             # not load
        ("e", 1, 429, None), ("e", 2, 429, None), ("e", 3, 429, None),                # 429
        ("f", 1, 200, "<p/>"), ("f", 2, 200, "<p/>"), ("f", 3, 200, "<p/>"),          # fail many attempt
        ("g", 1, 200, "<p/>"), ("g", 2, 403, None),                                   # 403 on attempt 2
        ("h", 1, 200, "<p/>"),                                                        # undecided
        ("i", 2, 200, PAGES["brace_in_string"]),                                     # payload cut inside a string
    ]
    got = {r.url: (r.outcome, r.attempts) for r in catalog.classify_fetches(log_df(spark, rows)).collect()}
    assert got == {"a": ("ok", 3), "b": ("404", 1), "c": ("href", 2), "d": ("not load", 3), "e": ("429", 3),
                   "f": ("fail many attempt", 3), "g": ("403", 2), "h": (None, None), "i": ("href", 2)}


def entries_df(spark, rows):
    return spark.createDataFrame(rows, "product_id string, suffix string, position int, url string")


def test_first_success_and_error_routing(spark):
    log = log_df(spark, [("a", 1, 403, None), ("b", 1, 404, None), ("c", 1, 200, PAGES["valid"]),
                         ("x", 1, 500, PAGES["cut"]), ("y", 1, 200, PAGES["valid"]), ("z", 1, 404, None),
                         ("q", 1, 200, "<p/>"), ("q", 2, 200, "<p/>"), ("q", 3, 200, "<p/>")])
    entries = entries_df(spark, [("p1", "de", 1, "a"), ("p1", "de", 2, "b"), ("p1", "de", 3, "c"),
                                 ("p2", "com", 1, "x"), ("p2", "com", 2, "y"), ("p2", "com", 3, "z"),
                                 ("p3", "fr", 1, "q"), ("p3", "fr", 2, "unfetched")])
    out = catalog.worklist_outcomes(entries, catalog.deciding_attempts(log))
    chosen = {(r.product_id, r.suffix): (r.position, r.url) for r in catalog.first_successful_listing(out).collect()}
    assert chosen == {("p2", "com"): (2, "y")}
    keep_going = {(r.product_id, r.suffix) for r in catalog.first_successful_listing(out, stop_on_404=False).collect()}
    assert keep_going == {("p1", "de"), ("p2", "com")}
    errors = {(r.bucket, r.product_id, r.url) for r in catalog.route_fetch_errors(out).collect()}
    assert errors == {("403", "p1", "a"), ("404", "p1", "a"), ("404", "p1", "b"), ("404", "p1", "c"),
                      ("other", "p2", "x"), ("retries", "p3", "q")}
    listings = catalog.crawl_product_listings(out).collect()
    assert [(r.product_id, r.suffix, r.url, r.product_name) for r in listings] == [("p2", "com", "y", "Ring")]
    nested = catalog.nest_locales(catalog.crawl_product_listings(out)).first()
    assert nested.product_id == "p2" and nested.locales["com"].url == "y"


def test_nest_locales_round_trip(spark, sf001):
    from caratflow.plans.crawl import Crawl
    c = Crawl(spark, sf001)
    listings = c.listings.select("product_id", "suffix", "url", "product_name", "sku", "min_price", "max_price")
    back = catalog.nest_locales(c.listings).select("product_id", F.explode("locales").alias("suffix", "l")) \
        .select("product_id", "suffix", "l.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, listings.collect()), key=str)


def test_resume_and_coverage_laws(spark, sf001):
    from caratflow.plans.crawl import Crawl
    c = Crawl(spark, sf001)
    todo = catalog.resume_product_crawl(c.entries, c.stored_listings)
    done = c.stored_listings.select("product_id", "suffix").distinct()
    assert todo.join(done, ["product_id", "suffix"]).count() == 0
    again = catalog.resume_product_crawl(c.entries, done.unionByName(todo.select("product_id", "suffix")))
    assert again.count() == 0
    wanted = {r.product_id for r in c.worklist.select("product_id").collect()}
    obtained = {r.product_id for r in c.stored_listings.select("product_id").collect()}
    missing = {r.product_id for r in catalog.crawl_coverage(c.worklist, c.stored_listings).collect()}
    assert missing == wanted - obtained
