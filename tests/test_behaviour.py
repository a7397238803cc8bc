"""Behaviour reports: search terms, approximate reports within their
bounds, and sessions across hour boundaries."""
from __future__ import annotations

import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from caratflow.operators import behaviour
from caratflow.plans import queries

EVENT_COLS = "event_id string, collection string, key_search string, device_id string, time_stamp bigint"


def test_search_term_counts(spark):
    # made-up searches: case, widths, spaces and a no-break space
    rows = [("e1", "search_box_action", "Ring  Gold", "d1", 1), ("e1", "search_box_action", "Ring  Gold", "d1", 1),
            ("e2", "search_box_action", " ring gold ", "d2", 2), ("e3", "search_box_action", "ＲＩＮＧ gold", "d2", 3),
            ("e4", "search_box_action", "   ", "d3", 4), ("e5", "search_box_action", None, "d3", 5),
            ("e6", "view_home_page", "ring gold", "d4", 6), ("e7", "search_box_action", "Bague Cœur", None, 7),
            ("e8", "search_box_action", "İstanbul", "d5", 8)]
    df = spark.createDataFrame(rows, EVENT_COLS)
    got = {r.term: (r.n_searches, r.n_devices) for r in behaviour.search_term_counts(df).collect()}
    want = defaultdict(lambda: [set(), set()])
    for eid, coll, key, dev, _ in set(rows):
        if coll == "search_box_action" and key is not None:
            t = " ".join(unicodedata.normalize("NFKC", key).lower().split())
            if t:
                want[t][0].add(eid)
                if dev:
                    want[t][1].add(dev)
    assert got == {t: (len(e), len(d)) for t, (e, d) in want.items()}
    assert got["ring gold"] == (3, 2)


def test_sessions_cross_hours(spark):
    # a device whose events straddle hour edges and a 30-minute gap
    times = [3590, 3600, 3610, 5410, 5411, 7300, 7300, 9101, 20000]
    rows = [(f"e{i}", "view_product_detail", None, "d", t) for i, t in enumerate(times)]
    got = sorted((r.session_no, r.session_start, r.session_end, r.n_events)
                 for r in behaviour.device_sessions(spark.createDataFrame(rows, EVENT_COLS)).collect())
    assert got == [(1, 3590, 5411, 5), (2, 7300, 7300, 2), (3, 9101, 9101, 1), (4, 20000, 20000, 1)]


def test_approx_price_quantiles_within_rank_bounds(spark, sf001):
    got = {r.store_id: r for r in queries.approx_price_quantiles_by_store(spark, sf001).collect()}
    s = queries.Star(spark, sf001)
    from caratflow.functions.numbers import parse_price
    from caratflow.operators import sales
    lines = sales.with_exchange_rates(s.earliest, s.rates).withColumn("_p", parse_price("price"))
    usd = lines.filter(F.col("_p").isNotNull()).select(
        "store_id", (F.col("_p") * F.col("exchange_rate")).cast("double").alias("usd")).collect()
    by_store = defaultdict(list)
    for r in usd:
        by_store[r.store_id].append(r.usd)
    assert set(got) == set(by_store)
    for store, values in by_store.items():
        values.sort()
        n = len(values)
        assert got[store].n_lines == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[store], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (store, col)
