"""Results kept over several runs, and reports that account for every row; all rows are made up for the tests."""
from __future__ import annotations

import datetime as dt
import json

from caratflow.operators import sales
from caratflow.plans import jobs, queries
from caratflow.session import apply_job_conf
from caratflow.sources import crawl_files
from caratflow.sources.tables import read_table

HOUR = dt.datetime(2020, 6, 1)
LINE_TYPE = "file_name string, line_no long, line string, landed_at timestamp"


def landed(hour, name, *docs):
    texts = [d if isinstance(d, str) else json.dumps(d) for d in docs]
    return [(name, i, text, HOUR + dt.timedelta(hours=hour, minutes=i)) for i, text in enumerate(texts)]


def history(spark, rows, out):
    found = jobs.event_schema_history(spark.createDataFrame(rows, LINE_TYPE), str(out)).collect()
    assert len(found) == len({(r.path, r.file_name) for r in found})
    return {(r.path, r.file_name): (r.type, r.mode, r.landed_at.hour) for r in found}


def test_schema_history_tells_each_change(spark, tmp_path):
    first = landed(2, "b", {"a": 1, "n": None, "o": {"x": 1.5}}, "cut {") + landed(1, "c", "cut {")
    want = {("a", "b"): ("INTEGER", "NULLABLE", 2), ("n", "b"): ("STRING", "NULLABLE", 2),
            ("o", "b"): ("RECORD", "NULLABLE", 2), ("o.x", "b"): ("FLOAT", "NULLABLE", 2)}
    assert history(spark, first, tmp_path / "h") == want
    later = first + landed(3, "d", {"a": 2.5, "n": None}, {"a": 7}) + landed(4, "a", {"a": [True], "o": {"x": 3}, "n": "t"})
    want |= {("a", "d"): ("FLOAT", "NULLABLE", 3), ("a", "a"): ("STRING", "REPEATED", 4)}
    assert history(spark, later, tmp_path / "h") == want  # continues from the stored files
    assert history(spark, later, tmp_path / "h") == want  # nothing new landed
    assert history(spark, later, tmp_path / "once") == want
    early = later + landed(0, "z", {"a": 2.5})
    want = {k: v for k, v in want.items() if k not in {("a", "b"), ("a", "d")}} | {("a", "z"): ("FLOAT", "NULLABLE", 0)}
    assert history(spark, early, tmp_path / "h") == want == history(spark, early, tmp_path / "all")
    assert history(spark, [], tmp_path / "none") == {}


def test_skipped_files_have_a_reason(spark):
    apply_job_conf(spark)
    want = {"": "empty", " \t\r\n": "empty", "null": "not_documents", " true ": "not_documents", "-1.5e3": "not_documents",
            '"[]"': "not_documents", "[1] 2": "invalid_json", "{": "invalid_json", "﻿{}": "invalid_json", "\f": "invalid_json",
            "[]": None, "{}": None, '{"a": 1, "a": 2}': None, "[null]": None}
    rows = spark.createDataFrame([(text, text, HOUR) for text in want], "file_name string, content string, written_at timestamp")
    assert {r.file_name: r.reason for r in crawl_files.skipped_files(rows).collect()} == {k: v for k, v in want.items() if v}


def test_every_checkout_line_has_an_outcome(spark):
    rows = [("e1", 1, 5, "7.0", 1, "ip"), ("e1", 2, 5, "7", 2, "ip"), ("e2", 1, 6, "7", 1, "ip"), ("e3", 1, 5, "x", 1, "ip"),
            ("e3", 2, 5, None, None, "ip"), ("e4", 1, 5, "7", None, "ip"), ("e5", 1, 5, "7", 1, None), ("e6", 1, 5, "7", 1, "ip")]
    lines = spark.createDataFrame(rows, "event_id string, position int, time_stamp long, order_id string, product_id long, ip_address string")
    fact = spark.createDataFrame([(9, "7", 1, "ip")], "sale_id long, order_id string, product_id long, ip_address string")
    got = {(r.event_id, r.position): (r.outcome, r.sale_id) for r in sales.reconcile_sales_load(lines, fact).collect()}
    assert got == {("e1", 1): ("sold", 9), ("e1", 2): ("unpriced", None), ("e2", 1): ("replay", None), ("e3", 1): ("no_order", None),
                   ("e3", 2): ("no_order", None), ("e4", 1): ("no_product", None), ("e5", 1): ("no_address", None), ("e6", 1): ("sold", 9)}


def test_crawl_summaries_of_all_runs_are_kept(spark, sf0001, tmp_path):
    for table in ("shop_events", "public_suffixes", "fetch_log"):
        rows = read_table(spark, sf0001, table)
        rows.limit(0 if table == "fetch_log" else 1 << 30).write.parquet(f"{tmp_path}/early/{table}.parquet")
    runs = [jobs.crawl_fetch_summary(spark, folder, f"{tmp_path}/out", HOUR + dt.timedelta(days=day))
            for day, folder in enumerate([f"{tmp_path}/early", sf0001])]
    early, late = ({r.suffix: r for r in run.collect()} for run in runs)
    assert early.keys() == late.keys() and not any(sum(r[1:]) for r in early.values())
    assert any(r.listings for r in late.values()) and all(r.listings <= r.products for r in late.values())
    assert spark.read.parquet(f"{tmp_path}/out/summaries").select("run").distinct().count() == 2
