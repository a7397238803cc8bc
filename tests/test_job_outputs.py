"""Jobs write what they promise, and reruns only add new work."""
from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from caratflow.plans import jobs, queries
from caratflow.plans.crawl import run_product_crawl
from caratflow.sources import files


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_product_crawl_rerun_adds_nothing(spark, sf001):
    out = scratch()
    first = run_product_crawl(spark, sf001, out).count()
    assert first == queries.crawl_product_listings(spark, sf001).count()
    again = run_product_crawl(spark, sf001, out).count()
    assert again == first
    buckets = {r.bucket for r in spark.read.parquet(f"{out}/errors").select("bucket").distinct().collect()}
    assert buckets <= {"404", "403", "429", "other", "retries"} and buckets
    assert spark.read.parquet(f"{out}/documents").count() == queries.nest_locales(spark, sf001).count()


def test_ip_enrichment_rerun_adds_nothing(spark, sf001):
    out = scratch()
    first = jobs.enrich_ip_locations(spark, sf001, out).count()
    again = jobs.enrich_ip_locations(spark, sf001, out).count()
    assert first == again == queries.geolocate_ips(spark, sf001).count()
    errors = spark.read.parquet(f"{out}/errors")
    assert errors.columns == ["ip_address", "error_message"]
    assert errors.count() == queries.invalid_ip_addresses(spark, sf001).count()


def test_profile_reports(spark, sf001):
    out = scratch()
    jobs.profile_ip_locations(spark, sf001, out)
    for name in ("distinct_counts", "missing_counts", "frequencies"):
        assert os.listdir(f"{out}/{name}")
    freq = spark.read.option("header", True).csv(f"{out}/frequencies").collect()
    counts = [int(r.number_of_doc) for r in freq]
    assert counts == sorted(counts, reverse=True)
    jobs.profile_product_documents(spark, sf001, out + "/docs")
    assert spark.read.option("header", True).csv(f"{out}/docs/domain_name").columns == ["domain_name"]


def test_crawl_coverage_counts(spark, sf001):
    out = scratch()
    counts = jobs.crawl_coverage(spark, sf001, out)
    missing = spark.read.option("header", True).csv(f"{out}/missing").count()
    assert counts["missing"] == missing == queries.crawl_coverage(spark, sf001).count()
    assert counts["wanted"] >= counts["missing"]


def test_read_jsonl_fails_on_malformed_lines(spark):
    d = scratch()
    with open(f"{d}/good.jsonl", "w") as f:
        f.write(json.dumps({"a": 1, "b": "x"}) + "\n" + json.dumps({"a": 2, "b": None}) + "\n")
    assert sorted(r.a for r in files.read_jsonl(spark, d, "a bigint, b string").collect()) == [1, 2]
    with open(f"{d}/bad.jsonl", "w") as f:
        f.write('{"a": 3, "b": "y"\n')  # a cut-off line, made up for the test
    with pytest.raises(Exception):
        files.read_jsonl(spark, d, "a bigint, b string").collect()


def test_read_json_batches(spark):
    d = scratch()
    with open(f"{d}/one.json", "w") as f:
        json.dump([{"ip": "1.2.3.4", "country": "X"}, {"ip": "5.6.7.8", "country": "Y"}], f)
    with open(f"{d}/two.json", "w") as f:
        json.dump({"ip": "9.9.9.9", "country": "Z"}, f)
    with open(f"{d}/cut.json", "w") as f:
        f.write('[{"ip": "1.1.1.1", "coun')  # a cut-off file, made up for the test
    with open(f"{d}/skip.txt", "w") as f:
        f.write("not json")
    rows = files.read_json_batches(spark, d, "ip string, country string").collect()
    good = sorted(r.ip for r in rows if r._corrupt_record is None)
    assert good == ["1.2.3.4", "5.6.7.8", "9.9.9.9"]
    assert sum(1 for r in rows if r._corrupt_record is not None) == 1


def test_append_table(spark):
    d = scratch()
    df = spark.createDataFrame([(1,)], "k int")
    files.append_table(df, "tests_append.t", f"{d}/t")
    files.append_table(df, "tests_append.t", f"{d}/t")
    assert spark.table("tests_append.t").count() == 2
    with pytest.raises(AnalysisException):
        spark.table("tests_append.absent").count()
