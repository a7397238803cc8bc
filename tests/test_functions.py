"""Column functions on small hand-built rows, odd values included."""
from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caratflow.functions.addresses import address_error, address_family, address_hex
from caratflow.functions.calendar import sunday_week, utc_date
from caratflow.functions.keys import md5_key
from caratflow.functions.numbers import normalize_order_id, parse_price, price_format
from caratflow.functions.urls import url_host
from caratflow.operators.dimensions import color_code, metal_code

PRICES = [
    ("1.234,56", 1, Decimal("1234.56")), ("1,234.56", 2, Decimal("1234.56")),
    ("12٫50", 3, Decimal("12.5")), ("1'234.50", 4, Decimal("1234.5")), ("99,5", 4, Decimal("99.5")),
    ("1.234", 4, Decimal("1234")), ("1,234", 4, Decimal("1234")), ("1,234,567", 4, Decimal("1234567")),
    ("1,234,567,890", 4, Decimal("1234567890")), ("1 234,56", 4, None), ("450", 5, Decimal("450")),
    ("", 5, None), ("12d", 5, None), ("NaN", 5, None), ('\\"1.299,00\\"', 1, Decimal("1299")),
    ("-5,5", 4, Decimal("-5.5")), (",50", 4, None), ("1,,234", 4, None), ("1.2345", 4, Decimal("1.2345")),
    ("9218", 5, Decimal("9218")),
]


def test_price_rules(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PRICES], "p string")
    got = {r.p: (r.f, r.v) for r in df.select("p", price_format("p").alias("f"), parse_price("p").alias("v")).collect()}
    for text, rule, value in PRICES:
        assert got[text] == (rule, value), text


def test_null_price_has_no_rule(spark):
    r = spark.createDataFrame([(None,)], "p string").select(price_format("p").alias("f"), parse_price("p").alias("v")).first()
    assert r.f is None and r.v is None


@pytest.mark.parametrize("text,want", [
    ("910", "910"), ("910.0", "910"), ("910.5", "911"), ("-910.5", "-911"), ("1e3", "1000"), ("007", "7"),
    (".5", "1"), ("+12", "12"), ("12 ", None), (" 12", None), ("12a", None), ("", None), (None, None), ("1.2.3", None),
])
def test_order_ids(spark, text, want):
    r = spark.createDataFrame([(text,)], "o string").select(normalize_order_id("o").alias("n")).first()
    assert r.n == want


ADDRESSES = [
    ("1.2.3.4", 4, "01020304", None), ("255.255.255.255", 4, "ffffffff", None), ("0.0.0.0", 4, "00000000", None),
    ("256.1.2.3", None, None, "not a valid IPv4 address"), ("10.0.0", None, None, "not a valid IPv4 address"),
    (" 85.12.4.9", None, None, "surrounding white space"), ("unknown", None, None, "not an IP address"),
    ("", None, None, "empty address"),
    ("2001:0db8:0007:0000:0000:0000:0000:0001", 6, "20010db8000700000000000000000001", None),
    ("2001:db8:7::1", 6, "20010db8000700000000000000000001", None),
    ("2001:DB8:7::1", 6, "20010db8000700000000000000000001", None),
    ("::1", 6, "00000000000000000000000000000001", None), ("::", 6, "0" * 32, None),
    ("1::2::3", None, None, "not a valid IPv6 address"), ("1:2:3:4:5:6:7:8:9", None, None, "not a valid IPv6 address"),
    ("1:2:3:4:5:6:7::8", None, None, "not a valid IPv6 address"), ("12345::", None, None, "not a valid IPv6 address"),
]


def test_addresses(spark):
    df = spark.createDataFrame([(a,) for a, _, _, _ in ADDRESSES], "ip string")
    got = {r.ip: (r.f, r.h, r.e) for r in df.select(
        "ip", address_family("ip").alias("f"), address_hex("ip").alias("h"), address_error("ip").alias("e")).collect()}
    for ip, fam, hexed, err in ADDRESSES:
        assert got[ip] == (fam, hexed, err), ip


@pytest.mark.parametrize("url,host", [
    ("https://www.shop.co.uk/a?b=c", "www.shop.co.uk"), ("HTTP://Shop.DE:8080/x", "shop.de"),
    ("shop.de/a", "shop.de"), ("https://m.shop.de#frag", "m.shop.de"), ("", ""),
])
def test_url_host(spark, url, host):
    assert spark.createDataFrame([(url,)], "u string").select(url_host("u").alias("h")).first().h == host


@pytest.mark.parametrize("label,color,metal", [
    ("red-585&x=1", "red", "585"), ("platin", "platin", "platin"), ("steel&black_white-x", "steel&black_white", ""),
    ("white-ceramic585", "white", "ceramic585"), ("-585", "", "585"), ("a&b", "a&b", "a"),
])
def test_alloy_codes(spark, label, color, metal):
    r = spark.createDataFrame([(label,)], "label string").select(
        color_code(F.col("label")).alias("c"), metal_code(F.col("label")).alias("m")).first()
    assert (r.c, r.m) == (color, metal)


def test_sunday_weeks_and_utc_dates(spark):
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 4), dt.date(2020, 1, 5), dt.date(2020, 12, 31),
            dt.date(2023, 1, 1), dt.date(2021, 1, 2)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.w for r in df.select("d", sunday_week(F.col("d")).alias("w")).collect()}
    for d in days:
        assert got[d] == int(d.strftime("%U")), d
    ts = spark.createDataFrame([(1590969599,), (1590969600,), (-1,)], "t bigint")
    assert [r.d for r in ts.select(utc_date("t").alias("d")).collect()] == [
        dt.date(2020, 5, 31), dt.date(2020, 6, 1), dt.date(1969, 12, 31)]


def test_md5_key(spark):
    r = spark.createDataFrame([("abc",), (None,)], "x string").select(md5_key("x").alias("k")).collect()
    import hashlib
    assert r[0].k == int(hashlib.md5(b"abc").hexdigest()[:15], 16)
    assert r[1].k is None
