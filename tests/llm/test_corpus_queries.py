"""The queries over whole tables against plain Python versions; all rows are made up for the tests."""
from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from caratflow.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture
def table(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_archived_pages(spark, table):
    long, wide = "<p>" + "x" * 100, "é" * 50 + "WARC/1.1\r\n\r\n"
    pages = dict(enumerate([long, "short", None, "", wide, long, "short", wide, "y" * 99, "y" * 99, "z" * 40_000, "z" * 40_000, long], 3))
    folder = table("pages", [(i, f"http://shop.example/{i}", html) for i, html in pages.items()], "page_id long, url string, html string")
    want, first = set(), {}
    for i, html in sorted(pages.items()):
        data = (html or "").encode()
        origin = first.setdefault(data, i) if len(data) >= 100 else i
        want.add((i, len(data), sha(data), "response" if origin == i else "revisit", None if origin == i else origin))
    got = queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def leaks(text, items):
    words = WORD.findall((text or "").translate(UPPER))
    hit, found = set(), set()
    for item, item_text in items:
        parts = WORD.findall((item_text or "").translate(UPPER))
        size = min(10, len(parts))
        windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), len(found), sha(",".join(sorted(found)).encode()), bool(hit)


def test_benchmark_leaks(spark, table):
    rng = random.Random(5)
    letters = ["a", "B", "b7", "É", "é", "İ", "中文"]  # few words, so that passages meet by chance too
    items = [(i, rng.choice([" ", ", "]).join(rng.choices(letters, k=rng.choice([3, 9, 10, 11, 25])))) for i in range(12)]
    items += [(100, None), (101, "?!"), (102, items[0][1])]
    docs = [(i, "-".join(rng.choices(letters, k=60)) + rng.choice(["", ". " + items[i % 12][1].upper()])) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "..."), (103, items[4][1]), (104, items[4][1][:-1])]
    table("benchmark", items, "item_id long, text string")
    folder = table("documents", docs, "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in queries.benchmark_leaks(spark, folder).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()}
    assert got == {i: leaks(text, items) for i, text in docs}


def test_languages_are_learned_without_the_held_out_documents(spark, table):
    rng = random.Random(6)
    words = {"en": "the of and that with was are this from hand".split(), "de": "der die und nicht ist eine mit sich auch werden".split()}
    held = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(202)}
    true = {i: rng.choice(["en", "de"]) for i in range(200)}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), "held" if held[i] else lang) for i, lang in true.items()]
    folder = table("documents", [*rows, (200, None, "en"), (201, "12 + 7", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in got.items()} == held
    assert {i: r.lang_pred for i, r in got.items()} == {**true, 200: "und", 201: "und"}
    assert all(0 <= r.score <= 1 for r in got.values())
