"""Exact copies, near copies and repeated passages against brute force, on texts made up for the tests."""
from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from caratflow.llm.exact_dedup import drop_copies, grow_directory, mark_copies
from caratflow.llm.near_dedup import REGISTERS, band_width, drop_near_copies, mark_near_copies
from caratflow.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, row string, hash string"  # two columns whose names the operators use too


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)


def made_up_texts(seed: int = 1) -> list[tuple[int, str]]:
    """Random texts with copies, small edits, shared passages, blank and repeated parts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.choice([3, 30, 90, 200]))) for _ in range(25)]
    for base in list(texts[:12]):
        words = base.split()
        words[rng.randrange(len(words))] = word()
        texts += [base, " ".join(words).upper(), base[:len(base) // 2] + rng.choice(texts)]
    passage = " ".join(word() for _ in range(40))
    texts += [f"{word()} {passage} {word()}" for _ in range(12)]
    texts += ["", " \n", "ab " * 120, "x" * 500, "x" * 400, "one two three", "One two\tthree"]
    return list(enumerate(texts))


ROWS = made_up_texts()


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_exact_copies(spark, hash_bits):
    rows = [*ROWS, (900, None), (901, ""), (None, "no id"), (None, "no id"), (7, "repeated"), (7, "repeated")]
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    want = []
    for i, text in rows:
        ids = groups[text or ""]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    got = [tuple(r) for r in mark_copies(frame(spark, rows), bucket_entries=10, hash_bits=hash_bits).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_directory_splits_only_overfull_buckets():
    assert grow_directory([1, 1, 1, 1], 10) == [0]
    assert grow_directory([9, 9, 1, 1], 10) == [0, 2, 1, 1]
    assert grow_directory([99, 0], 10) == [0, 1]


def test_copies_that_stay_keep_their_columns(spark):
    kept = drop_copies(frame(spark, ROWS))
    assert kept.columns == ["doc_id", "text", "row", "hash"]
    assert sorted(r.text for r in kept.collect()) == sorted({t for _, t in ROWS})


def test_one_row_stays_of_rows_that_repeat_id_and_text(spark):
    rows = [(7, "repeated"), (7, "repeated"), (3, "repeated"), (None, "no id"), (None, "no id"), (8, None), (8, ""), (7, "other")]
    kept = [(r.doc_id, r.text or "") for r in drop_copies(frame(spark, rows)).collect()]
    assert sorted(kept, key=str) == [(7, "other"), (7, "repeated"), (8, ""), (None, "no id")]


def linked(rows, percent=85, length=5):
    """Shingle set sizes and components by comparing all pairs."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize("block", [1000, 2])
def test_near_copies(spark, block):
    rows = [*ROWS, (900, None)]
    got = {r[0]: tuple(r)[1:] for r in mark_near_copies(frame(spark, rows), block=block).collect()}
    assert got == linked(rows)


def test_near_copies_without_id_or_rows(spark):
    words = " ".join(map(str, range(20)))
    got = mark_near_copies(frame(spark, [(None, words), (None, words), (3, words), (3, words)])).collect()
    assert sorted(map(tuple, got), key=str) == [(3, 16, 3, True)] * 2 + [(None, 16, None, True)] * 2
    assert mark_near_copies(frame(spark, [])).count() == 0
    assert drop_near_copies(frame(spark, ROWS)).columns == ["doc_id", "text", "row", "hash"]


def test_another_text_under_the_id_of_a_copy_stays(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(20)) for c in "ab")
    kept = drop_near_copies(frame(spark, [(1, a), (5, a), (5, b)])).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, a), (5, b)]


def test_no_rows_have_no_copies(spark):
    assert mark_copies(frame(spark, [])).count() == drop_copies(frame(spark, [])).count() == 0


def test_corpus_drops_near_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles, of which each changed word at an end takes one
    rows = [(1, " ".join(words)), (2, " ".join(words[:-10] + [f"x{i}" for i in range(10)])),
            (3, " ".join(f"v{i}" for i in range(104))), (4, " ".join([f"v{i}" for i in range(92)] + [f"y{i}" for i in range(12)]))]
    assert {i for i, (_, label, _) in linked(rows, 80).items() if label != i} == {2}
    assert {i for i, (_, label, _) in linked(rows, 85).items() if label != i} == set()
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, frame(spark, rows), "").collect()) == [1, 3, 4]


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_rarely_miss_a_pair_at_the_limit(percent):
    width = band_width(percent)
    assert (1 - (percent / 100) ** width) ** (REGISTERS // width) < 1e-6


def repeats(rows, length=100):
    seen, want = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = [True] * length
            seen.add(data[p:p + length])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return want


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_repeated_passages(spark, batch):
    rows = [*ROWS, (900, None)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r.doc_id: tuple(r)[1:5] for r in remove_repeats(frame(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == repeats(rows)


def test_repeated_rows_are_one_document(spark):
    text = "".join(random.Random(3).choices("abcdefgh ", k=300))
    got = remove_repeats(frame(spark, [(1, text), (1, text), (None, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 300), (1, 0), (1, 0)]
    assert remove_repeats(frame(spark, [])).count() == 0
