"""Spelling variants against a comparison of all pairs of words."""
from __future__ import annotations

import random
import tempfile
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caratflow.llm.spelling import FIRST, LAST, LONGEST, SHORTEST, GramDictionary, group_spellings, near_words, word_runs


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def grouped(counts: dict[str, int]) -> set[tuple]:
    rows = {}
    for word, n in counts.items():
        others = sorted((other for other in counts if near(word, other)), key=lambda o: (-counts[o], o))
        form = others[0] if others and counts[others[0]] >= 2 * n else None
        rows[word] = (form, n, len(others), form and counts[form])
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return {(word, form, root(word), n, n_near, form_n) for word, (form, n, n_near, form_n) in rows.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé", k=rng.randint(4, 8))) for _ in range(600)]
    words += ["aaaaa", "aaaaaa", "ababab", "babab"] * 3
    runs = [w for w in words for _ in range(rng.choice([1, 3, 4, 9, 30]))]
    counts = {w: n for w, n in Counter(runs).items() if n >= 3 and len(w) >= 5}
    frame = spark.createDataFrame([(w, "x") for w in [*runs, None]], "word string, n string").repartition(3)
    got = group_spellings(frame)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == grouped(counts)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_never_sent_whole_to_every_executor(spark, capsys):
    """Small files may hold more words than the driver has memory for."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("abcde", 9), ("abcdf", 3)], "word string, n long").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    for rows in (near_words(words), group_spellings(words.withColumn("word", F.explode(F.array_repeat("word", 3))))):
        rows.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ, don'tΔx_Ab9"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in word_runs(docs).collect()] == ["Été", "ÉtÉ", "don", "t", "x", "ab"]


letters = st.text("ab", min_size=5, max_size=9)


@settings(max_examples=300, deadline=None)
@given(letters, st.integers(0, 8), st.sampled_from(["insert", "delete", "replace"]), st.sampled_from("abc"),
       st.sets(st.text("abc" + FIRST + LAST, min_size=SHORTEST + 1, max_size=LONGEST), max_size=12))
def test_an_edit_changes_no_more_grams_than_counted(word, at, kind, char, longer):
    """Whatever the dictionary, enough grams of a word are left after an edit."""
    known = GramDictionary({g[:k]: 1 for g in longer for k in range(SHORTEST, len(g) + 1)})
    at = min(at, len(word) - 1)
    other = word[:at] + (char if kind != "delete" else "") + word[at + (kind != "insert"):]
    a, b = FIRST + word + LAST, FIRST + other + LAST
    cut = known.cut(a)
    left = {a[i:k] for i, k in cut} & {b[i:k] for i, k in known.cut(b)}
    assert len({a[i:k] for i, k in cut}) - len(left) <= known.most_changed(a, cut)
