"""Aligned tokens against the tokenizers' own libraries and a comparison of all token pairs."""
from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caratflow.llm import token_alignment
from caratflow.llm.token_alignment import TokenizerPair, _Aligner, align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PAIR = TokenizerPair(f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
TEXTS = ["The quick brown fox's den, 123 metres away.", "  two  blanks\n and\t\ttabs \n\n", "x", " ", "", None,
         "naïve café – 東京 is 🗼", "<|endoftext|> is text, <s> too", "a ▁ mark", "the the the theorem", "word" * 300,
         "cut  here   and \x1c there", "The quick brown fox's den"]


def library_tokens(text):
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(PAIR.byte_level)
    first.encode_special_tokens = True
    return first.encode(" " + text, add_special_tokens=False).ids, PAIR.second.encode(text)


def spans(ids, tokens):
    at, found = 0, []
    for i in ids:
        found.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return found


def aligned(texts):
    """Groups and links of each text by comparing every token with every other."""
    parts = []
    for text in texts:
        a, b = library_tokens(text) if text else ([], [])
        if [b"".join(table[i] for i in ids) for table, ids in zip(PAIR.bytes_of, (a, b), strict=True)] != [f" {text}".encode()] * 2:
            a = b = []
        a, b = spans(a, PAIR.bytes_of[0]), spans(b, PAIR.bytes_of[1])
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [[[i for _, end, i in side if low < end <= high] for side in (a, b)]
                  for low, high in zip([0, *cuts], cuts, strict=False)]
        parts.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in parts for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(a, b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups))
            for a, b, groups, links in parts]


@pytest.mark.parametrize(("spread", "cached"), [(1 << 20, 300_000), (10, 5), (0, 300_000)])
def test_alignment_equals_a_comparison_of_all_tokens(spark, monkeypatch, spread, cached):
    monkeypatch.setattr(token_alignment, "SPREAD_PAIRS", spread)
    monkeypatch.setattr(token_alignment, "MOST_CACHED", cached)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, number string")
    got = align_tokens(docs.repartition(3), PAIR).orderBy("row.doc_id").collect()
    assert [tuple(r)[1:] for r in got] == aligned(TEXTS)
    assert [r.row.number for r in got] == ["x"] * len(TEXTS)


def test_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "text string"), PAIR).count() == 0


def test_known_words_are_not_encoded_again(monkeypatch):
    encoded = []
    encode = token_alignment.encode_words
    monkeypatch.setattr(token_alignment, "encode_words", lambda words, pair: encoded.extend(words) or encode(words, pair))
    none = np.zeros(0, np.int64)
    rater = token_alignment._Rater(PAIR, none, none, none, False)
    first, again = (rater.rate(pa.array(["one, two\n three one,", None, "two\n"])) for _ in range(2))
    assert sorted(encoded) == [" one,", " three", " two\n"]
    assert [list(map(str, column)) for column in first] == [list(map(str, column)) for column in again]


ALIGNER = _Aligner(PAIR)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab' \n\té1. 　\x1c東s"), min_size=1, max_size=30))
def test_words_encode_as_in_their_text(text):
    [(a, b)] = ALIGNER.tokens([text])
    assert (a.tolist(), b.tolist()) == library_tokens(text)
