"""Finding benchmark questions and answers inside documents.

All windows of the benchmark's words go into one Aho-Corasick automaton, which
reads every document once.  Words are runs of digits, letters a to z and
characters beyond ASCII, after A-Z became lower case; both sides are compared
as words joined by single blanks, and hits are mapped back to the original.
"""
from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.llm.text_maps import map_texts
from caratflow.session import shared_dir

# Byte by byte: A-Z to a-z, other ASCII that is neither digit nor letter to a blank.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


_FOUND = "n_words long, hit_words array<int>, items array<string>, spans array<struct<start:int,end:int>>"


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 500_000,
                   keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Find every window of ``window`` consecutive benchmark words in the documents.

    An item with fewer words is one window; an item without words has none.
    Returns one row per document: a struct ``row`` with its columns ``keep``,
    ``n_words``, ``hit_words`` (numbers of the words inside any window),
    ``items`` (ids of the items found, as text; an item with a null id marks
    words but is not named) and ``spans`` (the hit passages as character
    positions in the original text).  A null text has no words.

    An automaton covers at most ``block_bytes`` of benchmark text, or one longer
    item, which bounds what is sent to the workers; a larger benchmark is
    searched block by block over the same documents.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    none = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in
            (("hit_words", "int"), ("items", "string"), ("spans", "struct<start:int,end:int>"))]
    found = docs.select(F.struct(*keep).alias("row"), "text", *none)
    for number, windows in enumerate(_blocks(benchmark, window, block_bytes)):
        if number:
            found = found.checkpoint()
        hits = map_texts(found, _finder(spark.sparkContext.broadcast(windows)), _FOUND)
        found = hits.select("row.row", "row.text", "n_words", *(
            F.array_union(f"row.{name}", name).alias(name) for name in ("hit_words", "items", "spans")))
    return found.drop("text")


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[dict[str, tuple[int, list[str]]]]:
    """Windows of the items, block by block: text -> (number of words, item ids)."""
    windows: dict[str, tuple[int, list[str]]] = {}
    size = 0
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text")).filter("text is not null")
    for item_id, text in items.toLocalIterator():
        words = _words(text)
        if size and size + len(text) > block_bytes:
            yield windows
            windows, size = {}, 0
        size += len(text)
        for first in range(max(1, len(words) - window + 1) if words else 0):
            part = words[first:first + window]
            _, ids = windows.setdefault(_joined(part), (len(part), []))
            if item_id is not None and item_id not in ids[-1:]:
                ids.append(item_id)
    yield windows


def _joined(words: list[bytes]) -> str:
    """Words with a blank before and after each; one character stands for one byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _finder(windows: Broadcast) -> Callable[[], Callable[[pa.Array], list]]:
    def start():
        automaton = ahocorasick.Automaton()
        for text, value in windows.value.items():
            automaton.add_word(text, value)
        automaton.make_automaton()

        def look(texts: pa.Array) -> list:
            rows = [_search(automaton, text) for text in texts.to_pylist()]
            return [list(column) for column in zip(*rows, strict=True)]

        return look

    return start


def _search(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list, list, list]:
    words = _words(text or "")
    joined = _joined(words)
    hits = list(automaton.iter(joined)) if words and len(automaton) else []
    if not hits:
        return len(words), [], [], []
    blanks = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in hits])  # as many words end before that blank
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, last, -1)
    np.add.at(edges, last - [n for _, (n, _) in hits], 1)
    inside = np.cumsum(edges) > 0
    items = sorted({item for _, (_, ids) in hits for item in ids})
    return len(words), np.flatnonzero(inside).tolist(), items, _original_spans(text, inside)


def _original_spans(text: str, inside: np.ndarray) -> list[dict[str, int]]:
    """The runs of hit words as character positions in the original text."""
    spans: list[dict[str, int]] = []
    before = False
    for word, hit in zip(_WORD.finditer(text), inside[:-1], strict=True):
        if hit and before:
            spans[-1]["end"] = word.end()
        elif hit:
            spans.append({"start": word.start(), "end": word.end()})
        before = hit
    return spans
