"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter triple is bound into
one vector by rotating its letters' vectors by their place and multiplying
them; a text is the sum of its triples' vectors, a language the sum of its
texts'.  A text gets the language whose vector has the highest cosine to it.
"""
from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.llm.text_maps import map_texts

DIMENSIONS = 1024
UNKNOWN = "und"
_BITS = 21  # of a code point
_BLOCK = 4096  # triples bound at once


@lru_cache(maxsize=4096)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Lower-case code point of each letter; a blank for every other character."""
    table = np.full(1 << _BITS, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _triples(text: str | None) -> np.ndarray:
    """Letter triples of a text as numbers; runs of other characters are one blank.
    Empty for a text without letters."""
    letters = _folding()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    letters = np.concatenate(([32], letters, [32])).astype(np.int64)
    letters = letters[np.concatenate(([True], (letters[1:] != 32) | (letters[:-1] != 32)))]
    if len(letters) < 3:
        return letters[:0]
    return letters[:-2] << 2 * _BITS | letters[1:-1] << _BITS | letters[2:]


def _bind(triples: np.ndarray) -> np.ndarray:
    """The vectors of distinct triples, one row each."""
    mask = (1 << _BITS) - 1
    bound = None
    for place in range(3):
        codes, which = np.unique(triples >> (2 - place) * _BITS & mask, return_inverse=True)
        turned = np.roll(np.stack([_letter(int(c)) for c in codes]), 2 - place, axis=1)[which]
        bound = turned if bound is None else bound * turned
    return bound.astype(np.float32)


def _bundle(groups: np.ndarray, triples: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the triples' vectors within each group.

    Distinct triples are numbered by hashing; only their blocks, which are few, are sorted.
    """
    coded = pa.array(triples).dictionary_encode()
    distinct, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    total = np.zeros((n_groups, DIMENSIONS), np.float32)
    n_blocks = -(-len(distinct) // _BLOCK)
    blocks = (which // _BLOCK).astype(np.min_scalar_type(n_blocks))
    order = np.argsort(blocks, kind="stable")
    groups, which = groups[order], which[order]
    ends = np.cumsum(np.bincount(blocks, minlength=n_blocks))
    for first, a, b in zip(range(0, len(distinct), _BLOCK), [0, *ends], ends):
        width = min(_BLOCK, len(distinct) - first)
        counts = np.bincount(groups[a:b] * width + which[a:b] - first, minlength=n_groups * width)
        total += counts.reshape(n_groups, width).astype(np.float32) @ _bind(distinct[first:first + width])
    return total


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The unit vector of each language in (text, lang); rows with a null lang or text are left out.

    Tasks sum vectors for each language they meet, and Spark adds those up by
    language and dimension, so the driver receives one vector per language.
    """
    def sums(batches):
        for batch in batches:
            langs, which = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            for start in range(0, len(which), 256):
                texts = [_triples(t) for t in batch.column("text").slice(start, 256).to_pylist()]
                vectors = _bundle(np.repeat(which[start:start + 256], [len(t) for t in texts]),
                                  np.concatenate(texts), len(langs))
                yield pa.RecordBatch.from_pydict({
                    "lang": np.repeat(langs, DIMENSIONS), "dimension": np.tile(np.arange(DIMENSIONS), len(langs)),
                    "value": vectors.ravel().astype(np.float64)})

    rows = (labelled.select("lang", "text").filter("lang is not null and text is not null")
            .mapInArrow(sums, "lang string, dimension long, value double")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dimension", "value"))).alias("v")).collect())
    vectors = {row.lang: np.array([x.value for x in row.v]) for row in rows}
    return {lang: (v / np.linalg.norm(v)).astype(np.float32) for lang, v in sorted(vectors.items()) if v.any()}


def identify_languages(docs: DataFrame, languages: dict[str, np.ndarray], keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its cosine, at least 0) beside the struct ``row`` of kept columns.

    Whole texts are read.  A text that is null or has no letters is ``und`` with
    score 0, as is every text when no language was learned.  Of equal cosines
    the language first in the alphabet wins.
    """
    names = [*languages]
    profiles = np.stack([*languages.values()]) if names else np.zeros((1, DIMENSIONS), np.float32)

    def start() -> Callable[[pa.Array], list]:
        def look(texts: pa.Array) -> list:
            best, scores = [], []
            for first in range(0, len(texts), 256):
                triples = [_triples(t) for t in texts.slice(first, 256).to_pylist()]
                sizes = [len(t) for t in triples]
                vectors = _bundle(np.repeat(np.arange(len(sizes)), sizes), np.concatenate(triples), len(sizes))
                cosines = vectors @ profiles.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                winners = cosines.argmax(axis=1)
                known = [bool(n and names) for n in sizes]
                best += [names[w] if k else UNKNOWN for w, k in zip(winners, known, strict=True)]
                scores += [min(1.0, max(0.0, float(c[w]))) if k else 0.0
                           for c, w, k in zip(cosines, winners, known, strict=True)]
            return [best, scores]

        return look

    return map_texts(docs, start, "lang_pred string, score double", keep=keep)
