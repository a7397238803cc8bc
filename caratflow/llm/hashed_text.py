"""Hashed word features of texts, for linear models.

Features are the words (runs of digits, letters and characters beyond ASCII,
A-Z as lower case), the kinds of the last three bytes before each blank (lower
or upper case, digit, or the sign itself), and words that repeat the one before.
Beginnings of words can be added, which inflected and compound words share.
"""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.llm.text_maps import map_texts, packed_bytes, span_hasher, word_spans

FEATURES = 1 << 18

_BYTES = range(256)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in _BYTES], np.uint8)
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in _BYTES])
_IN_TOKEN = np.array([not (b == 32 or 9 <= b <= 13) for b in _BYTES])
_KIND = np.array([ord("a") if b > 127 or chr(b).islower() else ord("A") if chr(b).isupper() else
                  ord("9") if chr(b).isdigit() else b for b in _BYTES], np.uint8)


@dataclass
class TextFeatures:
    """Which text has which feature how often, one entry per text and feature."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    n_texts: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each text's features."""
        return np.bincount(self.text, weights[self.feature] * self.value, self.n_texts)

    def sums(self, by_text: np.ndarray) -> np.ndarray:
        """For every feature the sum of its values times a number of each text."""
        return np.bincount(self.feature, self.value * by_text[self.text], FEATURES)

    def common(self, least_texts: int) -> np.ndarray:
        """1 for features that at least so many texts have, else 0."""
        return (np.bincount(self.feature, minlength=FEATURES) >= least_texts).astype(float)

    def shares(self) -> TextFeatures:
        """Values as shares of each text's total."""
        total = np.bincount(self.text, self.value, self.n_texts)
        return TextFeatures(self.text, self.feature, self.value / total[self.text], self.n_texts)

    def density(self, full_share: float) -> TextFeatures:
        """Shares of each text's total, where ``full_share`` and more count as 1."""
        shares = self.shares()
        return TextFeatures(self.text, self.feature, np.minimum(1, shares.value / full_share), self.n_texts)


def text_features(texts: pa.Array, beginnings: tuple[int, ...] = ()) -> TextFeatures:
    """The features of whole texts; a null or blank text has none.

    For each length in ``beginnings``, the first so many bytes of longer words are features too.
    """
    data, offsets = packed_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, _IN_WORD)
    hashed = span_hasher(_LOWER[data])
    words = hashed(starts, ends)
    word_text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    longer = [ends - starts > length for length in beginnings]
    begins = [hashed(starts[long], starts[long] + length) ^ np.uint64(2)
              for length, long in zip(beginnings, longer, strict=True)]
    again = np.flatnonzero((words[1:] == words[:-1]) & (word_text[1:] == word_text[:-1]))
    starts, ends, firsts = word_spans(data, offsets, _IN_TOKEN)
    tails = span_hasher(_KIND[data])(np.maximum(starts, ends - 3), ends) ^ np.uint64(1)
    text = np.concatenate([word_text, np.repeat(np.arange(len(texts)), np.diff(firsts)), word_text[again],
                           *(word_text[long] for long in longer)])
    feature = np.concatenate([words, tails, np.zeros(len(again), np.uint64), *begins]) % np.uint64(FEATURES)
    pairs, counts = np.unique(text * FEATURES + feature.astype(np.int64), return_counts=True)
    return TextFeatures(pairs // FEATURES, pairs % FEATURES, counts.astype(float), len(texts))


def labelled_features(docs: DataFrame, labels: DataFrame, columns: list[str], most_rows: int,
                      beginnings: tuple[int, ...] = ()) -> tuple[TextFeatures, np.ndarray]:
    """Features and labels of at most ``most_rows`` labelled documents, for training on the driver.

    Rows are chosen by the hash of their doc_id, so every run picks the same.
    Rows with a null id or label are left out.
    """
    sample = (labels.select("doc_id", *(F.col(c).cast("double") for c in columns)).dropna()
              .orderBy(F.xxhash64("doc_id"), *columns).limit(most_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most most_rows numbers

    def look(texts: pa.Array) -> list:
        found = text_features(texts, beginnings)
        cuts = np.searchsorted(found.text, np.arange(1, len(texts)))
        return [np.split(found.feature, cuts), np.split(found.value, cuts)]

    table = map_texts(rows, lambda: look, "feature array<int>, value array<float>", keep=tuple(columns)).toArrow()
    table = table.combine_chunks()
    sizes = table["feature"].combine_chunks().value_lengths().to_numpy()
    features = TextFeatures(np.repeat(np.arange(len(sizes)), sizes), table["feature"].combine_chunks().flatten().to_numpy(),
                            table["value"].combine_chunks().flatten().to_numpy().astype(float), len(sizes))
    row = table["row"].combine_chunks()
    return features, np.column_stack([row.field(c).to_numpy(zero_copy_only=False) for c in columns])


def descend(gradient, start: np.ndarray, steps: int = 200, rate: float = 0.1) -> np.ndarray:
    """Follow a gradient downhill with step sizes kept per parameter (Adam)."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
