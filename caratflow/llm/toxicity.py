"""Toxicity categories by a chain of linear classifiers.

The categories have an order.  Each classifier sees the words of a text and the
probabilities of all categories before its own.  For training, those
probabilities come from models that did not see the text (one per fold), so
later classifiers learn how far earlier ones can be trusted.

Words count by their density, so that one chance hit in a long text weighs little.
"""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caratflow.llm.hashed_text import FEATURES, TextFeatures, descend, labelled_features, sigmoid, text_features
from caratflow.llm.text_maps import map_texts

BEGINNINGS = (4, 6)  # bytes of a word that count as a feature beside the whole word
FULL_SHARE = 1 / 150  # of a text's features, from which on a feature counts fully


@dataclass
class Link:
    """One classifier: weights of words, of earlier categories, and the intercept."""

    words: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probability(self, features: TextFeatures, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(features.scores(self.words) + earlier @ self.earlier + self.intercept)


def _fit(features: TextFeatures, earlier: np.ndarray, label: np.ndarray, rows: np.ndarray,
         least_texts: int = 5, decay: float = 5e-4) -> Link:
    """Logistic regression on the chosen rows; only words of several texts get a weight."""
    inside = rows[features.text]
    own = TextFeatures(features.text[inside], features.feature[inside], features.value[inside], features.n_texts)
    common, n = own.common(least_texts), earlier.shape[1]
    share = np.clip(label[rows].mean() if rows.any() else 0.0, 1e-4, 1 - 1e-4)

    def gradient(x: np.ndarray) -> np.ndarray:
        link = Link(x[n + 1:], x[:n], x[n])
        off = (link.probability(own, earlier) - label) * rows / max(1, rows.sum())
        return np.concatenate((off @ earlier + decay * x[:n], [off.sum()], (own.sums(off) + decay * x[n + 1:]) * common))

    start = np.zeros(n + 1 + FEATURES)
    start[n] = np.log(share / (1 - share))
    x = descend(gradient, start, rate=0.05)
    return Link(x[n + 1:], x[:n], float(x[n]))


def fit_chain(features: TextFeatures, labels: np.ndarray, folds: int = 4) -> list[Link]:
    """One classifier per column of ``labels`` (0 or 1), in that order."""
    features = features.density(FULL_SHARE)
    fold = np.arange(len(labels)) % folds
    earlier = np.zeros((len(labels), 0))
    chain = []
    for label in labels.T:
        chain.append(_fit(features, earlier, label, np.ones(len(labels), bool)))
        if len(chain) < labels.shape[1]:
            unseen = np.zeros(len(labels))
            for k in range(folds):
                unseen[fold == k] = _fit(features, earlier, label, fold != k).probability(features, earlier)[fold == k]
            earlier = np.column_stack((earlier, unseen))
    return chain


def learn_chain(docs: DataFrame, labels: DataFrame, categories: list[str], most_rows: int = 5000) -> list[Link]:
    """Fit a chain to the columns ``categories`` of ``labels`` (beside doc_id), on at most ``most_rows`` rows."""
    return fit_chain(*labelled_features(docs, labels, categories, most_rows, BEGINNINGS))


def rate_toxicity(docs: DataFrame, chain: list[Link], keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Add ``probabilities``, one per category, beside the struct ``row`` of kept columns.

    A text without words, or null, has probability 0 in every category.
    """
    spread = docs.sparkSession.sparkContext.broadcast(chain)  # FEATURES numbers per category

    def look(texts: pa.Array) -> list:
        features = text_features(texts, BEGINNINGS).density(FULL_SHARE)
        told = np.zeros((len(texts), 0))
        for link in spread.value:
            told = np.column_stack((told, link.probability(features, told)))
        return [list(told * (np.bincount(features.text, minlength=len(texts)) > 0)[:, None])]

    return map_texts(docs, lambda: look, "probabilities array<double>", keep=keep)
