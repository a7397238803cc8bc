"""Document quality by ordinal regression on graded ratings.

One set of hashed-text weights gives every document a score.  Ordered
thresholds cut the scores into grades: the probability of a grade above k is
the logistic function of the score less threshold k.
"""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caratflow.llm.hashed_text import FEATURES, TextFeatures, descend, labelled_features, sigmoid, text_features
from caratflow.llm.text_maps import map_texts

SCALE = 10.0  # of the features' shares, so that weights stay near 1


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: TextFeatures) -> np.ndarray:
        """Probability of a grade above each threshold, one row per text."""
        scores = SCALE * features.shares().scores(self.weights)
        return sigmoid(scores[:, None] - self.thresholds)


def fit_grades(features: TextFeatures, grades: np.ndarray, decay: float = 1e-5) -> GradeModel:
    """Fit weights and thresholds to grades 0, 1, 2...

    Every grade up to the largest has a threshold, also if no row has it.
    Without rows, or with one grade only, all texts get the top grade.
    """
    grades = grades.astype(int)
    n = int(grades.max(initial=0))
    if len(grades) == 0 or (grades == grades[0]).all():
        return GradeModel(np.zeros(FEATURES), np.full(max(n, 1), -40.0))
    shares = features.shares()
    passed = grades[:, None] > np.arange(n)
    share = np.clip(passed.mean(axis=0), 1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(-np.log(share / (1 - share)) + 1e-3 * np.arange(n))

    def thresholds(x: np.ndarray) -> np.ndarray:
        return x[0] + np.concatenate(([0.0], np.cumsum(np.exp(x[1:]))))

    def gradient(x: np.ndarray) -> np.ndarray:
        cut, weights = x[:n], x[n:]
        edges = np.concatenate(([-1e9], thresholds(cut), [1e9]))
        score = SCALE * shares.scores(weights)
        low, high = sigmoid(edges[grades] - score), sigmoid(edges[grades + 1] - score)
        likely = np.maximum(high - low, 1e-12)
        low, high = low * (1 - low) / likely, high * (1 - high) / likely
        by_edge = (np.bincount(grades, low, n + 1)[1:] - np.bincount(grades, high, n + 1)[:n]) / len(grades)
        by_cut = np.cumsum(by_edge[::-1])[::-1]
        by_cut[1:] *= np.exp(cut[1:])
        return np.concatenate((by_cut, SCALE * shares.sums(high - low) / len(grades) + decay * weights))

    start = np.concatenate((cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3)), np.zeros(FEATURES)))
    x = descend(gradient, start)
    return GradeModel(x[n:], thresholds(x[:n]))


def learn_grades(docs: DataFrame, ratings: DataFrame, most_rows: int = 5000) -> GradeModel:
    """Fit the model to ``ratings`` (doc_id, grade), at most ``most_rows`` of them."""
    features, grades = labelled_features(docs, ratings, ["grade"], most_rows)
    return fit_grades(features, grades[:, 0])


def grade_documents(docs: DataFrame, model: GradeModel, at_least: int = 1, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability`` (of grade ``at_least`` or better).

    They stand beside the struct ``row`` of kept columns.  A text without words,
    or null, has expected grade 0 and tail probability 0.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES numbers

    def look(texts: pa.Array) -> list:
        features = text_features(texts)
        above = spread.value.above(features) * (np.bincount(features.text, minlength=len(texts)) > 0)[:, None]
        return [above.sum(axis=1), above[:, at_least - 1]]

    return map_texts(docs, lambda: look, "expected_grade double, tail_probability double", keep=keep)
