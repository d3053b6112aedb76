"""Text quality from document statistics, by histogram gradient-boosted trees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.tables import utf8
from lapsekit.llm.training import training_texts

_BYTE_CLASSES = [
    np.arange(65, 91), np.arange(97, 123), np.arange(48, 58), np.array([9, 10, 32]), np.arange(128, 256),
    *[np.array([ord(c)]) for c in ".,!|#$%&*@/:<>{}\"'-_=+?"],
]


def statistics(text: bytes) -> np.ndarray:
    """Shares of letter cases, digits and marks; word, line and repetition measures."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    shares = [counts[c].sum() / max(len(text), 1) for c in _BYTE_CLASSES]
    return np.array([
        *shares, np.log1p(len(text)), len(text) / n_words, len(set(words)) / n_words, len(lines) / n_words,
        len(set(lines)) / n_lines, max(Counter(words).values(), default=0) / n_words,
        max(map(len, words), default=0),
    ])


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of equal depth, one row of each array per tree.

    Node ``i`` has the children ``2i+1`` (feature <= threshold) and ``2i+2``.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, least_weight: float = 2.0, ridge: float = 1.0) -> Trees:
    """Boost trees on the logistic loss; splits are searched over per-feature histograms.

    Without any row the score is 0.5 everywhere; with one class it is near
    that class.
    """
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(positive / (1 - positive)))
    inner, leaves = 2**depth - 1, 2**depth
    feature, threshold, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    if not len(rows):
        return Trees(base, feature[:0], threshold[:0], value[:0], depth)
    n_features = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    slot = binned + np.arange(n_features) * bins
    total = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * bins) + slot).ravel()
            shape = (width, n_features, bins)
            g = np.bincount(at, np.repeat(gradient, n_features), width * n_features * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(at, np.repeat(weight, n_features), width * n_features * bins).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < least_weight) | (h_all - h < least_weight)] = 0
            best = gain[:, :, :-1].reshape(width, -1)
            pick = best.argmax(axis=1)
            f, b = np.divmod(pick, bins - 1)
            splits = best[np.arange(width), pick] > 1e-9
            feature[t, first : first + width] = f
            threshold[t, first : first + width] = np.where(splits, edges[f, b], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + ridge)
        total += value[t, leaf]
    return Trees(base, feature, threshold, value, depth)


def _with_statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"], "statistics": [statistics(t) for t in batch["text"]]})


def train(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", most: int = 20_000) -> Trees:
    """Fit on at most ``most`` labelled documents; only their statistics reach the driver."""
    sample = training_texts(docs, labels, label, usable, most).select("label", "text")
    rows = sample.mapInPandas(_with_statistics, "label int, statistics array<double>").toPandas()
    width = len(statistics(b""))
    return fit(np.array(rows["statistics"].tolist(), float).reshape(-1, width), rows["label"].to_numpy(float))


def quality_scores(docs: DataFrame, model: Trees) -> DataFrame:
    """(doc_id, score) for every row, also repeated ones and those with a null id; a null text counts as empty."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([statistics(t) for t in batch["text"]]).reshape(len(batch), -1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(rows) if len(rows) else []})

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return narrow.mapInPandas(per_batch, "doc_id long, score double")
