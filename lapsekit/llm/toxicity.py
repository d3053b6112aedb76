"""Toxicity scores from hashed word n-grams, by FTRL-proximal logistic regression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.tables import utf8, written
from lapsekit.llm.training import training_texts
from lapsekit.llm.words import hashed, mixed, plain_words

#: Slots that n-grams are hashed into; slot 0 is the bias.
SLOTS = 1 << 20


def slots(text: bytes) -> np.ndarray:
    """The slots of a text's words, word pairs, pairs that skip one word, and word beginnings; repeats included.

    Beginnings of four bytes stand for the words that share a stem, which
    matters for languages that inflect or compound.
    """
    words = plain_words(text)
    codes = hashed(words).astype(np.uint64)
    stems = hashed([b"^" + word[:4] for word in words]).astype(np.uint64)
    pair = np.uint64(0x9E3779B97F4A7C15)
    grams = [codes, stems, codes[:-1] * pair + codes[1:], (codes[:-2] + np.uint64(1)) * pair - codes[2:]]
    return (mixed(np.concatenate(grams)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1


@dataclass(frozen=True)
class Ftrl:
    """Settings of the optimiser: per-coordinate rate alpha / (beta + root of squared gradients), L1 and L2."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    passes: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(self, rows: Iterable[tuple[np.ndarray, int]]) -> np.ndarray:
        """One weight per slot, most of them exactly 0, after one pass over ``rows``: a text's distinct slots and its label."""
        z, n = np.zeros(SLOTS), np.zeros(SLOTS)
        for at, label in rows:
            w = self.weights(z[at], n[at])
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + error**2
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / self.alpha * w
            n[at] = grown
        return self.weights(z, n)


def _with_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["doc_id", "label"]].assign(slots=[np.append(0, np.unique(slots(t))).astype(np.int32) for t in batch["text"]])


def train(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", most: int = 20_000,
          settings: Ftrl = Ftrl()) -> np.ndarray:
    """Fit on at most ``most`` labelled documents, in one task that the bound keeps small.

    The optimiser sees one document after the other, so the fit itself is not
    split; texts are hashed in parallel before it. They reach it in an order
    set by a hash of the id, once for each pass, and it holds a few of them at
    a time. Returns (slot, weight)
    rows of the weights that L1 left, at most :data:`SLOTS`. Without labelled
    rows there are none and every score is 0.5.
    """

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = settings.fit(row for batch in batches for row in zip(batch["slots"], batch["label"], strict=True))
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"slot": kept, "weight": weights[kept]})

    sample = written(training_texts(docs, labels, label, usable, most).mapInPandas(_with_slots, "doc_id long, label int, slots array<int>"), "toxicity-sample")
    passes = sample.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(settings.passes))))
    ordered = passes.repartition(1).sortWithinPartitions("pass", F.xxhash64("doc_id"), "doc_id", "label", "slots").select("slots", "label")
    model = ordered.mapInPandas(fitted, "slot int, weight double").toPandas()
    return model.to_numpy(float)


def toxicity_scores(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row, also repeated ones and those with a null id.

    A null or empty text gets the score of the bias alone.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros(SLOTS)
        weights[model[:, 0].astype(np.int64)] = model[:, 1]
        used = weights != 0
        for batch in batches:
            totals = np.full(len(batch), weights[0])
            for i, text in enumerate(batch["text"]):
                at = slots(text)
                totals[i] += weights[np.unique(at[used[at]])].sum()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(totals, -35, 35)))})

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return narrow.mapInPandas(per_batch, "doc_id long, score double")
