"""Quality scores by naive Bayes support vectors.

A text is the set of its byte 4-grams and of its runs of one repeated word.
Each is scaled by how much more often it occurs in good texts than in bad ones
(the log-count ratio), and a linear model is fitted to the scaled sets with the
hinge loss, by coordinate descent on the dual problem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 18
#: Lengths of runs of one word that count as features, beside the hashed 4-grams.
RUNS = np.array([3, 6, 12, 24])
FEATURES = (1 << HASH_BITS) + len(RUNS)
PIECE = 1 << 20


class FeatureReader:
    """Reads which features a text has."""

    def __init__(self) -> None:
        self.seen = np.zeros(FEATURES, bool)

    def read(self, text: str | None) -> np.ndarray:
        """Sorted feature numbers of a whole text; none for null and texts under 4 bytes."""
        data = (text or "").encode("utf-8", "replace")
        for at in range(0, len(data) - 3, PIECE):
            part = data[at : at + PIECE + 3]
            grams = np.ndarray((len(part) - 3,), "<u4", part, 0, (1,))
            self.seen[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)] = True
        longest = self._longest_run(data)
        self.seen[(1 << HASH_BITS) :] = longest >= RUNS
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found.astype(np.int32)

    @staticmethod
    def _longest_run(data: bytes) -> int:
        words = data.split()
        if len(words) < 3:
            return len(words) and 1
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        changes = np.flatnonzero(np.append(np.append(True, hashes[1:] != hashes[:-1]), True))
        return int(np.diff(changes).max())


@dataclass
class QualityModel:
    """Weights of the features, and the sigmoid that turns a margin into a score."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / max(len(features), 1) ** 0.5 + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def dual_descent(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float, epochs: int, seed: int = 0) -> tuple[np.ndarray, float]:
    """Hinge-loss weights for rows that hold ``scale`` at their features, each row brought to length about 1."""
    weights, bias = np.zeros(len(scale)), 0.0
    norms = np.array([np.square(scale[r]).sum() / max(len(r), 1) + 1 for r in rows])
    alpha = np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            values = scale[rows[i]] / max(len(rows[i]), 1) ** 0.5
            gap = 1 - signs[i] * (weights[rows[i]] @ values + bias)
            new = min(max(alpha[i] + gap / norms[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[rows[i]] += step * values
                bias += step
                alpha[i] = new
    return weights, bias


def fit_sigmoid(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that make the sigmoid of the margins likeliest, by Newton's method.

    The goals are smoothed by the class sizes, which keeps them finite when the
    classes don't overlap.
    """
    n, m = good.sum(), (~good).sum()
    goal = np.where(good, (n + 1) / (n + 2), 1 / (m + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    at = np.array([0.0, np.log((n + 1) / (m + 1))])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        spread = chance * (1 - chance) + 1e-6
        step = np.linalg.solve(x.T @ (x * spread[:, None]) + 1e-6 * np.eye(2), x.T @ (goal - chance))
        at = at + step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
    return float(at[0]), float(at[1])


def train_quality(labelled: DataFrame, max_rows: int = 6000, cost: float = 1.0, epochs: int = 12) -> QualityModel:
    """Fit the model to rows of ``text`` and ``quality`` (1 good, 0 bad).

    About ``max_rows`` rows at most are used, chosen evenly by a hash of
    ``doc_id``; only their feature numbers reach the driver.  Without rows of
    both classes every text scores the share of good ones (0.5 without any).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = FeatureReader()
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "features": [reader.read(x).tobytes() for x in batch["text"]]})

    rows = labelled.select("text", "quality").mapInPandas(read, "quality int, features binary").collect()
    rows = sorted(rows, key=lambda r: (r["quality"], r["features"]))
    features = [np.frombuffer(r["features"], np.int32) for r in rows]
    good = np.array([r["quality"] == 1 for r in rows], bool)
    if good.all() or not good.any():
        share = good.mean() if len(good) else 0.5
        return QualityModel(np.zeros(FEATURES), offset=float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    counts = np.ones((2, FEATURES))
    for own, kind in zip(features, good):
        counts[0 if kind else 1, own] += 1
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    weights, bias = dual_descent(features, np.where(good, 1.0, -1.0), ratio, cost, epochs)
    model = QualityModel(weights * ratio, bias)
    margins = np.array([model.weights[f].sum() / max(len(f), 1) ** 0.5 + bias for f in features])
    model.slope, model.offset = fit_sigmoid(margins, good)
    return model


def sample_labels(documents: DataFrame, labels: DataFrame, allowed: Column, max_rows: int = 6000) -> DataFrame:
    """``text`` and ``quality`` of about ``max_rows`` labelled documents at most.

    ``labels`` has ``doc_id`` and ``quality``; rows with a quality other than 0
    and 1, and rows that ``allowed`` refuses, are left out.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & allowed).select("doc_id", "quality")
    share = min(1.0, max_rows / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The sample is bounded by max_rows, so it can go to every executor.
    chosen = F.broadcast(chosen.groupBy(F.col("doc_id").alias("of")).agg(F.min("quality").alias("quality")))
    return documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("of")).select("text", "quality")


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row from its whole text; null and empty texts get the score of no features."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader, fitted = FeatureReader(), sent.value
        for batch in batches:
            yield pd.Series([fitted.score(reader.read(x)) for x in batch], dtype=float)

    return documents.withColumn(score, rate(text))
