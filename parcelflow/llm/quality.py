"""Quality classifier: logistic regression over hashed word n-grams.

Texts are cut into words and runs of punctuation. Single tokens and pairs of
neighbouring tokens are hashed into a fixed number of slots, a pair of equal
tokens, or of a token and one seen just before, into one slot of its own, so that
babbling repetition is a feature whatever the word. Weights are learned by follow-the-regularised-leader updates
over a bounded sample of labelled rows; a score is one sparse dot product over
the whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 18
BIAS, SAME_AGAIN = 0, 1   # slots kept for the constant term and for repeated tokens
_RESERVED = 2
# Words (any non-ASCII letter counts as one) or runs of other signs, in UTF-8.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of a text and their values; the values' squares sum to 2."""
    tokens = _TOKEN.findall((text or "").encode())
    if not tokens:
        return np.array([BIAS]), np.array([1.0])
    single = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    mixed = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ single[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    spread = single * np.uint64(0xD6E8FEB86659FD93)
    slots = np.concatenate([spread, mixed]) >> np.uint64(64 - SLOT_BITS)
    slots = np.maximum(slots.astype(np.int64), _RESERVED)
    again = single[:-1] == single[1:]
    again[1:] |= single[:-2] == single[2:]     # the same word after a comma or full stop
    slots[len(tokens):][again] = SAME_AGAIN
    distinct, counts = np.unique(slots, return_counts=True)
    return np.append(distinct, BIAS), np.append(np.sqrt(counts / len(slots)), 1.0)


class FollowTheRegularisedLeader:
    """Per-slot adaptive online learning with L1 and L2 penalties."""

    def __init__(self, rate: float = 2.0, smoothing: float = 1.0, l1: float = 0.2, l2: float = 0.0):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.pull = np.zeros(1 << SLOT_BITS)
        self.squares = np.zeros(1 << SLOT_BITS)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, scale = self.pull[slots], (self.smoothing + np.sqrt(self.squares[slots])) / self.rate + self.l2
        return np.where(np.abs(pull) > self.l1, (np.sign(pull) * self.l1 - pull) / scale, 0.0)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(slots)
        step = (_sigmoid(weights @ values) - label) * values
        squares = self.squares[slots]
        grown = squares + step * step
        self.pull[slots] += step - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self.squares[slots] = grown


def _sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0))))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score_text(self, text: str | None) -> float:
        slots, values = features(text)
        return _sigmoid(self.weights[slots] @ values)

    def score(self, text: Column) -> Column:
        """Probability that a text is of good quality; null counts as empty."""
        score_text = self.score_text

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series([score_text(t) for t in texts], dtype="float64")

        return score(text)


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 24_000, learners: int = 6,
          epochs: int = 4) -> QualityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    Labels that are null or neither 0 nor 1 are left out. At most ``max_rows``
    labelled rows are used, chosen by a hash of their id; that bounds the sample
    that is broadcast to find its texts. The rows are shared out to ``learners``
    independent learners whose weights are averaged. Without any labelled row
    every text scores 0.5.
    """
    sample = (labels.select("doc_id", F.col("label").cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .withColumn("learner", F.pmod(F.xxhash64("doc_id", F.lit("learner")), F.lit(learners))))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "label"], kind="stable")
        inputs = [(*features(text), label) for text, label in zip(part["text"], part["label"])]
        learner = FollowTheRegularisedLeader()
        order = np.random.default_rng(len(inputs))
        for _ in range(epochs):
            for i in order.permutation(len(inputs)):
                learner.learn(*inputs[i])
        return pd.DataFrame({"weights": [learner.weights().astype(np.float32).tobytes()]})

    fitted = rows.groupBy("learner").applyInPandas(fit, "weights binary").collect()
    if not fitted:
        return QualityModel(np.zeros(1 << SLOT_BITS))
    weights = np.mean([np.frombuffer(row["weights"], np.float32) for row in fitted], axis=0)
    return QualityModel(weights.astype(np.float64))
