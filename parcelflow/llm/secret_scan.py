"""Credentials left in texts: known forms, and strings that look random.

Known forms are found by pattern. For the rest, two first-order Markov models of
characters are learned from labelled samples, one of random strings and one of
ordinary identifiers. A long token is reported if it is far likelier under the
first, by the log of the likelihood ratio.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=.-]{12,}")
_SYMBOLS = 96   # printable ASCII; any other character is the last symbol


def _known(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, secret) of each match, in order; the secret leaves out an assignment's keyword."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each match, in order; kinds count as listed in ``KINDS``."""
    return [match[:3] for match in _known(text)]


def _outside(pattern: re.Pattern, text: str, spans: list[tuple[int, int, int]]) -> list[re.Match]:
    """Matches that touch none of ``spans``, which are in order of their starts."""
    starts = [start for start, _, _ in spans]
    reach = [0, *accumulate((end for _, _, end in spans), max)]   # how far the first n spans reach
    return [m for m in pattern.finditer(text) if reach[bisect_left(starts, m.end())] <= m.start()]


def _transitions(token: str) -> np.ndarray:
    symbols = np.frombuffer(token.encode("ascii", "replace"), np.uint8).astype(np.int64) - 32
    symbols = np.where((symbols < 0) | (symbols >= _SYMBOLS), _SYMBOLS - 1, symbols)
    return symbols[:-1] * _SYMBOLS + symbols[1:]


@dataclass(frozen=True)
class RandomnessModel:
    """Log of how much likelier each pair of characters is in random strings."""

    ratios: np.ndarray
    threshold: float = 10.0

    def ratio(self, token: str) -> float:
        return float(self.ratios[_transitions(token)].sum())

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Known forms and random-looking tokens outside them, as (start, kind, end)."""
        spans = known_forms(text)
        return sorted(spans + [(m.start(), 3, m.end()) for m in _outside(_CANDIDATE, text, spans)
                               if self.ratio(m[0]) >= self.threshold])


def labelled_samples(documents: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """(sample, random): values of known forms, and other long tokens, of some documents.

    At most ``max_documents`` are read, chosen by a hash of their id.
    """
    chosen = (documents.select("doc_id").where(F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).distinct())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples, random = [], []
            for text in batch.column(0).to_pylist():
                known = _known(text or "")
                values = [secret for *_, secret in known]
                words = [m[0] for m in _outside(_IDENTIFIER, text or "", [match[:3] for match in known])]
                samples += values + words
                random += [True] * len(values) + [False] * len(words)
            yield pa.RecordBatch.from_arrays([pa.array(samples, pa.string()), pa.array(random, pa.bool_())],
                                             ["sample", "random"])

    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
            .mapInArrow(read, "sample string, random boolean"))


def train(samples: DataFrame, threshold: float = 10.0) -> RandomnessModel:
    """Learn both models from ``samples`` (sample, random); rows with a null are left out.

    Counts start at one, so without samples of a kind its model is uniform.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _SYMBOLS * _SYMBOLS), np.int64)
        for batch in batches:
            for sample, random in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                np.add.at(totals[int(random)], _transitions(sample), 1)
        kind, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(pair), pa.array(totals[kind, pair])],
                                         ["kind", "pair", "n"])

    rows = (samples.select("sample", "random").dropna().mapInArrow(count, "kind long, pair long, n long")
            .groupBy("kind", "pair").agg(F.sum("n").alias("n")).collect())   # 2 x 96 x 96 rows at most
    counts = np.ones((2, _SYMBOLS, _SYMBOLS))
    for row in rows:
        counts[row["kind"], row["pair"] // _SYMBOLS, row["pair"] % _SYMBOLS] += row["n"]
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    return RandomnessModel((logs[1] - logs[0]).ravel(), threshold)


def find_secrets(text: Column, model: RandomnessModel) -> Column:
    """Array of (kind, start, end) in code points, by start; empty for null texts."""
    find = model.find

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def secrets(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find(text or "")]
                          for text in texts])

    return secrets(text)
