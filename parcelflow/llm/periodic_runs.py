"""Passages that repeat themselves: stretches of words with a period.

Candidates come from a harmonic grid: a stretch of at least three periods of ``q``
words covers three neighbouring multiples of ``q``, so for every ``q`` only the words at
its multiples are compared, a harmonic sum of places in all. How far a candidate
reaches is answered by a run-length grammar. It is built by recompression: in turn,
all blocks of one repeated symbol and all pairs of a left and a right symbol become
single symbols, until little is left. Equal passages get equal symbols but at their
ends, so the common extension of two places is found level by level, without
suffix arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
FEW = 8                                     # a grammar is complete when so few symbols are left
_MIX = np.uint64(0x9E3779B97F4A7C15)        # an odd multiplier that spreads small numbers


@dataclass
class Level:
    """The symbols of one level and how they form those of the next."""

    symbols: np.ndarray
    blocks: bool                # whether blocks, not pairs, form the next level
    first: np.ndarray           # first symbol of each symbol of the next level, and the end
    parent: np.ndarray
    is_first: np.ndarray

    def step(self, one: np.ndarray, other: np.ndarray) -> np.ndarray | int:
        """How far two equal symbols can be passed: to the end of the shorter block, or by one."""
        if not self.blocks:
            return 1
        return np.minimum(self.first[self.parent[one] + 1] - one, self.first[self.parent[other] + 1] - other)


class Grammar:
    """Levels of ever fewer symbols over a sequence, to compare what follows two places.

    The symbols are numbers from 0, and the last one occurs nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[Level] = []
        while len(symbols) > FEW:
            n, blocks = len(symbols), len(self._levels) % 2 == 0
            if blocks:
                is_first = np.r_[True, symbols[1:] != symbols[:-1]]
            else:
                # Each symbol is drawn a side, anew on every level; a left one takes in the right one after it.
                drawn = (symbols.astype(np.uint64) + np.uint64(len(self._levels))) * _MIX
                right = ((drawn ^ (drawn >> np.uint64(31))) * _MIX) >> np.uint64(63) == 1
                is_first = np.r_[True, ~right[1:] | right[:-1]]
            first = np.flatnonzero(is_first)
            sizes = np.diff(np.r_[first, n])
            detail = sizes if blocks else np.where(sizes == 2, symbols[np.minimum(first + 1, n - 1)] + 1, 0)
            self._levels.append(Level(symbols, blocks, np.r_[first, n], np.cumsum(is_first) - 1, is_first))
            symbols = np.unique(symbols[first] * (detail.max() + 1) + detail, return_inverse=True)[1]
        self._top = symbols

    def extension(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols are equal from place ``one`` and from the different place ``other`` on."""
        a, b = one.copy(), other.copy()
        stopped = np.full(len(a), len(self._levels))       # the level on which a difference is known
        rising = np.arange(len(a))
        for number, level in enumerate(self._levels):
            risen, rest = [], rising
            while len(rest):
                both = level.is_first[a[rest]] & level.is_first[b[rest]]
                risen.append(rest[both])
                rest = rest[~both]
                equal = level.symbols[a[rest]] == level.symbols[b[rest]]
                stopped[rest[~equal]] = number
                rest = rest[equal]
                step = level.step(a[rest], b[rest])
                a[rest] += step
                b[rest] += step
            rising = np.concatenate(risen) if risen else rest
            a[rising], b[rising] = level.parent[a[rising]], level.parent[b[rising]]
        while len(rising := rising[self._top[a[rising]] == self._top[b[rising]]]):
            a[rising] += 1
            b[rising] += 1
        # Below two different symbols, at most one step is equal before the difference.
        for number in range(len(self._levels) - 1, -1, -1):
            level, falling = self._levels[number], np.flatnonzero(stopped > number)
            a[falling], b[falling] = level.first[a[falling]], level.first[b[falling]]
            equal = falling[level.symbols[a[falling]] == level.symbols[b[falling]]]
            step = level.step(a[equal], b[equal])
            a[equal] += step
            b[equal] += step
        return a - one


def _grid_candidates(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and periods whose next two places on the grid hold the same word, and the chain each belongs to."""
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period in range(1, longest // 3 + 1):
        same = words[period::period] == words[:-period:period]
        at = np.flatnonzero(same[1:] & same[:-1]) * period
        if len(at):
            # Words inside the period must recur too; a few of them rule out nearly all chance finds.
            for inside in {period // 4, period // 2, period - 1}:
                at = at[words[at + inside] == words[at + inside + period]]
            places.append(at)
            periods.append(np.full(len(at), period))
    at, period = np.concatenate(places), np.concatenate(periods)
    follows = (np.diff(at, prepend=-1) == period) & (np.diff(period, prepend=0) == 0)
    return at, period, np.cumsum(~follows)


def find_runs(words: np.ndarray, longest: int, min_length: int, min_periods: int) -> np.ndarray:
    """Start, end and smallest period of every run, by start and period.

    ``words`` are numbers from 0. Its first and last occur nowhere else, as do those
    that separate texts; ``longest`` is the length of the longest text.
    """
    at, period, chain = _grid_candidates(words, longest)
    if not len(at):
        return np.empty((0, 3), np.int64)
    forward, backward, n = Grammar(words), Grammar(words[::-1]), len(words)
    found, width = [], 1
    while len(at):
        # One stretch usually covers a whole chain; where it doesn't, ever more of the chain is tried at once.
        heads = np.flatnonzero(np.diff(chain, prepend=-1))
        tried = np.arange(len(at)) - np.repeat(heads, np.diff(np.r_[heads, len(at)])) < width
        a, q = at[tried], period[tried]
        start = a - backward.extension(n - a, n - a - q)
        end = a + q + forward.extension(a, a + q)
        long = end - start >= np.maximum(min_length, min_periods * q)
        found.append(np.stack([start, end, q], 1)[long])
        reach = np.zeros(chain[-1] + 1, np.int64)
        np.maximum.at(reach, chain[tried], end)
        left = ~tried & (at + period >= reach[chain])
        at, period, chain, width = at[left], period[left], chain[left], width * 2
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also has the multiples of its period; the smallest comes first.
    smallest = np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def collapse_runs(text: Column, min_length: int = 24, min_periods: int = 3) -> Column:
    """Struct of a text's ``runs`` and of the text ``collapsed`` to one period of each.

    Words are what lies between ASCII white space, numbered from 0. A run is a stretch
    of words with a smallest period, at least ``min_length`` words and ``min_periods``
    (3 or more) periods long, that no neighbouring word extends. The collapsed text
    drops every word that some run holds after its first period, and joins the others
    by one blank. A null or empty text has no runs and collapses to an empty one.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods can lie between the places of the grid")

    @F.arrow_udf(RESULT)
    def collapsed(texts: pa.Array) -> pa.Array:
        texts = [(value or "").encode() for value in texts.to_pylist()]
        numbers: dict[bytes, int] = {}
        numbered = [np.array([numbers.setdefault(word, len(numbers)) for word in text.split()], np.int64)
                    for text in texts]
        sizes = np.array([len(words) for words in numbered])
        # Words of all texts in one row, each text after a number of its own, and one more at the end.
        separators = np.arange(len(numbers), len(numbers) + len(texts) + 1)[:, None]
        del numbers
        row = np.concatenate([part for pair in zip(separators, numbered) for part in pair] + [separators[-1]])
        del numbered
        begins = np.cumsum(sizes + 1) - sizes
        runs = find_runs(row, sizes.max(initial=0), min_length, min_periods)
        owner = np.searchsorted(begins, runs[:, 0], "right") - 1
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
        listed, kept_texts = [], []
        for number, text in enumerate(texts):
            words = text.split()
            own = runs[cuts[number]:cuts[number + 1]] - [begins[number], begins[number], 0]
            listed.append([{"start": s, "length": e - s, "period": q} for s, e, q in own.tolist()])
            if len(own):
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, own[:, 0] + own[:, 2], 1)
                np.add.at(depth, own[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            kept_texts.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(listed, pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))),
             pa.array(kept_texts, pa.string())], ["runs", "collapsed"])

    return collapsed(text)
