"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint bit is set if more than half of the hashes of a text's word
shingles have it set, so similar texts differ in few bits. Fingerprints within
the allowed distance are found by joining a binary trie with itself: pairs of
nodes are walked down together, differing bits add up, and a pair is dropped
once they exceed the budget.

If two fingerprints differ in at most 3 bits, one of their halves differs in at
most 1. So the trie is built twice, once with each half in front, and a walk may
spend only half the budget, rounded down, on the front half: the number of node
pairs then grows with the corpus, not with its square. The top levels of both
tries are cut into subtries, which are spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.components import component_labels
from parcelflow.llm.tables import saved

BITS, HALF = 64, 32
SUBTRIE_ROWS = 256        # fingerprints of a subtrie, about
BLOCK_PAIRS = 1 << 19     # node pairs expanded at once in a task


def fingerprint_text(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit fingerprint of a text; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):   # a very long text needs no more memory than this
        part = hashes[start:start + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


class Groups:
    """Disjoint groups of the rows 0..n-1, united by many links at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def unite(self, one: np.ndarray, other: np.ndarray) -> None:
        while True:
            a, b = self.root[one], self.root[other]
            apart = a != b
            if not apart.any():
                return
            one, other, a, b = one[apart], other[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def close_groups(subtrie: np.ndarray, differs: np.ndarray, values: np.ndarray, max_bits: int,
                 first_level: int) -> np.ndarray:
    """For each row, a row it hangs together with: the lowest of its group.

    Rows are sorted by (subtrie, differs, values). ``differs`` has the bits in which
    a row's ``first_level`` leading bits differ from the subtrie's: none for its own
    rows, some for visitors. Visitors from one other subtrie share a prefix, so they
    form a node of their own, which is compared with the subtrie's own rows only. Budgets are tried from small to large, and
    node pairs whose rows already hang together are left out, so thousands of
    close copies don't lead to millions of pairs.
    """
    n, front_budget = len(values), max_bits // 2
    groups = Groups(n)
    ones: dict[int, np.ndarray] = {}

    def split(low, high, level):
        if level not in ones:
            bit = (values >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.r_[0, np.cumsum(bit)].astype(np.int64)
        return high - (ones[level][high] - ones[level][low])

    new = np.r_[True, subtrie[1:] != subtrie[:-1]]
    edge = np.flatnonzero(new | np.r_[True, differs[1:] != differs[:-1]])
    low, high = edge, np.r_[edge[1:], n]
    home = np.maximum.accumulate(np.where(new[low], np.arange(len(low)), 0))   # own rows come first
    meets = np.flatnonzero(differs[low[home]] == 0)
    home = home[meets]
    start = (low[home], high[home], low[meets], high[meets], np.bitwise_count(differs[low[meets]]).astype(np.int64))
    for budget in range(1, max_bits + 1):
        stack = [(first_level, start)]
        while stack:
            level, pairs = stack.pop()
            if len(pairs[0]) > BLOCK_PAIRS:
                stack += [(level, tuple(x[i:i + BLOCK_PAIRS] for x in pairs))
                          for i in range(0, len(pairs[0]), BLOCK_PAIRS)]
                continue
            a, a_end, b, b_end, spent = pairs
            changes = np.r_[0, np.cumsum(groups.root[1:] != groups.root[:-1])]
            together = ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
                        & (groups.root[a] == groups.root[b]))
            single = (a_end - a == 1) & (b_end - b == 1)
            ready = single & ~together
            near = np.bitwise_count(values[a[ready]] ^ values[b[ready]]) <= budget
            groups.unite(a[ready][near], b[ready][near])
            rest = ~single & ~together
            if level == BITS or not rest.any():
                continue
            a, a_end, b, b_end, spent = (x[rest] for x in (a, a_end, b, b_end, spent))
            a_mid, b_mid, same = split(a, a_end, level), split(b, b_end, level), a == b
            children = [(a, a_mid, b, b_mid, spent), (a_mid, a_end, b_mid, b_end, spent),
                        (a, a_mid, b_mid, b_end, spent + 1)]
            other = ~same   # a node meets itself: its halves meet once
            children.append(tuple(x[other] for x in (a_mid, a_end, b, b_mid, spent + 1)))
            a, a_end, b, b_end, spent = (np.concatenate(x) for x in zip(*children))
            allowed = min(budget, front_budget) if level < HALF else budget
            alive = (a < a_end) & (b < b_end) & (spent <= allowed)
            stack.append((level + 1, tuple(x[alive] for x in (a, a_end, b, b_end, spent))))
    return groups.root


def _joined(max_bits: int, first_level: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        subtrie, value, node = (table.column(c).to_numpy() for c in ("subtrie", "value", "node"))
        differs, value = table.column("differs").to_numpy(), value.view(np.uint64)
        order = np.lexsort((value, differs, subtrie))
        subtrie, value, node, differs = subtrie[order], value[order], node[order], differs[order]
        root = close_groups(subtrie, differs, value, max_bits, first_level)
        linked = np.flatnonzero(node != node[root])
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["one", "other"])

    return join


def close_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has distinct ``fingerprint`` values and a ``node`` number
    for each. The result connects the same nodes as all close pairs would, with
    no more links than a task has rows.
    """
    level = max(1, min(HALF, ceil(log2(max(2, fingerprints.count() / SUBTRIE_ROWS)))))
    halves = F.array(F.col("fingerprint"),
                     F.shiftleft("fingerprint", HALF).bitwiseOR(F.shiftrightunsigned("fingerprint", HALF)))
    tries = fingerprints.select("node", F.posexplode(halves).alias("trie", "value"))
    prefix = F.shiftrightunsigned("value", BITS - level)
    # A row is at home in its own subtrie and visits those that differ in no more leading bits than
    # the front half may, if the highest of these bits is set in the row: so two subtries meet once.
    masks = [sum(1 << i for i in bits) for n in range(1, max_bits // 2 + 1) for bits in combinations(range(level), n)]
    visits = [F.when(prefix.bitwiseAND(F.lit(1 << (mask.bit_length() - 1))) != 0, F.lit(mask)) for mask in masks]
    dealt = (tries.select("trie", "value", "node", F.explode(F.array(F.lit(0), *visits)).alias("differs"))
             .where(F.col("differs").isNotNull())
             .select((prefix.bitwiseXOR(F.col("differs").cast("long")) * 2 + F.col("trie")).alias("subtrie"),
                     F.col("differs").cast("long").alias("differs"), "value", "node"))
    return dealt.repartition("subtrie").mapInArrow(_joined(max_bits, level), "one long, other long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``documents``.

    ``fingerprint`` has 16 hexadecimal digits. Documents belong together if a
    chain of fingerprints at most ``max_bits`` apart connects them;
    ``component_id`` is the smallest ``doc_id`` among them. Null and empty texts
    have fingerprint zero and are linked like any other. Rows that share a
    ``doc_id`` each get their row. A row without a ``doc_id`` gets the component
    of its fingerprint, or null if no row with an id has that fingerprint.
    """
    marked = saved(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                   "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                     .where(F.col("node").isNotNull()), "distinct-fingerprints")
    labels = component_labels(close_links(distinct, max_bits))
    components = (distinct.join(labels, "node", "left")
                  .select("fingerprint", F.coalesce("label", "node").alias("component_id")))
    return (marked.join(components, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
