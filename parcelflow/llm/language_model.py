"""Scoring texts with a two-word language model learned from the corpus.

The model is a trie of word pairs: below each word, the words that follow it and
how often. It is as large as the corpus needs, so it is split among owners by
hash. Documents are tokenised in blocks. A block asks each owner for the counts
of its distinct words and pairs, tells it what they add to the training counts,
and scores its documents with the answers.

An owner keeps a level of its trie as an Elias-Fano sequence in a memory-mapped
file: pointers from each parent to its children, which never decrease, as a
bitmap, and the children's 32-bit codes. Parents are told apart by their whole
hash and numbered by each owner, so their number grows with the corpus. A query looks for the successor of a
code among the children of its parent only. Counts of pairs are quantised to a
byte.

Probabilities of a word after another are smoothed with that of the word alone:
(pair count + weight * p(word)) / (count of the first + weight).
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.golomb import golomb_decode, golomb_encode
from parcelflow.llm.tables import saved

PARENT_BITS, CHILD_BITS = 22, 32
KEY_BITS = PARENT_BITS + CHILD_BITS    # of a word in the first level, besides its owner
HASH_BITS = 63                 # of a parent in the second
OWNER_TOKENS = 3_000_000       # tokens per owner, about
END = np.uint64(xxhash.xxh64_intdigest(b"\n"))   # no word contains a line feed
_CHILD_MASK = (1 << CHILD_BITS) - 1


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file that vanishes with its last user."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class TrieLevel:
    """Children of parents 0..n-1, from sorted distinct keys (parent, child code)."""

    def __init__(self, keys: np.ndarray, n_parents: int):
        parents = (keys >> CHILD_BITS).astype(np.int64)
        pointers = np.zeros(len(keys) + n_parents, np.uint8)
        pointers[parents + np.arange(len(keys))] = 1
        self._pointers = _mapped(np.packbits(pointers))
        self._size = len(pointers)
        self._children = _mapped(keys.astype(np.uint32))
        self._first_child = np.zeros(0, np.int32)

    def _directory(self) -> np.ndarray:
        """Place of each parent's first child, read from the pointers at the first query."""
        if not len(self._first_child):
            ends = np.flatnonzero(np.unpackbits(self._pointers, count=self._size) == 0)
            self._first_child = np.r_[0, ends - np.arange(len(ends))].astype(np.int32)
        return self._first_child

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the level, or -1."""
        first_child = self._directory()
        parents, codes = (keys >> CHILD_BITS).astype(np.int64), keys.astype(np.uint32)
        low, high = first_child[parents], first_child[parents + 1]
        last = high.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = self._children[middle] < codes[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        found = low < last
        found[found] = self._children[low[found]] == codes[found]
        return np.where(found, low, -1)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Counts in a byte: exact up to 64, then in steps of 9 percent."""
    large = 64 + np.round(8 * np.log2(np.maximum(counts, 64) / 64))
    return np.where(counts <= 64, counts, np.minimum(large, 255)).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes <= 64, codes, 64 * 2.0 ** ((codes.astype(np.float64) - 64) / 8))


def _tokenised_blocks(documents: DataFrame, training: Column) -> DataFrame:
    """One row per block of documents: distinct words as hashes, and texts as word numbers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            texts = []
            for text in batch.column(1).to_pylist():
                words = (text or "").encode().lower().split()
                texts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
                texts.append(np.array([END]))
            sizes = np.array([len(t) + 1 for t in texts[::2]], np.int32)
            words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
            trains = np.array(batch.column(2).to_pylist(), bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + number]), pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                 *(pa.array([a.tobytes()], pa.binary()) for a in (trains, sizes, words, tokens.astype(np.uint32)))],
                ["block", "doc_ids", "trains", "sizes", "words", "tokens"])

    return documents.select("doc_id", "text", training.alias("training")).mapInArrow(
        read, "block long, doc_ids array<long>, trains binary, sizes binary, words binary, tokens binary")


class Block:
    """The distinct words and pairs of a block, and where its tokens have them."""

    def __init__(self, row: dict, owner_bits: int):
        self.sizes = np.frombuffer(row["sizes"], np.int32)
        self.words, self.tokens = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["tokens"], np.uint32)
        self.trains = np.repeat(np.frombuffer(row["trains"], bool), self.sizes)
        # The end of a text comes last in it, so the token before a text's first is an end too.
        self.before = np.roll(self.tokens, 1)
        self.before[:1] = np.searchsorted(self.words, END)
        pairs, pair_of = np.unique((self.before.astype(np.uint64) << np.uint64(32)) | self.tokens, return_inverse=True)
        parents, children = (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)
        # Followers of a frequent word are spread over all owners.
        spread = np.uint64(0x9E3779B97F4A7C15)
        owners = ((self.words[parents] * spread) ^ self.words[children]) * spread >> np.uint64(64 - owner_bits)
        order = np.argsort(owners, kind="stable")
        self.pair_owners, self.parents, self.children = owners[order], parents[order], children[order]
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        self.pair_of = place[pair_of]
        self.word_owners = self.words >> np.uint64(64 - owner_bits)
        self.word_keys = (self.words << np.uint64(owner_bits)) >> np.uint64(64 - KEY_BITS)

    def counts(self, places: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(places[self.trains], minlength=n).astype(np.uint32)


    def pair_keys(self, start: int, end: int) -> tuple[bytes, bytes]:
        """Hashes of the parents of some pairs, and the pairs as (number of the parent, child code)."""
        parents = self.parents[start:end]
        new = np.r_[True, parents[1:] != parents[:-1]]
        hashes = self.words[parents[new]] >> np.uint64(64 - HASH_BITS)
        codes = (self.words[self.children[start:end]] >> np.uint64(64 - CHILD_BITS)).astype(np.int64)
        keys = ((np.cumsum(new) - 1) << CHILD_BITS) | codes
        return golomb_encode(hashes, HASH_BITS), golomb_encode(keys, CHILD_BITS + len(hashes).bit_length())


def _questions(blocks: DataFrame, owner_bits: int) -> DataFrame:
    """(owner, block, level, parents, keys, counts): coded keys of each block and their training counts."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, owner_bits)
                for level, owned, places in ((1, block.word_owners, block.tokens), (2, block.pair_owners, block.pair_of)):
                    counts = block.counts(places, len(owned))
                    owners, starts = np.unique(owned, return_index=True)
                    parts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(owned)]))
                    coded = ([(None, golomb_encode(block.word_keys[a:b], KEY_BITS)) for a, b in parts] if level == 1
                             else [block.pair_keys(a, b) for a, b in parts])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(owners.astype(np.int64)), pa.array(np.full(len(owners), row["block"])),
                         pa.array(np.full(len(owners), level, np.int32)),
                         *(pa.array(x, pa.binary()) for x in zip(*coded)),
                         pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary())],
                        ["owner", "block", "level", "parents", "keys", "counts"])

    return blocks.select("block", "trains", "sizes", "words", "tokens").mapInArrow(
        ask, "owner long, block long, level int, parents binary, keys binary, counts binary")


def _numbered(asked: list[np.ndarray], parents: pd.Series) -> int:
    """Replace each block's numbers of parents with common ones, and return how many parents there are."""
    hashes = [golomb_decode(p) for p in parents]
    distinct = np.unique(np.concatenate(hashes))
    for i, own in enumerate(hashes):
        asked[i] = (np.searchsorted(distinct, own)[asked[i] >> CHILD_BITS] << CHILD_BITS) | (asked[i] & _CHILD_MASK)
    return len(distinct)


def _answer(questions: pd.DataFrame, width: type = np.uint64) -> pd.DataFrame:
    """Add up the counts of one owner's keys in a trie level and answer every block.

    Word counts are answered as numbers of type ``width``.

    One more row, without a block, has the sums for the whole corpus: tokens and
    distinct words.
    """
    asked = [golomb_decode(keys) for keys in questions["keys"]]
    words = questions["level"].iloc[0] == 1
    n_parents = 1 << PARENT_BITS if words else _numbered(asked, questions["parents"])
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    added = np.concatenate([np.frombuffer(c, np.uint32) for c in questions["counts"]])
    totals = np.bincount(place, weights=added).astype(np.int64)
    del place, added
    seen = totals > 0
    level, counts = TrieLevel(keys[seen], n_parents), totals[seen]
    values = np.append(counts if words else quantise(counts), 0).astype(width if words else np.uint8)
    answers = [values[level.find(a)].tobytes() for a in asked]   # -1 is the zero at the end
    out = questions[["owner", "block", "level"]].assign(values=answers, tokens=0, distinct=0)
    if words:
        out = pd.concat([out, pd.DataFrame({"owner": [questions["owner"].iloc[0]], "block": [None], "level": [1],
                                            "values": [b""], "tokens": [counts.sum()], "distinct": [len(counts)]})])
    return out.astype({"block": "Int64"})


def score_texts(documents: DataFrame, training: Column, weight: float = 2.0) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that ``training`` selects.

    Tokens are a text's words, A-Z in lower case, and one end. Result: doc_id,
    n_tokens, n_known (tokens that occur in training texts), train_tokens,
    base_score (each word by itself, counts plus one) and score (each word after
    the one before it). A null text counts as empty, which has one token, its end.
    Every row gets a result, also if ids are null or repeated; a null ``training``
    means no. Without training texts all tokens are unknown and equally likely.
    """
    blocks = saved(_tokenised_blocks(documents, F.coalesce(training, F.lit(False))), "token-blocks")
    tokens = blocks.agg(F.sum(F.length("tokens") / 4)).first()[0] or 0
    owner_bits = max(2, ceil(log2(max(1, tokens / OWNER_TOKENS))))
    width = np.uint32 if tokens < 1 << 32 else np.uint64   # no word is counted more often than there are tokens
    answers = saved(_questions(blocks, owner_bits).groupBy("owner", "level").applyInPandas(
        lambda questions: _answer(questions, width), "owner long, block long, level int, values binary, tokens long, distinct long"), "trie-answers")
    known, distinct = answers.agg(F.sum("tokens"), F.sum("distinct")).first()
    known, distinct = known or 0, distinct or 0
    replies = (answers.where(F.col("block").isNotNull()).groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("level", "owner", "values"))).alias("replies")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, owner_bits)
                counts = np.frombuffer(b"".join(r["values"] for r in row["replies"] if r["level"] == 1), width)
                pairs = restore(np.frombuffer(b"".join(r["values"] for r in row["replies"] if r["level"] == 2), np.uint8))
                count = counts[block.tokens].astype(np.float64)
                alone = (count + 1) / (known + distinct + 1)
                first = counts[block.before].astype(np.float64)
                after = (np.minimum(pairs[block.pair_of], first) + weight * alone) / (first + weight)
                starts = np.cumsum(block.sizes) - block.sizes
                sums = [np.add.reduceat(x, starts) for x in (np.log10(alone), np.log10(after), (count > 0).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(block.sizes.astype(np.int64)), pa.array(sums[2]),
                     pa.array(np.full(len(starts), known, np.int64)), pa.array(sums[0]), pa.array(sums[1])],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.join(replies, "block").select(*blocks.columns, "replies").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
