"""Exact duplicates, ignoring white space, by exchanging compressed fingerprints.

Documents are digested in blocks. Each block sends the distinct fingerprints of
its texts, sorted and Golomb-coded, to the owners of their value ranges, and an
owner answers with a bitmap of those that other blocks sent too. Only texts whose
fingerprint occurs again are shuffled, to be compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.golomb import golomb_decode, golomb_encode
from parcelflow.llm.tables import saved

BLANKS = " \t\n\x0b\x0c\r"
FINGERPRINT_BITS = 48
OWNER_ROWS = 100_000      # fingerprints sent to one owner, about
_BLOCK = "block long, digests binary, doc_ids array<long>, chars array<int>"


def _digested_blocks(documents: DataFrame) -> DataFrame:
    """One row per block of documents: their digests, ids and lengths."""
    digests = documents.select("doc_id", F.length("text").cast("int").alias("chars"),
                               F.unhex(F.sha2(F.translate("text", BLANKS, ""), 256)).alias("digest"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + number]), pa.array([b"".join(batch.column(2).to_pylist())], pa.binary()),
                 pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                 pa.array([batch.column(1).to_pylist()], pa.list_(pa.int32()))],
                ["block", "digests", "doc_ids", "chars"])

    return digests.mapInArrow(pack, _BLOCK)


def _fingerprints(digests: bytes) -> np.ndarray:
    leading = np.frombuffer(digests, np.uint8).reshape(-1, 32)[:, :8].copy().view(">u8").ravel()
    return (leading.astype(np.uint64) >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)


def _messages(blocks: DataFrame, owner_bits: int) -> DataFrame:
    """(owner, block, sent): coded fingerprints of each block for each owner."""
    width = FINGERPRINT_BITS - owner_bits

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, digests in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                distinct = np.unique(_fingerprints(digests))
                owners, starts = np.unique(distinct >> width, return_index=True)
                parts = np.split(distinct & ((1 << width) - 1), starts[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners), pa.array(np.full(len(owners), block)),
                     pa.array([golomb_encode(part, width) for part in parts], pa.binary())],
                    ["owner", "block", "sent"])

    return blocks.select("block", "digests").mapInArrow(send, "owner long, block long, sent binary")


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """Tell each sender which of its fingerprints others sent too."""
    received = [golomb_decode(sent) for sent in messages["sent"]]
    distinct, place, counts = np.unique(np.concatenate(received), return_inverse=True, return_counts=True)
    again = np.split(counts[place] > 1, np.cumsum([len(r) for r in received])[:-1])
    return pd.DataFrame({"owner": messages["owner"], "block": messages["block"],
                         "again": [np.packbits(a).tobytes() for a in again]})


def _marked(blocks: DataFrame, answers: DataFrame, owner_bits: int) -> DataFrame:
    """(doc_id, chars, digest, suspect) of every document."""
    width = FINGERPRINT_BITS - owner_bits
    replies = answers.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("owner", "again"))).alias("replies"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                prints = _fingerprints(row["digests"])
                distinct, place, counts = np.unique(prints, return_inverse=True, return_counts=True)
                sizes = np.unique(distinct >> width, return_counts=True)[1]
                again = np.concatenate([np.unpackbits(np.frombuffer(r["again"], np.uint8), count=n)
                                        for r, n in zip(row["replies"], sizes)])
                digests = [row["digests"][i:i + 32] for i in range(0, len(row["digests"]), 32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["chars"], pa.int32()),
                     pa.array(digests, pa.binary()), pa.array((again.astype(bool) | (counts > 1))[place])],
                    ["doc_id", "chars", "digest", "suspect"])

    return (blocks.join(replies, "block").select(*blocks.columns, "replies")
            .mapInArrow(mark, "doc_id long, chars int, digest binary, suspect boolean"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``documents``.

    Texts are equal if they are identical without white space (space, tab, line
    feed, vertical tab, form feed, carriage return); a null text counts as empty.
    Of equal texts the longest original stays, then the one with the smallest
    ``doc_id``; rows with an id go before rows without. ``text_sha256`` is the
    digest of the text without white space. Rows that share the id that stays
    are all marked as kept.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = saved(_digested_blocks(texts), "digest-blocks")
    rows = blocks.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    owner_bits = max(4, ceil(log2(max(1, rows / OWNER_ROWS))))
    answers = (_messages(blocks, owner_bits).groupBy("owner")
               .applyInPandas(_answer, "owner long, block long, again binary"))
    marked = saved(_marked(blocks, answers, owner_bits), "marked-digests")

    suspects = marked.where("suspect").select("digest").distinct()
    bare = F.translate("text", BLANKS, "")
    groups = (texts.select("doc_id", F.length("text").alias("chars"), bare.alias("bare"),
                           F.unhex(F.sha2(bare, 256)).alias("digest"))
              .join(suspects, "digest", "left_semi")
              .groupBy("digest", "bare")      # equal bytes, not just equal digests
              .agg(F.max(F.struct("chars", (-F.col("doc_id")).alias("rank"))).alias("best"),
                   F.count(F.lit(1)).alias("group_size"))
              .select("digest", (-F.col("best.rank")).alias("keep_id"), "group_size"))
    return (marked.join(groups, "digest", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.lower(F.hex("digest")).alias("text_sha256"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
