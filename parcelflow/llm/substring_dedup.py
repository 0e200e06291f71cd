"""Removal of long byte strings that occur more than once in a corpus.

Any two equal strings of the given length have the same anchor: the place in
them where a hash of a short piece is smallest. So only the surroundings of
anchors that repeat have to be compared, and only with each other.

The surroundings of an anchor are compared as a collection of aligned texts.
Their sorted order is built column by column, from right to left: each round puts
one more symbol in front of every text's suffix, re-sorts the order by these
symbols (the collection's Burrows-Wheeler transform), and updates the length of
the prefix that each suffix shares with its neighbour. A suffix that shares enough
marks a repeated string.

An anchor at the edge of a passage that very many texts hold has too many different
surroundings for one task. Their strings are dealt out one by one and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.repeats import RepeatFilter, repeat_filter
from parcelflow.llm.tables import saved

PIECE = 40                 # bytes hashed to choose anchors
SEGMENT = 1 << 19          # bytes handled at once within a text
CHUNK_ROWS = 20_000        # surroundings sorted at once, about; an anchor with more has its strings counted
ADDED = ("n_bytes", "n_removed", "n_spans")
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(SEGMENT + 4096, _STEP, np.uint64)])
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(SEGMENT + 4096, pow(_STEP, -1, 1 << 64), np.uint64)])
_PLACE = np.uint64((1 << 20) - 1)


class Anchors:
    """Anchors of all strings of ``length`` bytes in some texts.

    Per anchor: its hash ``codes``, the number of its text ``texts``, the first
    start ``firsts`` and the number ``counts`` of the strings it belongs to, and how
    far behind the first start it lies, ``before``. A string's anchor depends on its
    bytes alone.
    """

    def __init__(self, texts: list[bytes], length: int):
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        inside = np.ones(len(data), bool)      # strings that don't run into the next text
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            inside[max(start, end - length + 1):end] = False
        parts = [_segment_anchors(data[start:start + SEGMENT + length - 1], inside[start:], length, start)
                 for start in range(0, len(data) - length + 1, SEGMENT)]
        self.codes, places, firsts, self.counts = (
            (np.concatenate(part) for part in zip(*parts)) if parts
            else (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))))
        self.texts = np.searchsorted(ends, firsts, "right")
        self.before = places - firsts
        self.firsts = firsts - np.r_[0, ends][self.texts]

    def keep(self, chosen: np.ndarray) -> None:
        for name, values in vars(self).items():
            setattr(self, name, values[chosen])


def _segment_anchors(data: np.ndarray, inside: np.ndarray, length: int, offset: int):
    sums = np.r_[np.uint64(0), np.cumsum(_CODES[data] * _POWERS[:len(data)])]
    pieces = (sums[PIECE:] - sums[:-PIECE]) * _INVERSES[:len(data) - PIECE + 1]
    pieces ^= pieces >> np.uint64(32)
    pieces *= np.uint64(0xD6E8FEB86659FD93)
    pieces ^= pieces >> np.uint64(32)
    # The place breaks ties, so the leftmost of equal pieces wins.
    least = (pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64)
    width, reach = length - PIECE + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    places, inside = (least & _PLACE).astype(np.int64), inside[:len(least)]
    first = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (inside[1:] != inside[:-1])])
    counts = np.diff(np.r_[first, len(places)])
    first, counts = first[inside[first]], counts[inside[first]]
    at = places[first]
    # Anchors have the smallest hashes; spread them again for those who deal them out.
    codes = pieces[at] * np.uint64(_STEP)
    return codes ^ (codes >> np.uint64(32)), at + offset, first + offset, counts


def _anchored(texts: DataFrame, length: int, write, schema: str, chosen: RepeatFilter | None = None) -> DataFrame:
    """Apply ``write`` (rows, texts, anchors) to parts of ``texts`` (row, text)."""
    names = [column.split()[0] for column in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                data = [t.encode() for t in part.column(1).to_pylist()]
                found = Anchors(data, length)
                if chosen:
                    found.keep(chosen(found.codes))
                rows = part.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in write(rows, data, found)], names)

    return texts.select("row", "text").mapInArrow(read, schema)


def _around(data: list[bytes], found: Anchors, length: int) -> list[bytes]:
    """The bytes of all strings of each anchor."""
    ends = found.firsts + found.counts + length - 1
    return [data[t][a:b] for t, a, b in zip(found.texts.tolist(), found.firsts.tolist(), ends.tolist())]


def _keys(around: list[bytes], found: Anchors) -> np.ndarray:
    codes = np.fromiter(map(xxhash.xxh64_intdigest, around), np.uint64, len(around))
    return (codes + found.before.astype(np.uint64) * np.uint64(_STEP)).view(np.int64)


def repeated_starts(group: np.ndarray, before: np.ndarray, texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes another text of its group has too.

    Texts are aligned at ``before``; rows are sorted by group.
    """
    n, reach = len(texts), length - PIECE
    width = reach + length
    # One row per column of the alignment; the anchor is in column ``reach``.
    grid = np.frombuffer(b"".join((b"\0" * (reach - b) + t).ljust(width, b"\0") for b, t in zip(before.tolist(), texts)),
                         np.uint8).reshape(n, width).T.copy()
    left = reach - before
    right = left + np.fromiter(map(len, texts), np.int64, n)
    order, shared = np.arange(n), np.zeros(n + 1, np.int32)
    marks = np.zeros((reach + 1, n), bool)
    base = np.cumsum(np.r_[0, group[1:] != group[:-1]]) * 257
    for column in range(width - 1, -1, -1):
        active = (column >= left[order]) & (column < right[order])
        symbols = base[order] + np.where(active, grid[column, order].astype(np.int64) + 1, 0)
        moved = np.argsort(symbols, kind="stable")
        symbols, active = symbols[moved], active[moved]
        # A suffix shares with its new neighbour what all suffixes between them shared.
        pair = np.flatnonzero((symbols[1:] == symbols[:-1]) & active[1:])
        fresh = np.zeros(n + 1, np.int32)
        if len(pair):
            ends = np.empty(2 * len(pair), np.int64)
            ends[0::2], ends[1::2] = moved[pair] + 1, moved[pair + 1] + 1
            fresh[pair + 1] = np.minimum.reduceat(shared, ends)[0::2] + 1
        order, shared = order[moved], fresh
        if column <= reach:
            enough = shared >= length
            marks[column, order[enough[:-1] | enough[1:]]] = True
    return [marks[a:b - length + 1, i] for i, (a, b) in enumerate(zip(left.tolist(), right.tolist()))]


def _compare(length: int):
    def finish(table: pa.Table) -> pa.RecordBatch:
        """Marks of surroundings that occur once but share strings with others of their anchor."""
        anchor, copies = table.column("anchor").to_numpy(), table.column("copies").to_numpy()
        alone = np.r_[True, anchor[1:] != anchor[:-1]] & np.r_[anchor[1:] != anchor[:-1], True]
        table, copies = table.filter(~alone), copies[~alone]
        marks = repeated_starts(table.column("anchor").to_numpy(), table.column("before").to_numpy(),
                                table.column("around").to_pylist(), length) if len(table) else []
        kept = [i for i, m in enumerate(marks) if copies[i] == 1 and m.any()]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(table.column(c).to_numpy()[kept]) for c in ("anchor", "key")),
             pa.array([np.packbits(marks[i]).tobytes() for i in kept], pa.binary())], ["anchor", "key", "marks"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                table = pa.Table.from_batches(waiting)
                anchor = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))   # the last group may go on
                if cut:
                    yield finish(table.slice(0, cut))
                    waiting = table.slice(cut).to_batches()
                    rows -= cut
        if rows:
            yield finish(pa.Table.from_batches(waiting))

    return compare


def _counted(surroundings: DataFrame, length: int) -> DataFrame:
    """The marks that ``_compare`` gives, for anchors with any number of surroundings.

    Equal strings have equal 128-bit hashes, which are counted before and after an
    exchange, so neither a frequent anchor nor a frequent string fills a task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                around = part.column("around").to_pylist()
                sizes = [len(a) - length + 1 for a in around]
                row = np.repeat(np.arange(len(around)), sizes)
                strings = [xxhash.xxh3_128_digest(a[i:i + length]) for a, n in zip(around, sizes) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(row)) for c in ("anchor", "key", "copies")),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
                     pa.array(strings, pa.binary())], ["anchor", "key", "copies", "at", "string"])

    @F.pandas_udf("binary")
    def packed(starts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(np.bincount(s).astype(bool)).tobytes() for s in starts])

    strings = surroundings.mapInArrow(read, "anchor long, key long, copies long, at int, string binary")
    repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return (strings.where("copies = 1").join(repeated, "string").groupBy("anchor", "key")
            .agg(F.collect_list("at").alias("starts")).select("anchor", "key", packed("starts").alias("marks")))


def _strip(text: str | None, found: list | None, length: int) -> tuple[bytes, int, int, int]:
    data = (text or "").encode()
    if not found:
        return data, len(data), 0, 0
    edges = np.zeros(len(data) + 1, np.int64)
    for first, count, marks in found:
        if marks is None:       # all of its strings are repeated
            edges[first] += 1
            edges[first + count + length - 1] -= 1
        else:
            starts = first + np.flatnonzero(np.unpackbits(np.frombuffer(marks, np.uint8)))
            edges[starts] += 1
            edges[starts + length] -= 1
    removed = np.cumsum(edges[:-1]) > 0
    spans = int(np.count_nonzero(removed[1:] & ~removed[:-1]) + removed[0])
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), len(data), int(removed.sum()), spans


def drop_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with repeated strings cut out, as bytes in ``kept``, and three counts.

    Removed is each UTF-8 byte covered by a string of ``length`` bytes that also
    starts anywhere else, in the same text or another; overlaps count. Added
    columns, which replace input columns of these names: ``kept`` (the remaining
    bytes; a cut may fall inside a character), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs of removed bytes). A null text counts as empty. Every row is
    a text of its own, also if ids are null or repeated.
    """
    if length < 2 * PIECE:
        raise ValueError(f"strings must have at least {2 * PIECE} bytes")
    documents = documents.drop("kept", *ADDED)
    # Rows with the same id and text lose the same bytes, so they may share a key.
    keyed = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = keyed.where(F.octet_length("text") >= length).select(F.col("_row").alias("row"), "text")
    hashes = _anchored(texts, length, lambda rows, data, found: [found.codes.view(np.int64)], "hash long")
    # Surroundings that occur twice are repeated as a whole; a hash of them is enough to tell.
    suspects = saved(_anchored(
        texts, length, lambda rows, data, found: [rows[found.texts], found.firsts.astype(np.int32),
                                                  found.counts.astype(np.int32), found.codes.view(np.int64),
                                                  _keys(_around(data, found, length), found)],
        "row long, first int, count int, anchor long, key long", repeat_filter(hashes)), "repeated-anchors")
    copies = saved(suspects.groupBy("anchor", "key").agg(F.count(F.lit(1)).alias("copies")), "anchor-copies")
    # Where an anchor has different surroundings, their bytes are compared.
    differing = _anchored(
        texts, length, lambda rows, data, found: [found.codes.view(np.int64), found.before.astype(np.int32),
                                                  _keys(around := _around(data, found, length), found),
                                                  pa.array(around, pa.binary())],
        "anchor long, before int, key long, around binary", repeat_filter(copies.select("anchor")))
    crowded = saved(copies.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CHUNK_ROWS)
                    .select("anchor"), "crowded-anchors")
    any_crowded = not crowded.isEmpty()

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.groupBy("anchor", "before", "key", "around").agg(F.count(F.lit(1)).alias("copies"))

    marks = (distinct(differing.join(crowded, "anchor", "left_anti") if any_crowded else differing)
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(length), "anchor long, key long, marks binary"))
    if any_crowded:
        surroundings = saved(distinct(differing.join(crowded, "anchor", "left_semi")), "crowded-surroundings")
        marks = marks.unionByName(_counted(surroundings, length))
    repeated = (copies.join(marks, ["anchor", "key"], "left")
                .where((F.col("copies") > 1) | F.col("marks").isNotNull()).drop("copies"))
    found = (suspects.join(repeated, ["anchor", "key"]).groupBy("row")
             .agg(F.collect_list(F.struct("first", "count", "marks")).alias("_found")))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def strip(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [_strip(t, None if f is None else [(x["first"], x["count"], x["marks"]) for x in f], length)
                for t, f in zip(text, found)]
        return pd.DataFrame(rows, columns=["kept", *ADDED])

    return (keyed.join(found, F.col("_row") == F.col("row"), "left").withColumn("_stripped", strip("text", "_found"))
            .select(*documents.columns, *(F.col(f"_stripped.{c}") for c in ("kept", *ADDED))))
