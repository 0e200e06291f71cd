"""Documents that contain benchmark passages, also with other numbers or names.

Numbers, units after a number and capitalised words are replaced with typed
placeholders. Windows of five words of the templates that result are joined by
hash with those of the benchmark. A copy that merely changes a question's
parameters changes them consistently, so along each alignment of a document with
an item, the original values in the slots must map one to one; windows of
alignments where they don't are set aside.

Plain copies are found by their lower-cased words as they are, also in windows of
five, or all words of an item that has fewer. So items that are short, or made up
of numbers and capitalised words, are found too, and copies in other letter case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.tables import saved

WINDOW = 5            # words
MIN_LITERALS = 2      # a window of placeholders alone says nothing
FILTER_BITS = 23      # size of the bit table that tells which windows a benchmark may have: 1 MB packed

# Numbers, words (any non-ASCII letter counts as one) and a few unit signs, in UTF-8.
_TOKEN = re.compile(rb"\d+(?:[.,]\d+)*|[A-Za-z_\x80-\xff][\w\x80-\xff]*|[%$]")
UNITS = (b"%", b"$", b"mm", b"cm", b"m", b"km", b"mg", b"g", b"kg", b"t", b"ml", b"l", b"s", b"min", b"h",
         b"inches", b"feet", b"miles", b"pounds", b"ounces", b"metres", b"meters", b"grams", b"litres",
         b"liters", b"seconds", b"minutes", b"hours", b"days", b"weeks", b"months", b"years", b"dollars",
         b"euros", b"cents", b"degrees", b"percent")
_UNIT_HASHES = np.array([crc32(u) for u in UNITS], np.uint64)
NUMBER, UNIT, NAME = np.uint64(1 << 32), np.uint64(2 << 32), np.uint64(3 << 32)


def template(text: str | None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Lower-cased words of a text, their hashes, and these with placeholders for numbers, units and names."""
    found = _TOKEN.findall((text or "").encode())
    words = b"\n".join(found).decode().lower().encode().split(b"\n") if found else []
    plain = np.fromiter(map(crc32, words), np.uint64, len(words))
    first = np.frombuffer(b"".join([w[:1] for w in found]), np.uint8)
    number = (first >= 48) & (first <= 57)
    unit = np.isin(plain, _UNIT_HASHES) & np.r_[False, number[:-1]] if len(words) else number
    codes = plain.copy()
    codes[(first >= 65) & (first <= 90)] = NAME
    codes[unit] = UNIT
    codes[number] = NUMBER
    return words, plain, codes


def _mixed(codes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """64-bit hashes of all windows of ``size`` words."""
    n = max(0, len(codes) - size + 1)
    mixed = np.full(n, seed, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of a template's windows that have enough literal words."""
    mixed = _mixed(codes, WINDOW, 0)
    literals = np.r_[0, np.cumsum(codes < NUMBER)]
    starts = np.flatnonzero(literals[WINDOW:] - literals[:-WINDOW] >= MIN_LITERALS)
    return starts, mixed[starts]


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _windows(rows: DataFrame, known: bytes | None = None, sizes: tuple[int, ...] = ()) -> DataFrame:
    """(id, plain, at, window, slots) of all windows, or of those whose place is set in ``known``.

    ``plain`` is 0 for template windows. They have their start ``at`` and the words
    behind their placeholders, ``slots``. For windows of plain words it is their
    number of words: one of ``sizes``, or by default what suits the text as an item.
    Each of them comes once per text.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if known is None else np.unpackbits(np.frombuffer(known, np.uint8)).astype(bool)

        def possible(window: np.ndarray) -> np.ndarray:
            return np.ones(len(window), bool) if table is None else table[_places(window)]

        for batch in batches:
            ids, plains, starts, hashes, slots = [], [], [], [], []
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, plain, codes = template(text)
                at, window = windows(codes)
                found = possible(window)
                at, window = at[found], window[found]
                ids += [number] * len(at)
                plains += [0] * len(at)
                starts += at.tolist()
                hashes.append(window)
                slots += [[words[i] for i in range(a, a + WINDOW) if codes[i] >= NUMBER] for a in at.tolist()]
                for size in sizes or [min(WINDOW, len(words))] * bool(words):
                    window = _mixed(plain, size, size)
                    window = np.unique(window[possible(window)])
                    ids += [number] * len(window)
                    plains += [size] * len(window)
                    starts += [None] * len(window)
                    hashes.append(window)
                    slots += [None] * len(window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(plains, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(np.concatenate(hashes or [[]]).astype(np.uint64).view(np.int64)),
                 pa.array(slots, pa.list_(pa.binary()))], ["id", "plain", "at", "window", "slots"])

    return rows.mapInArrow(read, "id long, plain int, at long, window long, slots array<binary>")


def _window_table(item_windows: DataFrame) -> bytes:
    """A bit for each place a benchmark window hashes to; built from distinct places, 2^23 at most."""
    places = (item_windows.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("place"))
              .distinct())
    table = np.zeros(1 << FILTER_BITS, bool)
    for rows in places.select(F.col("place").bitwiseAND(1023).alias("part"), "place").groupBy("part").agg(
            F.collect_set("place").alias("places")).toLocalIterator():
        table[rows["places"]] = True
    return np.packbits(table).tobytes()


def _consistent(matches: DataFrame, min_share: float) -> DataFrame:
    """Alignments whose slots don't contradict each other, as (doc_id, item_id, shift)."""
    alignment = ["doc_id", "item_id", "shift"]
    pairs = (matches.select(*alignment, F.explode_outer(F.arrays_zip(
        F.col("item_slots").alias("a"), F.col("slots").alias("b"))).alias("pair"))
        .select(*alignment, F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))
        .groupBy(*alignment, "a", "b").agg(F.count(F.lit(1)).alias("n")))
    def most(side: str):
        return F.row_number().over(
            Window.partitionBy(*alignment, side).orderBy(F.desc("n"), "a", "b")) == 1

    return (pairs.select(*alignment, "n", most("a").alias("for_a"), most("b").alias("for_b"))
            .groupBy(*alignment).agg(
                F.sum(F.when(F.col("for_a"), F.col("n"))).alias("a"),
                F.sum(F.when(F.col("for_b"), F.col("n"))).alias("b"), F.sum("n").alias("n"))
            .where(F.least("a", "b") >= min_share * F.col("n")).select(*alignment))


def contaminated(documents: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share): documents that hold at least ``min_share`` of an item.

    ``share`` is the part of the item's windows found in the document: of its
    template windows along alignments with consistent slots, or of its windows of
    plain words, whichever is more. An item of fewer than five words is found where
    all of them stand in a row. Null texts count as empty, and texts without words
    match nothing. Rows without an id are left out; rows that share an id count as
    one text.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").alias("id"), "text")
    item_windows = saved(_windows(items).select(F.col("id").alias("item_id"), "plain", F.col("at").alias("item_at"),
                                                "window", F.col("slots").alias("item_slots")), "benchmark-windows")
    sizes = tuple(r["plain"] for r in item_windows.where("plain > 0").select("plain").distinct().collect()) or (WINDOW,)
    kind = (F.col("plain") > 0).alias("is_plain")
    totals = item_windows.groupBy("item_id", kind).agg(F.count_distinct("window").alias("windows"))
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    found = saved(_windows(texts, _window_table(item_windows), sizes).withColumnRenamed("id", "doc_id"), "found-windows")
    matches = found.join(item_windows, ["window", "plain"]).withColumn("shift", F.col("at") - F.col("item_at"))
    templates = matches.where("plain = 0")
    sound = templates.join(_consistent(templates, min_share), ["doc_id", "item_id", "shift"], "left_semi")
    columns = ["doc_id", "item_id", kind, "window"]
    return (sound.select(*columns).unionByName(matches.where("plain > 0").select(*columns))
            .groupBy("doc_id", "item_id", "is_plain").agg(F.count_distinct("window").alias("found"))
            .join(totals, ["item_id", "is_plain"])
            .groupBy("doc_id", "item_id").agg(F.max(F.col("found") / F.col("windows")).alias("share"))
            .where(F.col("share") >= min_share).select("doc_id", "item_id", "share"))
