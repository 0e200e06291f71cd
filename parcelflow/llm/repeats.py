"""A filter of the 64-bit hashes that occur at least twice in a table.

Two Bloom filters see every hash: the first remembers hashes seen once, the
second those that met the first one again. The second is what remains: it holds
every repeated hash and few others. Callers use it to let only suspected repeats
into a shuffle and confirm them exactly afterwards. The filters are built in slices
whose number grows with the table, so that they let through as little of a large
table as of a small one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.tables import saved
from parcelflow.session import is_local, local_path

SLICE_SIZE_BITS = 21         # 2 million positions of each filter while a slice is built
SLICE_HASHES = 1 << 17       # hashes in a slice, at most about; sixteen positions each
LEAST_SLICE_BITS = 6
MOST_FILLED = 0.2            # a finished slice shrinks while no more of its positions are taken
SENT_BYTES = 32 << 20        # a larger filter is read from the shared folder by the tasks
_SLICE_MASK = np.uint64((1 << SLICE_SIZE_BITS) - 1)


def positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each hash inside its slice."""
    return ((hashes & _SLICE_MASK).astype(np.int64),
            ((hashes >> np.uint64(SLICE_SIZE_BITS)) & _SLICE_MASK).astype(np.int64))


def slice_bits(hashes: int) -> int:
    """How many leading bits of a hash number its slice, for so many hashes."""
    return max(LEAST_SLICE_BITS, (-(-hashes // SLICE_HASHES) - 1).bit_length())


def _slice_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _at_most_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop further copies of a hash from each batch, so that no slice gets too many of one."""
    for batch in batches:
        values, counts = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(values, np.minimum(counts, 2)))], ["hash"])


def packed(twice: np.ndarray) -> bytes:
    """The bits of a finished slice, its halves laid over each other while few are taken."""
    taken = np.count_nonzero(twice)
    while len(twice) > 8 and taken <= MOST_FILLED * len(twice) / 2:
        twice = twice[:len(twice) // 2] | twice[len(twice) // 2:]
    return np.packbits(twice).tobytes()


class SliceBuilder:
    """Both filters of one slice."""

    def __init__(self):
        self._once = np.zeros(1 << SLICE_SIZE_BITS, bool)
        self.twice = np.zeros(1 << SLICE_SIZE_BITS, bool)

    def add(self, hashes: np.ndarray) -> None:
        distinct, counts = np.unique(hashes, return_counts=True)
        first, second = positions(distinct)
        again = (counts > 1) | (self._once[first] & self._once[second])
        for place in (first, second):
            self.twice[place[again]] = True
            self._once[place] = True


def _build_slices(bits: int):
    """Run the filters over rows sorted by slice; one packed filter per slice with repeats."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, slice_ = -1, None

        def finished() -> list[pa.RecordBatch]:
            if slice_ is None or not slice_.twice.any():
                return []
            return [pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([packed(slice_.twice)])],
                                               ["slice", "bits"])]

        for batch in batches:
            hashes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            slices = _slice_of(hashes, bits)
            starts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]]) if len(slices) else []
            for start, end in zip(starts, [*starts[1:], len(slices)]):
                if slices[start] != current:
                    yield from finished()
                    current, slice_ = int(slices[start]), SliceBuilder()
                slice_.add(hashes[start:end])
        yield from finished()

    return build


class RepeatFilter:
    """Answers whether hashes may be repeated; never misses one that is."""

    def __init__(self, bits: int, slices: dict[int, bytes]):
        self._bits = bits
        self._mask = np.full(1 << bits, -1)                      # positions of a slice, less one
        self._start = np.zeros(1 << bits, np.int64)
        at = 1                                                   # slices without repeats share an empty byte
        for number, content in slices.items():
            self._mask[number], self._start[number] = len(content) * 8 - 1, at
            at += len(content)
        self._mask[self._mask < 0] = 0
        self._data = np.frombuffer(b"".join([b"\0", *slices.values()]), np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        rows = _slice_of(hashes, self._bits)
        for place in positions(hashes):
            place &= self._mask[rows]
            found &= (self._data[self._start[rows] + (place >> 3)] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
        return found


@lru_cache(1)
def _read_filter(bits: int, path: str) -> RepeatFilter:
    """A filter from the shared folder, kept by a Python worker from task to task."""
    system, folder = fs.FileSystem.from_uri(local_path(path) if is_local(path) else path.replace("s3a:", "s3:", 1))
    table = pyarrow.dataset.dataset(folder, format="parquet", filesystem=system).to_table()
    return RepeatFilter(bits, dict(zip(table["slice"].to_pylist(), table["bits"].to_pylist())))


class SharedRepeatFilter:
    """A filter that is too large to be sent with the tasks."""

    def __init__(self, bits: int, path: str):
        self._bits, self._path = bits, path

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return _read_filter(self._bits, self._path)(hashes)


def repeat_filter(hashes: DataFrame) -> RepeatFilter | SharedRepeatFilter:
    """Build the filter from a table with one long column of well-mixed hashes.

    The driver receives it only up to ``SENT_BYTES``. It takes about one byte per
    repeated hash and a quarter of a bit per other one.
    """
    few = saved(hashes.select(F.col(hashes.columns[0]).alias("hash")).mapInArrow(_at_most_twice, "hash long"), "hashes")
    bits = slice_bits(few.count())
    number = F.shiftrightunsigned("hash", 64 - bits)
    slices = saved(few.repartition(number).sortWithinPartitions(number)
                   .mapInArrow(_build_slices(bits), "slice int, bits binary"), "repeat-filter")
    if (slices.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) > SENT_BYTES:
        return SharedRepeatFilter(bits, slices.inputFiles()[0].rpartition("/")[0])
    return RepeatFilter(bits, {row["slice"]: bytes(row["bits"]) for row in slices.collect()})
