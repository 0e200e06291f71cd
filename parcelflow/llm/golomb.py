"""Compact exchange of sorted numbers: gaps in a Golomb code."""

from __future__ import annotations

from math import log2

import numpy as np


def golomb_encode(values: np.ndarray, width: int) -> bytes:
    """Sorted distinct values below 2**width as coded gaps.

    The quotients of the gaps come first, in unary, then all remainders, so that
    both parts can be read without stepping from value to value.
    """
    gaps = np.diff(values.astype(np.int64), prepend=0)
    low_bits = max(0, int(log2(max(1.0, 2.0 ** width / max(1, len(values))))))
    ends = np.cumsum((gaps >> low_bits) + 1)
    unary = np.ones(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 0
    places = np.arange(low_bits - 1, -1, -1)
    low = ((gaps[:, None] >> places) & 1).astype(np.uint8).ravel()
    header = np.array([len(gaps), len(unary), low_bits], "<i8").tobytes()
    return header + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    n, unary_size, low_bits = np.frombuffer(coded, "<i8", 3).tolist()
    middle = 24 + (unary_size + 7) // 8
    unary = np.unpackbits(np.frombuffer(coded[24:middle], np.uint8), count=unary_size)
    high = np.diff(np.flatnonzero(unary == 0), prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(coded[middle:], np.uint8), count=n * low_bits).reshape(n, low_bits)
    return np.cumsum((high.astype(np.int64) << low_bits) + low @ (1 << np.arange(low_bits - 1, -1, -1, dtype=np.int64)))
