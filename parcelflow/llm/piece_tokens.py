"""Encoding and decoding texts with a SentencePiece vocabulary of the merge type.

A text starts as single characters. An agenda holds every pair of neighbours whose
union is a piece of the vocabulary, the best score first and the leftmost of
equals; the pair on top is joined and makes new pairs with its neighbours, until
none is left. Characters outside the vocabulary become their UTF-8 bytes.
No piece of the usual vocabularies continues past the end of a word, so words and the
signs between them are merged one by one and frequent ones only once. Those that are
new in an Arrow batch are compared with the ``sentencepiece`` library before they are
used.
"""

from __future__ import annotations

import codecs
import re
from array import array
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"          # how a vocabulary writes a blank
# Ways to cut a text, finest first: at signs, at blanks only, or not at all.
UNITS = (f"{SPACE}*(?:[^\\W_²]+|(?:[^\\w{SPACE}]|[_²])+)|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")
KEPT_WORDS = 1 << 19      # merged words remembered by a worker
FEW_SYMBOLS = 40
RESULT = "ids array<int>, decoded string"


class MergeVocabulary:
    """The pieces of a model file, given as its bytes so that tasks need no file."""

    def __init__(self, model: bytes):
        self._model = model
        self._merged: dict[str, bytes] = {}

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _tables(self) -> tuple[dict[str, float], dict[str | int, int], list[bytes], set[int]]:
        """Ranks of mergeable pieces (smallest first), ids of pieces and bytes, what each id reads as, and word starts."""
        lib, ranks, ids, surfaces = self.library, {}, {}, []
        for i in range(len(lib)):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                ids[int(piece[3:5], 16)] = i
                surfaces.append(bytes([int(piece[3:5], 16)]))
            elif lib.is_control(i) or lib.is_unknown(i):
                surfaces.append(lib.decode([i]).encode())
            else:
                ranks[piece], ids[piece] = -lib.get_score(i), i
                surfaces.append(piece.replace(SPACE, " ").encode())
        return ranks, ids, surfaces, {i for piece, i in ids.items() if str(piece).startswith(SPACE)}

    @cached_property
    def _units(self) -> re.Pattern:
        """Matches the parts of a text that no piece can bridge, since each piece lies within one."""
        patterns = map(re.compile, UNITS)
        return next(p for p in patterns if all(map(p.fullmatch, self._tables[0])))

    def _merge(self, unit: str) -> list[int]:
        known = self._tables[1]
        symbols = self._join_few(list(unit)) if len(unit) <= FEW_SYMBOLS else self._join_many(list(unit))
        try:
            return [known[symbol] for symbol in symbols]
        except KeyError:
            return [i for symbol in symbols for i in (
                [known[symbol]] if symbol in known else [known[b] for b in symbol.encode()])]

    def _join_few(self, symbols: list[str]) -> list[str]:
        """The agenda of a short word is a plain list, whose smallest entry is found by looking at all."""
        rank = self._tables[0].get
        agenda = [rank(left + right, inf) for left, right in pairwise(symbols)]
        while agenda and (best := min(agenda)) < inf:
            at = agenda.index(best)
            joined = symbols[at] + symbols.pop(at + 1)
            symbols[at] = joined
            del agenda[at]
            if at:
                agenda[at - 1] = rank(symbols[at - 1] + joined, inf)
            if at < len(agenda):
                agenda[at] = rank(joined + symbols[at + 1], inf)
        return symbols

    def _join_many(self, symbols: list[str]) -> list[str]:
        """The agenda of a long word is a heap, so that its cost stays close to its length."""
        ranks = self._tables[0]
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))

        def pair(left: int, right: int):
            joined = symbols[left] + symbols[right]
            return joined in ranks and (ranks[joined], left, right, joined)

        agenda = [p for i in range(len(symbols) - 1) if (p := pair(i, i + 1))]
        heapify(agenda)
        while agenda:
            _, left, right, joined = heappop(agenda)
            # A symbol that was joined to its left neighbour is empty, one that grew has another union.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
                if found := pair(left, following):
                    heappush(agenda, found)
            if before[left] >= 0 and (found := pair(before[left], left)):
                heappush(agenda, found)
        return [symbol for symbol in symbols if symbol]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self._units.findall(self.library.normalize(text)) for text in texts]
        if len(self._merged) > KEPT_WORDS:
            self._merged.clear()
        new = list(set(chain.from_iterable(split)).difference(self._merged))
        ids = [self._merge(unit) for unit in new]
        # The library puts a blank before a text. A line feed, which no piece holds, keeps it away from the word.
        start, surface = self.library.encode("\n"), self._tables[2].__getitem__
        whole = [start + own for own in ids]
        read = b"\0\n".join([b"", *(b"".join(map(surface, own)) for own in ids)])
        if whole != self.library.encode(["\n" + unit for unit in new], num_threads=1) or read != "\0".join(
                ["", *self.library.decode(whole, num_threads=1)]).encode():
            raise ValueError("texts are encoded or decoded differently by the sentencepiece library")
        self._merged.update((unit, array("i", own).tobytes()) for unit, own in zip(new, ids))
        return [np.frombuffer(b"".join(map(self._merged.__getitem__, units)), np.int32) for units in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the blank that encoding puts before the first word."""
        surfaces, word_starts = self._tables[2:]
        first = next((i for i in ids if surfaces[i]), None)        # control pieces read as nothing
        read = b"".join(map(surfaces.__getitem__, ids))
        return (read[1:] if first in word_starts else read).decode("utf-8", "each byte")


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for each byte that belongs to no character."""
    return "\ufffd", error.start + 1


codecs.register_error("each byte", _replace_byte)


@lru_cache(1)
def _vocabulary(model: bytes) -> MergeVocabulary:
    """Kept by a Python worker from task to task, with its merged words."""
    return MergeVocabulary(model)


def tokens(text: Column, model: bytes) -> Column:
    """Struct of a text's piece ids and of the text they decode to; a null text counts as empty.

    ``model`` is the content of a model file whose pieces are learned by merging,
    with bytes for unknown characters and no user-defined pieces. A word whose ids or
    decoded text differ from the library's stops the job: the vocabulary then needs
    rules that are not covered here.
    """
    @F.arrow_udf(RESULT)
    def encoded(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(model)
        values = [value or "" for value in texts.to_pylist()]
        ids = vocabulary.encode(values)
        decoded = [vocabulary.decode(found.tolist()) for found in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                                          ["ids", "decoded"])

    return encoded(text)
