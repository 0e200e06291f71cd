"""Removal of lines that many documents repeat (menus, notices, boilerplate).

A first pass over the texts runs the hashes of all long lines through two Bloom
filters, once seen and twice seen. In a second pass only lines the second filter
suspects are shuffled, where they are counted exactly, by their text, and the
document that keeps the line is chosen.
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

BLANKS = " \t\n\x0b\x0c\r"
ADDED = ("n_lines", "n_dropped")


def line_key(line: str, min_chars: int) -> bytes | None:
    """What makes two lines equal: no outer blanks, A-Z in lower case; None if short."""
    line = line.strip(BLANKS)
    return line.encode().lower() if len(line) >= min_chars else None


def _keys(text: str | None, min_chars: int) -> list[bytes]:
    """Distinct keys of a text's long lines."""
    return list({key: None for line in (text or "").split("\n") if (key := line_key(line, min_chars))})


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


def _line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [key for text in batch.column(0).to_pylist() for key in _keys(text, min_chars)]
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(keys).view(np.int64))], ["hash"])

    return texts.select("text").mapInArrow(read, "hash long")


def _suspects(texts: DataFrame, repeated: RepeatFilter, min_chars: int) -> DataFrame:
    """(doc_id, line) of every line that the filter takes for a repeated one."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            per_row = [_keys(text, min_chars) for text in batch.column(1).to_pylist()]
            keys = [key for keys in per_row for key in keys]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(k) for k in per_row])
            kept = np.flatnonzero(repeated(_hashes(keys)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[kept].astype(np.int64)), pa.array([keys[i] for i in kept], pa.binary())],
                ["doc_id", "line"])

    return (texts.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
            .mapInArrow(read, "doc_id long, line binary"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``documents`` with repeated lines removed from ``text``, plus two counts.

    A line of at least ``min_chars`` code points found in at least
    ``min_documents`` documents stays only in the document with the largest
    ``doc_id`` that holds it. ``n_lines`` counts a text's lines before, and
    ``n_dropped`` the removed ones; they replace input columns of these names.
    A null text counts as empty, which is one empty line. Rows that share a
    ``doc_id`` count as one document and are treated alike. Rows without a
    ``doc_id`` keep all lines and support no repeat.
    """
    documents = documents.drop(*ADDED)
    texts = documents.select("doc_id", "text")
    suspects = _suspects(texts, repeat_filter(_line_hashes(texts, min_chars)), min_chars).distinct()
    repeated = (suspects.groupBy("line").agg(F.count(F.lit(1)).alias("held_by"), F.max("doc_id").alias("keeper"))
                .where(F.col("held_by") >= min_documents))
    drops = (suspects.join(repeated, "line").where(F.col("doc_id") != F.col("keeper"))
             .groupBy("doc_id").agg(F.collect_list("line").alias("_drops")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def strip(text: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for value, unwanted in zip(text, drops):
            lines = (value or "").split("\n")
            if unwanted is None:
                out.append((value or "", len(lines), 0))
                continue
            unwanted = {bytes(line) for line in unwanted}
            kept = [line for line in lines if line_key(line, min_chars) not in unwanted]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    columns = [F.col(f"_stripped.{c}" if c == "text" else c) for c in documents.columns]
    return (documents.join(drops, "doc_id", "left").withColumn("_stripped", strip("text", "_drops"))
            .select(*columns, *(F.col(f"_stripped.{c}") for c in ADDED)))
