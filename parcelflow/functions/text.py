"""Text folding for names that arrive with varying case, accents and spacing.

Spark has no Unicode normalisation function, so the fold runs in an
Arrow-batched pandas UDF. Callers apply it to the *distinct* raw values of a
column (a few thousand commune spellings, not billions of rows) and attach the
result with a size-checked join, so Python never touches every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelflow.functions.joins import attach_lookup


def fold_name(text: str | None) -> str | None:
    """NFD, drop combining marks, trim, collapse white space, upper-case."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(stripped.split()).upper()


def display_form(text: str | None) -> str | None:
    """NFC recomposition and trimming, for showing a chosen spelling."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip()


@F.pandas_udf(StringType())
def fold_name_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_name, na_action="ignore")


@F.pandas_udf(StringType())
def display_form_udf(values: pd.Series) -> pd.Series:
    return values.map(display_form, na_action="ignore")


def strip_leading_zeros(col: Column) -> Column:
    """'0012' becomes '12'; a string of zeros keeps one zero."""
    return F.when(col.isNull(), None).otherwise(
        F.regexp_replace(col, r"^0+(?=.)", ""))


def folded_lookup(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` with their folded form.

    Output columns: ``raw`` and ``folded``. The distinct runs with a map-side
    partial aggregate, so only one row per spelling and partition is shuffled.
    """
    raw = df.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", fold_name_udf("raw").alias("folded"))


def with_folded(df: DataFrame, column: str, out: str, source: DataFrame | None = None) -> DataFrame:
    """Add ``out``, the folded form of ``column`` (NULL stays NULL).

    ``source`` is where the distinct spellings are read from; pass the base
    table so the lookup is a pruned scan of one column rather than a rerun of
    ``df``'s whole lineage.
    """
    lookup = folded_lookup(source if source is not None else df, column)
    return attach_lookup(df, lookup.withColumnRenamed("folded", out), F.col(column), "raw", out)


def with_folded_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Fold several columns through one shared lookup of their distinct values."""
    values = None
    for column in columns:
        part = df.select(F.col(column).alias("raw"))
        values = part if values is None else values.unionByName(part)
    lookup = (values.where(F.col("raw").isNotNull()).distinct()
              .select("raw", fold_name_udf("raw").alias("folded")))
    for column, out in columns.items():
        df = attach_lookup(df, lookup.withColumnRenamed("folded", out), F.col(column), "raw", out)
    return df
