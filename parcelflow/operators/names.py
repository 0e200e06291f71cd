"""Canonical commune names and normalised street addresses.

Raw names differ in case, accents (precomposed or decomposed) and spacing.
The fold (NFD, combining marks removed, trimmed, white space collapsed,
upper-cased) maps every spelling to one key; it runs on distinct spellings
only and is attached with a size-checked join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.text import (display_form_udf, fold_name_udf, strip_leading_zeros,
                                       with_folded_columns)
from parcelflow.operators.current import current_rows

ADDRESS_PARTS = ("novoie", "btq", "typvoie", "voie", "commune")


def commune_name_canonical(mutations: DataFrame) -> DataFrame:
    """One row per distinct raw commune spelling: its key, display name and row count.

    The display name of a key is its most used raw spelling (ties to the
    smallest by code point), recomposed (NFC) and trimmed.
    """
    raw = (mutations.where(F.col("commune").isNotNull())
           .groupBy(F.col("commune").alias("raw_commune"))
           .agg(F.count(F.lit(1)).alias("rows"))
           .withColumn("commune_key", fold_name_udf("raw_commune")))
    best = Window.partitionBy("commune_key").orderBy(F.col("rows").desc(), F.col("raw_commune"))
    chosen = F.first("raw_commune").over(best.rowsBetween(Window.unboundedPreceding,
                                                         Window.unboundedFollowing))
    return (raw.withColumn("_chosen", chosen)
            .withColumn("display_name", display_form_udf("_chosen"))
            .select("raw_commune", "commune_key", "display_name", "rows"))


def _normalised_parts(rows: DataFrame, mutations: DataFrame) -> DataFrame:
    folded = with_folded_columns(rows, {c: f"_n_{c}" for c in ADDRESS_PARTS})
    return folded.withColumn("_n_novoie", strip_leading_zeros(F.col("_n_novoie")))


def address_key_column() -> F.Column:
    parts = [F.coalesce(F.col(f"_n_{c}"), F.lit("")) for c in ADDRESS_PARTS]
    parts.append(F.coalesce(F.trim(F.col("codepostal")), F.lit("")))
    return F.concat_ws("|", *parts)


def address_normalize_key(mutations: DataFrame) -> DataFrame:
    """A normalised address key for every current parcel row.

    Number, suffix, street type, street name and commune are folded (the
    number also loses leading zeros), the postcode is trimmed, and the six
    parts are joined with '|' (NULL written as '').
    """
    cur = current_rows(mutations)
    norm = _normalised_parts(cur, mutations)
    has_street = F.col("_n_voie").isNotNull() & (F.col("_n_voie") != "")
    return norm.select("run_id", "idg", address_key_column().alias("address_key"),
                       has_street.alias("has_street"))


def street_counts(mutations: DataFrame) -> DataFrame:
    """Exact row counts per normalised street (street type, name, commune key)."""
    rows = mutations.where(F.col("voie").isNotNull()).select("typvoie", "voie", "commune")
    folded = with_folded_columns(rows, {"typvoie": "_t", "voie": "_v", "commune": "_c"})
    return (folded.groupBy(F.coalesce("_t", F.lit("")).alias("typvoie"),
                           F.col("_v").alias("voie"), F.col("_c").alias("commune_key"))
            .agg(F.count(F.lit(1)).alias("rows")))


def frequent_streets_topk(mutations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised street addresses over all runs.

    Counts are exact: the aggregate is combined map-side, so its shuffle
    carries one row per street and partition, and the top ``k`` is taken
    with a distributed top-k (``TakeOrderedAndProject``) rather than a sort.
    """
    counts = street_counts(mutations)
    top = counts.orderBy(F.col("rows").desc(), "typvoie", "voie", "commune_key").limit(k)
    order = Window.orderBy(F.col("rows").desc(), "typvoie", "voie", "commune_key")
    return top.select(F.row_number().over(order).alias("rank"),
                      "typvoie", "voie", "commune_key", "rows")


COMMUNE_KEY_SQL = "upper(trim(regexp_replace(strip_accents({c}), '\\s+', ' ', 'g')))"

COMMUNE_NAME_CANONICAL_SQL = """
WITH r AS (SELECT commune AS raw_commune, count(*) AS rows,
                  """ + COMMUNE_KEY_SQL.format(c="commune") + """ AS commune_key
           FROM staged_mutations WHERE commune IS NOT NULL GROUP BY commune),
best AS (SELECT commune_key, trim(nfc_normalize(raw_commune)) AS display_name FROM r
         QUALIFY row_number() OVER (PARTITION BY commune_key ORDER BY rows DESC, raw_commune) = 1)
SELECT raw_commune, commune_key, display_name, rows FROM r JOIN best USING (commune_key)"""

ADDRESS_NORMALIZE_KEY_SQL = """
WITH ranked_runs AS (
  SELECT *, max(staged_at) OVER (PARTITION BY idmutation, idpar, datemut, run_id) AS run_ts
  FROM staged_mutations),
cur AS (
  SELECT * FROM ranked_runs
  QUALIFY row_number() OVER (PARTITION BY idmutation, idpar, datemut
                             ORDER BY run_ts DESC, run_id DESC, idg) = 1),
n AS (SELECT run_id, idg,
        regexp_replace(""" + COMMUNE_KEY_SQL.format(c="novoie") + """, '^0+(.)', '\\1') AS novoie,
        """ + COMMUNE_KEY_SQL.format(c="btq") + """ AS btq,
        """ + COMMUNE_KEY_SQL.format(c="typvoie") + """ AS typvoie,
        """ + COMMUNE_KEY_SQL.format(c="voie") + """ AS voie,
        """ + COMMUNE_KEY_SQL.format(c="commune") + """ AS commune,
        trim(codepostal) AS codepostal FROM cur)
SELECT run_id, idg,
  concat_ws('|', coalesce(novoie, ''), coalesce(btq, ''), coalesce(typvoie, ''), coalesce(voie, ''),
            coalesce(commune, ''), coalesce(codepostal, '')) AS address_key,
  coalesce(voie <> '', false) AS has_street
FROM n"""
