"""Current parcel rows and whole transactions, the base of the analytics.

A staged row is one parcel of one disposition of one transaction, seen by one
run. The *business key* of a parcel sale is ``(idmutation, idpar, datemut)``.
A sale is usually staged by several runs and sometimes twice in one run (two
neighbouring tiles); the current row of a sale is the row of its latest run
with the lowest ``idg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.text import with_folded

BUSINESS_KEY = ("idmutation", "idpar", "datemut")


def current_rows(mutations: DataFrame) -> DataFrame:
    """One row per business key: the latest run's row with the lowest idg.

    The latest run of a key is the run with the greatest ``staged_at`` among
    the key's rows, ties broken by the greater ``run_id``. Both windows are
    partitioned by the business key (a handful of rows per key, never skewed),
    and the explicit repartition lets them share a single shuffle.
    """
    key = list(BUSINESS_KEY)
    per_run = Window.partitionBy(*key, "run_id")
    per_key = Window.partitionBy(*key).orderBy(
        F.col("_run_ts").desc(), F.col("run_id").desc(), F.col("idg").asc())
    return (mutations.repartition(*key)
            .withColumn("_run_ts", F.max("staged_at").over(per_run))
            .withColumn("_pick", F.row_number().over(per_key))
            .where(F.col("_pick") == 1)
            .drop("_run_ts", "_pick"))


def class_area_per_row(classes: DataFrame) -> DataFrame:
    """Land area of each staged row: ``(run_id, idg, land_m2)``.

    Repeated class entries count each time. Aggregating before any join keeps
    the join to one row per parcel instead of ~1.4.
    """
    return classes.groupBy("run_id", "idg").agg(F.sum("surface").alias("land_m2"))


def with_commune_key(rows: DataFrame, mutations: DataFrame, out: str = "commune_key") -> DataFrame:
    """Attach the folded commune name; spellings are read from ``mutations``."""
    return with_folded(rows, "commune", out, source=mutations)


def current_rows_with_land(mutations: DataFrame, classes: DataFrame,
                           current: DataFrame | None = None) -> DataFrame:
    """Current rows with the land area of their class rows (0 when none).

    ``current`` may pass already computed current rows.
    """
    cur = current if current is not None else current_rows(mutations)
    land = class_area_per_row(classes)
    return (cur.join(land, ["run_id", "idg"], "left")
            .withColumn("land_m2", F.coalesce(F.col("land_m2"), F.lit(0.0))))


def transactions(mutations: DataFrame, classes: DataFrame,
                 with_commune: bool = False, current: DataFrame | None = None,
                 with_first: bool = False) -> DataFrame:
    """One row per transaction (``idmutation``) over its current rows.

    ``price`` adds each distinct disposition price once: a disposition's price
    is repeated on each of its parcels, so a plain sum would overcount.
    ``typologie`` is the most frequent value, ties to the smallest.
    With ``with_first``, the transaction also carries ``commune``, ``idpar`` and
    ``nature`` of its lowest-idg current row (``idpar`` as ``first_idpar``);
    with ``with_commune``, these and the commune key (``commune_key``).
    ``current`` may pass already computed current rows.
    """
    rows = current_rows_with_land(mutations, classes, current)
    aggs = [
        F.min("datemut").alias("datemut"),
        F.count_distinct("idpar").alias("n_parcels"),
        F.sum_distinct("valeur_fonciere").alias("price"),
        F.sum("land_m2").alias("land_m2"),
        F.mode("typologie", deterministic=True).alias("typologie"),
        F.bool_or("vefa").alias("vefa"),
    ]
    if with_commune or with_first:
        first = F.min_by(F.struct("commune", "idpar", "nature"), F.struct("idg", "run_id"))
        aggs += [first.alias("_first")]
    tx = rows.groupBy("idmutation").agg(*aggs)
    if with_commune or with_first:
        tx = (tx.select("*", F.col("_first.commune").alias("commune"),
                        F.col("_first.idpar").alias("first_idpar"),
                        F.col("_first.nature").alias("nature"))
              .drop("_first"))
    if with_commune:
        tx = with_commune_key(tx, mutations)
    return tx


# SQL (DuckDB dialect) stating the same results over the raw tables, used by
# the tests as an independent statement of what the operators return.
CURRENT_ROWS_SQL = """
ranked_runs AS (
  SELECT *, max(staged_at) OVER (PARTITION BY idmutation, idpar, datemut, run_id) AS run_ts
  FROM staged_mutations),
cur AS (
  SELECT * EXCLUDE (run_ts) FROM ranked_runs
  QUALIFY row_number() OVER (PARTITION BY idmutation, idpar, datemut
                             ORDER BY run_ts DESC, run_id DESC, idg) = 1),
land AS (SELECT run_id, idg, sum(surface) AS land FROM staged_classes GROUP BY run_id, idg),
cur_land AS (
  SELECT cur.*, coalesce(land.land, 0.0) AS land_m2,
         upper(trim(regexp_replace(strip_accents(commune), '\\s+', ' ', 'g'))) AS commune_key
  FROM cur LEFT JOIN land USING (run_id, idg))"""

TRANSACTIONS_SQL = CURRENT_ROWS_SQL + """,
typ AS (
  SELECT idmutation, typologie FROM (
    SELECT idmutation, typologie, count(*) AS c FROM cur_land
    WHERE typologie IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY idmutation ORDER BY c DESC, typologie) = 1),
firstrow AS (
  SELECT idmutation, commune_key, idpar AS first_idpar FROM cur_land
  QUALIFY row_number() OVER (PARTITION BY idmutation ORDER BY idg, run_id) = 1),
tx AS (
  SELECT r.idmutation, min(datemut) AS datemut, count(DISTINCT idpar) AS n_parcels,
         sum(DISTINCT valeur_fonciere) AS price, sum(land_m2) AS land_m2,
         any_value(typ.typologie) AS typologie, bool_or(vefa) AS vefa,
         any_value(f.commune_key) AS commune_key, any_value(f.first_idpar) AS first_idpar
  FROM cur_land r LEFT JOIN typ USING (idmutation) JOIN firstrow f USING (idmutation)
  GROUP BY r.idmutation)"""
