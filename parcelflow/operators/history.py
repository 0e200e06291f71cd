"""How staged sales change from run to run: change sets, SCD2 history, latest state.

A zone (``batch``) is fetched again by later runs. The latest run that
staged a batch is authoritative for it: its rows replace earlier ones, and
sales it no longer returns are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.joins import attach_lookup

# A parcel sale with its price: a price change shows as a removal and an addition.
PRICED_KEY = ("idmutation", "idpar", "datemut", "valeur_fonciere")
SALE_KEY = ("idmutation", "idpar", "datemut")
COMPARED = ("nature", "typologie", "vefa", "vendu", "commune", "codepostal", "voie", "novoie")
VERSIONED = ("valeur_fonciere", "nature", "typologie", "commune", "codepostal")
CURRENT_COLUMNS = ("batch", "idmutation", "idpar", "datemut", "valeur_fonciere", "vefa",
                   "typologie", "nature", "commune", "codepostal", "voie", "novoie", "vendu")


def _differs(left: str, right: str, columns) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def batch_runs(mutations: DataFrame) -> DataFrame:
    """Runs of each batch in order: (batch, run_id, run_ts, seq) with seq from 1."""
    runs = mutations.groupBy("batch", "run_id").agg(F.max("staged_at").alias("run_ts"))
    order = Window.partitionBy("batch").orderBy("run_ts", "run_id")
    return runs.withColumn("seq", F.row_number().over(order))


def keyed_batch_rows(mutations: DataFrame, key=PRICED_KEY) -> DataFrame:
    """Per (batch, run, key) the attributes of the row with the lowest idg."""
    attrs = [c for c in mutations.columns if c not in ("batch", "run_id", *key)]
    picked = F.min_by(F.struct(*attrs), F.col("idg"))
    return (mutations.groupBy("batch", "run_id", *key).agg(picked.alias("_r"))
            .select("batch", "run_id", *key, "_r.*"))


def run_change_set(mutations: DataFrame) -> DataFrame:
    """Keys added, removed or changed between consecutive runs of each batch."""
    runs = batch_runs(mutations)
    rows = keyed_batch_rows(mutations).join(runs.select("batch", "run_id", "seq"),
                                            ["batch", "run_id"])
    later = rows.select("batch", F.col("seq").alias("to_seq"), *PRICED_KEY,
                        F.struct(*COMPARED).alias("l"))
    earlier = rows.select("batch", (F.col("seq") + 1).alias("to_seq"), *PRICED_KEY,
                          F.struct(*COMPARED).alias("e"))
    pairs = (runs.withColumn("from_run_id",
                             F.lag("run_id").over(Window.partitionBy("batch").orderBy("seq")))
             .where(F.col("seq") > 1)
             .select("batch", F.col("seq").alias("to_seq"), "from_run_id",
                     F.col("run_id").alias("to_run_id")))
    keys = ["batch", "to_seq", *PRICED_KEY]
    both = later.join(earlier, keys, "full_outer").join(pairs, ["batch", "to_seq"])
    change = (F.when(F.col("e").isNull(), "added")
              .when(F.col("l").isNull(), "removed")
              .when(_differs("l", "e", COMPARED), "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("batch", "from_run_id", "to_run_id", *PRICED_KEY, "change"))


def run_versions(mutations: DataFrame) -> DataFrame:
    """Per (sale key, run) the lowest-idg row's versioned attributes and staged_at."""
    picked = F.min_by(F.struct("staged_at", *VERSIONED), F.col("idg"))
    return (mutations.groupBy(*SALE_KEY, "run_id").agg(picked.alias("_r"))
            .select(*SALE_KEY, "run_id", "_r.*"))


def parcel_history_scd2(mutations: DataFrame) -> DataFrame:
    """Type-2 history of each sale's attributes across runs.

    A version starts at the first run that staged the sale and whenever the
    attributes differ from the previous run that staged it (NULLs equal);
    runs that lack the sale do not end a version.
    """
    per_run = run_versions(mutations)
    order = Window.partitionBy(*SALE_KEY).orderBy("staged_at", "run_id")
    prev = F.lag(F.struct(*VERSIONED)).over(order)
    now = F.struct(*VERSIONED)
    flagged = per_run.withColumn("_prev", prev).withColumn(
        "_new", F.col("_prev").isNull() | ~now.eqNullSafe(F.col("_prev")))
    versions = flagged.where("_new")
    nxt = F.lead("staged_at").over(Window.partitionBy(*SALE_KEY).orderBy("staged_at", "run_id"))
    return (versions.withColumn("valid_to", nxt)
            .select(*SALE_KEY, F.col("staged_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *VERSIONED))


def apply_run_to_history(history: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Add one run to a type-2 history; runs must be applied in staged_at order.

    ``run_rows`` are the run's staged rows. Sales whose attributes changed get
    their current version closed at the run's staged_at and a new version.
    """
    new = run_versions(run_rows).drop("run_id")
    current = history.where("is_current")
    cmp = new.alias("n").join(current.alias("c"), list(SALE_KEY), "left")
    changed = cmp.where(F.col("c.valid_from").isNull() | _differs("n", "c", VERSIONED))
    opened = changed.select(*SALE_KEY, F.col("n.staged_at").alias("valid_from"),
                            F.lit(None).cast("timestamp").alias("valid_to"),
                            F.lit(True).alias("is_current"),
                            *[F.col(f"n.{c}").alias(c) for c in VERSIONED])
    closing = changed.where(F.col("c.valid_from").isNotNull()).select(
        *SALE_KEY, F.col("n.staged_at").alias("_closed_at"))
    closed = (current.join(closing, list(SALE_KEY))
              .withColumn("valid_to", F.col("_closed_at")).withColumn("is_current", F.lit(False))
              .drop("_closed_at"))
    untouched = current.join(closing, list(SALE_KEY), "left_anti")
    return (history.where(~F.col("is_current")).unionByName(untouched)
            .unionByName(closed).unionByName(opened))


def latest_run_per_batch(rows: DataFrame, ts: str = "staged_at", run: str = "run_id") -> DataFrame:
    """(batch, _latest_ts, _latest_run): each batch's latest run by (ts, run).

    A map-side-combined aggregate: a batch holding a large share of all rows
    costs one small partial result per partition, never a hot task.
    """
    latest = F.max(F.struct(F.col(ts).alias("t"), F.col(run).alias("r")))
    return (rows.groupBy("batch").agg(latest.alias("_l"))
            .select("batch", F.col("_l.t").alias("_latest_ts"), F.col("_l.r").alias("_latest_run")))


def rows_of_latest_runs(rows: DataFrame, ts: str = "staged_at", run: str = "run_id") -> DataFrame:
    """The rows of each batch's latest run (the per-batch lookup is size-checked)."""
    latest = latest_run_per_batch(rows, ts, run)
    joined = attach_lookup(rows, latest, F.col("batch"), "batch", "_latest_ts", "_latest_run")
    return (joined.where((F.col(ts) == F.col("_latest_ts")) & (F.col(run) == F.col("_latest_run")))
            .drop("_latest_ts", "_latest_run"))


def authoritative_rows(mutations: DataFrame, key=PRICED_KEY) -> DataFrame:
    """Per batch, the rows of its latest run, one per key (lowest idg).

    The latest run is the greatest (staged_at, run_id) among the batch's rows.
    Output: CURRENT_COLUMNS plus idg, source_run_id and source_ts.
    """
    latest = latest_run_per_batch(mutations)
    rows = attach_lookup(mutations, latest, F.col("batch"), "batch", "_latest_ts", "_latest_run")
    rows = rows.where(F.col("run_id") == F.col("_latest_run"))
    per_key = Window.partitionBy("batch", *key).orderBy("idg")
    return (rows.withColumn("_k", F.row_number().over(per_key)).where(F.col("_k") == 1)
            .select(*CURRENT_COLUMNS, "idg", F.col("run_id").alias("source_run_id"),
                    F.col("_latest_ts").alias("source_ts")))


RUN_CHANGE_SET_SQL = """
WITH runs AS (SELECT batch, run_id,
                     row_number() OVER (PARTITION BY batch ORDER BY max(staged_at), run_id) AS seq
              FROM staged_mutations GROUP BY batch, run_id),
rows AS (SELECT * FROM staged_mutations
         QUALIFY row_number() OVER (PARTITION BY batch, run_id, idmutation, idpar, datemut,
                                    valeur_fonciere ORDER BY idg) = 1),
r AS (SELECT rows.*, runs.seq FROM rows JOIN runs USING (batch, run_id)),
pairs AS (SELECT b.batch, a.run_id AS from_run_id, b.run_id AS to_run_id, b.seq AS to_seq
          FROM runs a JOIN runs b ON a.batch = b.batch AND b.seq = a.seq + 1),
l AS (SELECT r.*, seq AS to_seq FROM r),
e AS (SELECT r.*, seq + 1 AS to_seq FROM r),
j AS (SELECT coalesce(l.batch, e.batch) AS batch, coalesce(l.to_seq, e.to_seq) AS to_seq,
             coalesce(l.idmutation, e.idmutation) AS idmutation, coalesce(l.idpar, e.idpar) AS idpar,
             coalesce(l.datemut, e.datemut) AS datemut,
             coalesce(l.valeur_fonciere, e.valeur_fonciere) AS valeur_fonciere,
             l.idg IS NULL AS no_l, e.idg IS NULL AS no_e,
             (l.nature IS DISTINCT FROM e.nature OR l.typologie IS DISTINCT FROM e.typologie
              OR l.vefa IS DISTINCT FROM e.vefa OR l.vendu IS DISTINCT FROM e.vendu
              OR l.commune IS DISTINCT FROM e.commune OR l.codepostal IS DISTINCT FROM e.codepostal
              OR l.voie IS DISTINCT FROM e.voie OR l.novoie IS DISTINCT FROM e.novoie) AS diff
      FROM l FULL OUTER JOIN e ON l.batch = e.batch AND l.to_seq = e.to_seq
        AND l.idmutation = e.idmutation AND l.idpar = e.idpar AND l.datemut = e.datemut
        AND l.valeur_fonciere = e.valeur_fonciere)
SELECT p.batch, p.from_run_id, p.to_run_id, idmutation, idpar, datemut, valeur_fonciere,
       CASE WHEN no_e THEN 'added' WHEN no_l THEN 'removed' ELSE 'changed' END AS change
FROM j JOIN pairs p ON j.batch = p.batch AND j.to_seq = p.to_seq
WHERE no_e OR no_l OR diff"""

PARCEL_HISTORY_SCD2_SQL = """
WITH per_run AS (
  SELECT idmutation, idpar, datemut, run_id, staged_at, valeur_fonciere, nature, typologie,
         commune, codepostal FROM staged_mutations
  QUALIFY row_number() OVER (PARTITION BY idmutation, idpar, datemut, run_id ORDER BY idg) = 1),
f AS (SELECT *, lag((valeur_fonciere, nature, typologie, commune, codepostal))
                  OVER (PARTITION BY idmutation, idpar, datemut ORDER BY staged_at, run_id) AS prev
      FROM per_run),
v AS (SELECT * FROM f WHERE prev IS NULL OR prev IS DISTINCT FROM
        (valeur_fonciere, nature, typologie, commune, codepostal))
SELECT idmutation, idpar, datemut, staged_at AS valid_from,
       lead(staged_at) OVER (PARTITION BY idmutation, idpar, datemut ORDER BY staged_at, run_id) AS valid_to,
       valid_to IS NULL AS is_current, valeur_fonciere, nature, typologie, commune, codepostal
FROM v"""

INCREMENTAL_UPSERT_CURATED_SQL = """
WITH latest AS (SELECT batch, arg_max(run_id, (staged_at, run_id)) AS run_id
                FROM staged_mutations GROUP BY batch)
SELECT batch, idmutation, idpar, datemut, valeur_fonciere, vefa, typologie, nature, commune,
       codepostal, voie, novoie, vendu, run_id AS source_run_id
FROM staged_mutations SEMI JOIN latest USING (batch, run_id)
QUALIFY row_number() OVER (PARTITION BY batch, idmutation, idpar, datemut, valeur_fonciere
                           ORDER BY idg) = 1"""
