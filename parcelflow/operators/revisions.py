"""How each extraction run revises the yearly sales figures published before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIGURE = ("department", "year")


def _changes(rows: DataFrame, *item: str) -> DataFrame:
    """(*item, run, change): 1 for the runs with which an item appears, -1 where it goes.

    An item stands as long as any of its rows does.
    """
    events = (rows.select(*item, F.col("since").alias("run"), F.lit(1).alias("n"))
              .unionByName(rows.where(F.col("until").isNotNull())
                           .select(*item, F.col("until").alias("run"), F.lit(-1).alias("n")))
              .groupBy(*item, "run").agg(F.sum("n").alias("n")))
    standing = F.sum("n").over(Window.partitionBy(*item).orderBy("run"))
    change = (standing > 0).cast("int") - (standing - F.col("n") > 0).cast("int")
    return events.select(*item, "run", change.alias("change")).where(F.col("change") != 0)


def published_figure_revisions(mutations: DataFrame) -> DataFrame:
    """Sales and their value per department and year before and after each run that changes them.

    A run replaces what earlier runs staged for its batches. Only the runs at which a
    sale appears or goes are followed, so no state is built as a whole. Rows without
    a transaction or price do not count.
    """
    runs = mutations.groupBy("run_id").agg(F.max("staged_at").alias("at"))
    since = F.struct("at", "run_id")
    spans = (mutations.select("batch", "run_id").distinct().join(runs, "run_id")
             .select("batch", "run_id", since.alias("since"),
                     F.lead(since).over(Window.partitionBy("batch").orderBy("at", "run_id")).alias("until")))
    rows = mutations.select("batch", "run_id", F.substring("idpar", 1, 2).alias("department"), F.year("datemut").alias("year"),
                            "idmutation", F.round("valeur_fonciere", 2).cast("decimal(38,2)").alias("price"))
    rows = rows.where(F.col("idmutation").isNotNull()).distinct().join(spans, ["batch", "run_id"])
    sales = _changes(rows, *FIGURE, "idmutation").select(
        *FIGURE, "run", F.col("change").alias("sales"), F.lit(0).cast("decimal(38,2)").alias("value"))
    values = _changes(rows.where(F.col("price").isNotNull()), *FIGURE, "idmutation", "price").select(
        *FIGURE, "run", F.lit(0).alias("sales"), F.when(F.col("change") > 0, F.col("price")).otherwise(-F.col("price")).alias("value"))
    deltas = (sales.unionByName(values).groupBy(*FIGURE, "run").agg(F.sum("sales").alias("sales"), F.sum("value").alias("value"))
              .where((F.col("sales") != 0) | (F.col("value") != 0)))
    so_far = Window.partitionBy(*FIGURE).orderBy("run")
    after = {c: F.sum(c).over(so_far) for c in ("sales", "value")}
    return deltas.select(
        F.col("run.run_id").alias("run_id"), *FIGURE,
        (after["sales"] - F.col("sales")).alias("sales_before"), after["sales"].alias("sales_after"),
        (after["value"] - F.col("value")).cast("decimal(38,2)").alias("value_before"),
        after["value"].cast("decimal(38,2)").alias("value_after"))


# Builds the whole state after each run and compares neighbouring ones.
PUBLISHED_FIGURE_REVISIONS_SQL = """
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY max(staged_at), run_id) AS n FROM staged_mutations GROUP BY run_id),
b AS (SELECT DISTINCT batch, n FROM staged_mutations JOIN runs USING (run_id)),
standing AS (SELECT r.n AS state, b.batch, max(b.n) AS n FROM runs r JOIN b ON b.n <= r.n GROUP BY ALL),
rows AS (SELECT DISTINCT state, left(idpar, 2) AS department, year(datemut) AS year, idmutation,
                round(valeur_fonciere, 2)::DECIMAL(38, 2) AS price
         FROM standing JOIN runs USING (n) JOIN staged_mutations USING (batch, run_id) WHERE idmutation IS NOT NULL),
f AS (SELECT state, department, year, count(DISTINCT idmutation) AS sales, sum(price) AS value FROM rows GROUP BY ALL),
g AS (SELECT runs.n AS state, run_id, department, year FROM runs, (SELECT DISTINCT department, year FROM rows)),
s AS (SELECT g.*, coalesce(sales, 0) AS sales, coalesce(value, 0) AS value
      FROM g LEFT JOIN f ON f.state = g.state AND f.department IS NOT DISTINCT FROM g.department AND f.year IS NOT DISTINCT FROM g.year),
c AS (SELECT run_id, department, year, coalesce(lag(sales) OVER w, 0) AS sales_before, sales AS sales_after,
             coalesce(lag(value) OVER w, 0) AS value_before, value AS value_after
      FROM s WINDOW w AS (PARTITION BY department, year ORDER BY state))
SELECT * FROM c WHERE sales_before <> sales_after OR value_before <> value_after"""
