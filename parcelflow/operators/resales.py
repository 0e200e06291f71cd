"""Parcel resale histories, repeat-sales pairs and near-duplicate sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.current import current_rows, transactions


def parcel_sales(mutations: DataFrame) -> DataFrame:
    """Distinct (idpar, idmutation) sales of sold parcels with their earliest date."""
    cur = current_rows(mutations).where(F.col("vendu"))
    # Partition by parcel once: the dedupe and the per-parcel window share it.
    return (cur.repartition("idpar").groupBy("idpar", "idmutation")
            .agg(F.min("datemut").alias("datemut")))


def parcel_resale_history(mutations: DataFrame) -> DataFrame:
    """Every sale of every sold parcel in date order with the gap since the previous one."""
    sales = parcel_sales(mutations)
    order = Window.partitionBy("idpar").orderBy("datemut", "idmutation")
    prev_date = F.lag("datemut").over(order)
    return sales.select(
        "idpar", "idmutation", "datemut",
        F.row_number().over(order).alias("sale_no"),
        F.lag("idmutation").over(order).alias("prev_idmutation"),
        F.datediff("datemut", prev_date).alias("days_since_prev"))


def repeat_sales_pairs(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Consecutive single-parcel sales of one parcel with price ratio and annual log return.

    Only transactions of exactly one parcel and a price above 1 take part;
    pairs on the same day are dropped after pairing.
    """
    tx = (transactions(mutations, classes)
          .where((F.col("n_parcels") == 1) & (F.col("price") > 1))
          .select("idmutation", "price"))
    sales = parcel_sales(mutations).join(tx, "idmutation")
    order = Window.partitionBy("idpar").orderBy("datemut", "idmutation")
    paired = sales.select(
        "idpar",
        F.lag("idmutation").over(order).alias("idmutation_1"),
        F.col("idmutation").alias("idmutation_2"),
        F.datediff("datemut", F.lag("datemut").over(order)).alias("days_between"),
        (F.col("price") / F.lag("price").over(order)).alias("ratio"))
    return (paired.where(F.col("idmutation_1").isNotNull() & (F.col("days_between") > 0))
            .withColumn("annual_log_return",
                        F.log("ratio") * F.lit(365.25) / F.col("days_between")))


def near_duplicate_sales(mutations: DataFrame, max_days: int = 7) -> DataFrame:
    """Pairs of distinct transactions with the same parcel and price, dates within ``max_days``.

    A band join: dates are cut into buckets of ``max_days + 1`` days, each
    row of one side is copied to its own and the two neighbouring buckets,
    and the equi-join on (idpar, price, bucket) meets only candidates that
    can be within the band. No pair outside the band is ever formed.
    """
    width = max_days + 1
    cur = current_rows(mutations).select("idpar", "idmutation", "datemut", "valeur_fonciere")
    day = F.unix_date("datemut")
    a = cur.select(F.col("idpar"), F.col("valeur_fonciere"),
                   F.col("idmutation").alias("idmutation_a"), F.col("datemut").alias("date_a"),
                   F.floor(day / width).alias("bucket"))
    b = cur.select(F.col("idpar"), F.col("valeur_fonciere"),
                   F.col("idmutation").alias("idmutation_b"), F.col("datemut").alias("date_b"),
                   F.explode(F.array(F.floor(day / width) - 1, F.floor(day / width),
                                     F.floor(day / width) + 1)).alias("bucket"))
    pairs = (a.join(b, ["idpar", "valeur_fonciere", "bucket"])
             .where(F.col("idmutation_a") < F.col("idmutation_b"))
             .withColumn("days_apart", F.abs(F.datediff("date_a", "date_b")))
             .where(F.col("days_apart") <= max_days))
    return (pairs.groupBy("idpar", "idmutation_a", "idmutation_b", "valeur_fonciere")
            .agg(F.min("days_apart").alias("days_apart")))


_CUR = """
ranked_runs AS (
  SELECT *, max(staged_at) OVER (PARTITION BY idmutation, idpar, datemut, run_id) AS run_ts
  FROM staged_mutations),
cur AS (
  SELECT * FROM ranked_runs
  QUALIFY row_number() OVER (PARTITION BY idmutation, idpar, datemut
                             ORDER BY run_ts DESC, run_id DESC, idg) = 1),
sales AS (SELECT idpar, idmutation, min(datemut) AS datemut FROM cur WHERE vendu GROUP BY ALL)"""

PARCEL_RESALE_HISTORY_SQL = "WITH" + _CUR + """
SELECT idpar, idmutation, datemut,
  row_number() OVER w AS sale_no, lag(idmutation) OVER w AS prev_idmutation,
  datemut - lag(datemut) OVER w AS days_since_prev
FROM sales WINDOW w AS (PARTITION BY idpar ORDER BY datemut, idmutation)"""

NEAR_DUPLICATE_SALES_SQL = "WITH" + _CUR + """
SELECT a.idpar, a.idmutation AS idmutation_a, b.idmutation AS idmutation_b, a.valeur_fonciere,
       min(abs(a.datemut - b.datemut)) AS days_apart
FROM cur a JOIN cur b ON a.idpar = b.idpar AND a.valeur_fonciere = b.valeur_fonciere
 AND a.idmutation < b.idmutation AND abs(a.datemut - b.datemut) <= 7
GROUP BY ALL"""


def _repeat_sales_sql() -> str:
    from parcelflow.operators.current import TRANSACTIONS_SQL
    return "WITH" + TRANSACTIONS_SQL + """,
sales AS (SELECT idpar, idmutation, min(datemut) AS datemut FROM cur WHERE vendu GROUP BY ALL),
s AS (SELECT sales.*, tx.price FROM sales JOIN tx USING (idmutation)
      WHERE tx.n_parcels = 1 AND tx.price > 1),
p AS (SELECT idpar, lag(idmutation) OVER w AS idmutation_1, idmutation AS idmutation_2,
             datemut - lag(datemut) OVER w AS days_between, price / lag(price) OVER w AS ratio
      FROM s WINDOW w AS (PARTITION BY idpar ORDER BY datemut, idmutation))
SELECT *, ln(ratio) * 365.25 / days_between AS annual_log_return FROM p
WHERE idmutation_1 IS NOT NULL AND days_between > 0"""


REPEAT_SALES_PAIRS_SQL = _repeat_sales_sql()


def repeat_sales_index(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Repeat-sales index: per department and year of the later sale, the exact
    median annualised log return of single-parcel resales and the number of pairs.

    Department is the first two characters of the parcel id.
    """
    from parcelflow.functions.stats import grouped_median

    pairs = repeat_sales_pairs(mutations, classes)
    dated = (pairs.join(parcel_sales(mutations).select(
        "idpar", F.col("idmutation").alias("idmutation_2"), F.col("datemut").alias("_d2")),
        ["idpar", "idmutation_2"])
        .select(F.substring("idpar", 1, 2).alias("department"), F.year("_d2").alias("year"),
                "annual_log_return"))
    return grouped_median(dated, ["department", "year"], "annual_log_return",
                          "median_annual_log_return").withColumnRenamed("n", "pairs")


REPEAT_SALES_INDEX_SQL = "WITH p AS (" + REPEAT_SALES_PAIRS_SQL + """),
d AS (""" + PARCEL_RESALE_HISTORY_SQL.replace("\n", " ") + """)
SELECT left(p.idpar, 2) AS department, year(d.datemut) AS year, count(*) AS pairs,
       median(p.annual_log_return) AS median_annual_log_return
FROM p JOIN d ON d.idpar = p.idpar AND d.idmutation = p.idmutation_2
GROUP BY ALL"""
