"""Commune and transaction analytics over the current parcel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.stats import grouped_median, grouped_quantiles
from parcelflow.operators.current import (CURRENT_ROWS_SQL, TRANSACTIONS_SQL, current_rows,
                                          current_rows_with_land,
                                          transactions, with_commune_key)


def commune_sales_summary(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Per commune key: distinct transactions, current parcel rows, land area.

    Columns: commune_key, sales, parcel_sales, land_m2. A NULL commune forms
    its own group. The distinct count is planned as a two-level aggregate, so
    a hot commune is pre-aggregated on every partition before the shuffle.
    """
    rows = with_commune_key(current_rows_with_land(mutations, classes), mutations)
    return rows.groupBy("commune_key").agg(
        F.count_distinct("idmutation").alias("sales"),
        F.count(F.lit(1)).alias("parcel_sales"),
        F.sum("land_m2").alias("land_m2"))


def transaction_rollup(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per transaction: date, parcel count, land area, price, kind, off-plan flag."""
    return transactions(mutations, classes).select(
        "idmutation", "datemut", "n_parcels", "price", "land_m2", "typologie", "vefa")


def priced_transactions(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Transactions with land and a real price, and their price per m² of land."""
    tx = transactions(mutations, classes, with_commune=True)
    return (tx.where((F.col("land_m2") > 0) & (F.col("price") > 1))
            .withColumn("price_m2", F.col("price") / F.col("land_m2")))


def price_per_m2_by_commune(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Median price per m² of land per (commune key, kind of property)."""
    tx = priced_transactions(mutations, classes)
    return grouped_median(tx, ["commune_key", "typologie"], "price_m2", "median_price_m2")


def _monthly(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    tx = transactions(mutations, classes, with_commune=True)
    return tx.withColumn("month", F.trunc("datemut", "month"))


def monthly_sales_by_commune(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Monthly transaction count and value per commune, empty months filled with 0.

    Each commune's months run from its first to its last month with sales;
    the calendar is generated per commune with ``sequence`` rather than by a
    join against a global calendar.
    """
    tx = _monthly(mutations, classes)
    per_month = tx.groupBy("commune_key", "month").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("value"))
    bounds = per_month.groupBy("commune_key").agg(
        F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = bounds.select(
        F.col("commune_key").alias("_ck"),
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("_m"))
    joined = calendar.join(per_month, [calendar["_ck"].eqNullSafe(per_month["commune_key"]),
                                       calendar["_m"] == per_month["month"]], "left")
    return joined.select(F.col("_ck").alias("commune_key"), F.col("_m").alias("month"),
                         F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                         F.coalesce("value", F.lit(0.0)).alias("value"))


def rolling_12m_median_price(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Per commune and month with sales: median price over that month and the 11 before.

    Each transaction counts in the 12 months whose window contains it;
    months without sales of their own are dropped and the median is exact.
    """
    tx = _monthly(mutations, classes).select("commune_key", "month", "price")
    return grouped_median(tx, ["commune_key", "month"], "price", "median_price", also_in=(
        "month", lambda month: F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.add_months(month, k))))


def land_use_mix_by_commune(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Share of each land-use class in the land sold per commune key."""
    cur = current_rows(mutations).select("run_id", "idg", "commune")
    cls = classes.groupBy("run_id", "idg", "libelle").agg(F.sum("surface").alias("surface"))
    rows = with_commune_key(cur.join(cls, ["run_id", "idg"]), mutations)
    mix = rows.groupBy("commune_key", "libelle").agg(F.sum("surface").alias("surface_m2"))
    total = F.sum("surface_m2").over(Window.partitionBy("commune_key"))
    return mix.withColumn("share", F.col("surface_m2") / total)


def top_communes_by_sales(mutations: DataFrame, classes: DataFrame, top: int = 10) -> DataFrame:
    """For each year, the ``top`` commune keys with most transactions (ties by key)."""
    tx = (transactions(mutations, classes, with_commune=True)
          .where(F.col("commune_key").isNotNull())
          .withColumn("year", F.year("datemut")))
    counts = tx.groupBy("year", "commune_key").agg(F.count(F.lit(1)).alias("sales"))
    order = Window.partitionBy("year").orderBy(F.col("sales").desc(), F.col("commune_key").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("year", "rank", "commune_key", "sales"))


def vefa_share_by_year(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Share of off-plan sales per department (first two characters of idpar) and year."""
    tx = transactions(mutations, classes, with_commune=True)
    return (tx.withColumn("department", F.substring("first_idpar", 1, 2))
            .withColumn("year", F.year("datemut"))
            .groupBy("department", "year")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count_if(F.col("vefa")).alias("vefa_sales"))
            .withColumn("share", F.col("vefa_sales") / F.col("sales")))


# SQL (DuckDB dialect) stating the same results over the raw tables.
COMMUNE_SALES_SUMMARY_SQL = "WITH" + CURRENT_ROWS_SQL + """
SELECT commune_key, count(DISTINCT idmutation) AS sales, count(*) AS parcel_sales,
       sum(land_m2) AS land_m2
FROM cur_land GROUP BY commune_key"""

TRANSACTION_ROLLUP_SQL = "WITH" + TRANSACTIONS_SQL + """
SELECT idmutation, datemut, n_parcels, price, land_m2, typologie, vefa FROM tx"""

PRICE_PER_M2_BY_COMMUNE_SQL = "WITH" + TRANSACTIONS_SQL + """
SELECT commune_key, typologie, count(*) AS n, median(price / land_m2) AS median_price_m2
FROM tx WHERE land_m2 > 0 AND price > 1 GROUP BY ALL"""

MONTHLY_SALES_BY_COMMUNE_SQL = "WITH" + TRANSACTIONS_SQL + """,
m AS (SELECT commune_key, date_trunc('month', datemut)::DATE AS month, count(*) AS sales,
             sum(price) AS value FROM tx GROUP BY ALL),
cal AS (SELECT commune_key, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM m GROUP BY commune_key)
SELECT cal.commune_key, cal.month, coalesce(m.sales, 0) AS sales, coalesce(m.value, 0.0) AS value
FROM cal LEFT JOIN m ON cal.commune_key IS NOT DISTINCT FROM m.commune_key AND cal.month = m.month"""

ROLLING_12M_MEDIAN_PRICE_SQL = "WITH" + TRANSACTIONS_SQL + """,
t AS (SELECT commune_key, date_trunc('month', datemut)::DATE AS month, price FROM tx),
active AS (SELECT DISTINCT commune_key, month FROM t)
SELECT a.commune_key, a.month, count(*) AS n, median(t.price) AS median_price
FROM active a JOIN t ON a.commune_key IS NOT DISTINCT FROM t.commune_key
  AND t.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month
GROUP BY ALL"""

LAND_USE_MIX_BY_COMMUNE_SQL = "WITH" + CURRENT_ROWS_SQL + """,
mix AS (SELECT commune_key, libelle, sum(surface) AS surface_m2
        FROM cur_land JOIN staged_classes c USING (run_id, idg) GROUP BY ALL)
SELECT commune_key, libelle, surface_m2,
       surface_m2 / sum(surface_m2) OVER (PARTITION BY commune_key) AS share FROM mix"""

TOP_COMMUNES_BY_SALES_SQL = "WITH" + TRANSACTIONS_SQL + """,
c AS (SELECT year(datemut) AS year, commune_key, count(*) AS sales FROM tx
      WHERE commune_key IS NOT NULL GROUP BY ALL)
SELECT year, rank, commune_key, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY sales DESC, commune_key) AS rank FROM c)
WHERE rank <= 10"""

VEFA_SHARE_BY_YEAR_SQL = "WITH" + TRANSACTIONS_SQL + """
SELECT left(first_idpar, 2) AS department, year(datemut) AS year, count(*) AS sales,
       count(*) FILTER (WHERE vefa) AS vefa_sales,
       count(*) FILTER (WHERE vefa) / count(*) AS share
FROM tx GROUP BY ALL"""


def price_anomaly_flags(mutations: DataFrame, classes: DataFrame, min_sales: int = 20,
                        fence: float = 3.0) -> DataFrame:
    """Transactions whose price per m² lies beyond ``fence`` interquartile ranges.

    Quartiles are exact (linear interpolation) per (commune key, kind of
    property) with at least ``min_sales`` transactions; symbolic prices of 1
    and transactions without land never take part.
    """
    tx = priced_transactions(mutations, classes).select(
        "idmutation", "commune_key", "typologie", "price_m2")
    quart = (grouped_quantiles(tx, ["commune_key", "typologie"], "price_m2",
                               {"q1": 0.25, "q3": 0.75})
             .where(F.col("n") >= min_sales)
             .select(F.col("commune_key").alias("_ck"), F.col("typologie").alias("_ty"),
                     "q1", "q3"))
    joined = tx.join(quart, tx["commune_key"].eqNullSafe(quart["_ck"])
                     & tx["typologie"].eqNullSafe(quart["_ty"]))
    iqr = F.col("q3") - F.col("q1")
    direction = (F.when(F.col("price_m2") < F.col("q1") - fence * iqr, "low")
                 .when(F.col("price_m2") > F.col("q3") + fence * iqr, "high"))
    return (joined.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select("idmutation", "commune_key", "typologie", "price_m2", "direction"))


PRICE_ANOMALY_FLAGS_SQL = "WITH" + TRANSACTIONS_SQL + """,
t AS (SELECT idmutation, commune_key, typologie, price / land_m2 AS price_m2 FROM tx
      WHERE land_m2 > 0 AND price > 1),
q AS (SELECT commune_key, typologie, quantile_cont(price_m2, 0.25) AS q1,
             quantile_cont(price_m2, 0.75) AS q3 FROM t GROUP BY ALL HAVING count(*) >= 20)
SELECT idmutation, t.commune_key, t.typologie, price_m2,
       CASE WHEN price_m2 < q1 - 3 * (q3 - q1) THEN 'low' ELSE 'high' END AS direction
FROM t JOIN q ON t.commune_key IS NOT DISTINCT FROM q.commune_key
  AND t.typologie IS NOT DISTINCT FROM q.typologie
WHERE price_m2 < q1 - 3 * (q3 - q1) OR price_m2 > q3 + 3 * (q3 - q1)"""
