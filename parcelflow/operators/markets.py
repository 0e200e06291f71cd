"""Prices spread over parcels, market totals, comparable sales and postcode repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import saved
from parcelflow.operators.analytics import priced_transactions
from parcelflow.operators.current import (CURRENT_ROWS_SQL, TRANSACTIONS_SQL, current_rows,
                                          current_rows_with_land)

# Land sizes (m²) from which a property counts as the next size class.
SIZE_CLASSES = (250, 1000, 5000)
COMPARABLE_DAYS = 730
# Sales are grouped by periods of this many days, so a busy commune is split over tasks.
PERIOD_DAYS = 365


def priced_parcels(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Current rows with land and ``allocated_price``, their part of the disposition's price.

    The price goes to the parcels sold (to all if none is marked as sold), by
    land area, or equally when they have no land.
    """
    disposition = Window.partitionBy("idmutation", "valeur_fonciere")
    sold = F.coalesce("vendu", F.lit(False))
    rows = (current_rows_with_land(mutations, classes)
            .withColumn("_takes", sold | ~F.bool_or(sold).over(disposition))
            .withColumn("_land", F.when(F.col("_takes"), F.col("land_m2")))
            .withColumn("_total", F.sum("_land").over(disposition))
            .withColumn("_n", F.count("_land").over(disposition)))
    part = F.when(F.col("_total") > 0, F.col("_land") / F.col("_total")).otherwise(1 / F.col("_n"))
    return (rows.withColumn("allocated_price",
                            F.when(F.col("_takes"), F.col("valeur_fonciere") * part).otherwise(0.0))
            .drop("_takes", "_land", "_total", "_n"))


def parcel_price_allocation(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    return priced_parcels(mutations, classes).select(
        "idmutation", "idpar", "datemut", "valeur_fonciere", "land_m2", "allocated_price")


def market_cube(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Sales, parcels, value and land for every combination of year, place and kind of property.

    Places are communes, departments or everywhere. A column that a subtotal
    leaves out is NULL. A transaction counts once in each group it touches.
    """
    rows = saved(priced_parcels(mutations, classes).select(
        F.year("datemut").alias("year"), F.substring("idpar", 1, 2).alias("department"),
        F.substring("idpar", 1, 5).alias("commune_code"), "typologie", "idmutation", "idpar",
        "allocated_price", "land_m2"), "priced_parcels")
    keys = ["year", "department", "commune_code", "typologie"]
    levels = [[*year, *place, *kind] for year in (["year"], [])
              for place in (["department", "commune_code"], ["department"], [])
              for kind in (["typologie"], [])]
    types = dict(rows.dtypes)

    def groups_of(field) -> Column:
        """The group of each level that a row, or an entry of finest groups, belongs to."""
        return F.array(*[F.struct(F.lit(number).alias("level"), *[
            (field(k) if k in level else F.lit(None).cast(types[k])).alias(k) for k in keys])
            for number, level in enumerate(levels)])

    def counted(item: str, out: str) -> DataFrame:
        """In how many groups' rows each transaction or parcel occurs: once in each, told from its few finest groups."""
        finest = rows.where(F.col(item).isNotNull()).groupBy(item).agg(F.collect_set(F.struct(*keys)).alias("_finest"))
        groups = F.when(F.size("_finest") == 1, groups_of(lambda k: F.col("_finest")[0][k])).otherwise(
            F.array_distinct(F.flatten(F.transform("_finest", lambda g: groups_of(lambda k: g[k])))))
        return finest.select(F.explode(groups).alias("_g")).groupBy("_g").agg(F.count(F.lit(1)).alias(out))

    sums = (rows.groupBy(*keys).agg(F.sum("allocated_price").alias("value"), F.sum("land_m2").alias("land_m2"))
            .select(F.explode(groups_of(F.col)).alias("_g"), "value", "land_m2"))
    parts = sums.unionByName(counted("idmutation", "sales"), True).unionByName(counted("idpar", "parcels"), True)
    return parts.groupBy("_g").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sales", "parcels")],
        *[F.sum(c).alias(c) for c in ("value", "land_m2")]).select(
        *[F.col("_g")[k].alias(k) for k in keys], "sales", "parcels", "value", "land_m2")


def size_class(land: Column) -> Column:
    """0 for the smallest properties, one more for each limit in ``SIZE_CLASSES`` that the land reaches."""
    return sum((F.round(land, 2) >= limit).cast("int") for limit in SIZE_CLASSES)


def comparable_sales(mutations: DataFrame, classes: DataFrame, most: int = 5,
                     least: int = 3) -> DataFrame:
    """What each sold property was worth by the latest comparable sales before it.

    Comparable sales share the commune, kind of property and size class and lie
    at most two years back. Each period is handled on its own: the last sales
    of a period are copied to the periods that can still look back to them.
    """
    size = size_class(F.col("land_m2"))
    day = F.unix_date("datemut")
    sales = priced_transactions(mutations, classes).select(
        "idmutation", "commune_key", "typologie", size.alias("size"), day.alias("day"),
        "price", "land_m2", "price_m2", F.floor(day / PERIOD_DAYS).alias("period"))
    group = ["commune_key", "typologie", "size", "period"]
    latest = Window.partitionBy(*group).orderBy(F.desc("day"), F.desc("idmutation"))
    last = sales.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= most).drop("_r")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(-(-COMPARABLE_DAYS // PERIOD_DAYS))))
    carried = (last.withColumn("_k", ahead).withColumn("period", F.col("period") + F.col("_k"))
               .drop("_k").withColumn("own", F.lit(False)))
    before = Window.partitionBy(*group).orderBy("day", "idmutation").rowsBetween(-most, -1)
    rows = (sales.withColumn("own", F.lit(True)).unionByName(carried)
            .withColumn("_before", F.collect_list(F.struct("day", "price_m2")).over(before))
            .where("own"))
    near = F.filter("_before", lambda s: s["day"] >= F.col("day") - COMPARABLE_DAYS)
    prices = F.array_sort(F.transform(near, lambda s: s["price_m2"]))
    rows = rows.withColumn("_p", prices).withColumn("comparables", F.size("_p"))
    low = F.get("_p", F.floor((F.col("comparables") - 1) / 2).cast("int"))
    high = F.get("_p", F.floor(F.col("comparables") / 2).cast("int"))
    return rows.where(F.col("comparables") >= least).select(
        "idmutation", "comparables", ((low + high) / 2 * F.col("land_m2")).alias("estimate"), "price")


def with_repaired_postcodes(mutations: DataFrame) -> DataFrame:
    """All current rows with ``repaired``, their best known postcode, and its ``source``.

    ``kept``: the row's own is valid. ``zeros``: leading zeros were missing.
    ``commune``: the most frequent postcode of the commune code. ``none``: the
    commune has no valid postcode.
    """
    rows = current_rows(mutations).withColumn("commune_code", F.substring("idpar", 1, 5))
    code = F.col("codepostal")
    valid = F.coalesce(code.rlike(r"^[0-9]{5}\z"), F.lit(False))
    counts = rows.where(valid).groupBy("commune_code", "codepostal").agg(F.count(F.lit(1)).alias("n"))
    # A commune has a handful of postcodes; the smallest wins a tie.
    known = counts.groupBy("commune_code").agg(
        F.collect_set("codepostal").alias("_known"),
        F.min(F.struct(-F.col("n"), "codepostal"))["codepostal"].alias("_usual"))
    padded = F.when(code.rlike(r"^[0-9]{1,4}\z"), F.lpad(code, 5, "0"))
    zeros = F.coalesce(F.array_contains("_known", padded), F.lit(False))
    source = (F.when(valid, "kept").when(zeros, "zeros").when(F.col("_usual").isNotNull(), "commune")
              .otherwise("none"))
    return (rows.join(known, "commune_code", "left")
            .withColumn("repaired", F.when(valid, code).when(zeros, padded).otherwise(F.col("_usual")))
            .withColumn("source", source).drop("commune_code", "_known", "_usual"))


# SQL (DuckDB dialect) stating the same results over the raw tables.
_PRICED_PARCELS_SQL = CURRENT_ROWS_SQL + """,
takes AS (SELECT *, vendu OR NOT bool_or(vendu) OVER (PARTITION BY idmutation, valeur_fonciere) AS takes FROM cur_land),
shares AS (SELECT *, sum(land_m2) FILTER (WHERE takes) OVER w AS total, count(*) FILTER (WHERE takes) OVER w AS n
           FROM takes WINDOW w AS (PARTITION BY idmutation, valeur_fonciere)),
priced AS (SELECT *, CASE WHEN NOT takes THEN 0 WHEN total > 0 THEN valeur_fonciere * land_m2 / total
                          ELSE valeur_fonciere / n END AS allocated_price FROM shares)"""

PARCEL_PRICE_ALLOCATION_SQL = "WITH" + _PRICED_PARCELS_SQL + """
SELECT idmutation, idpar, datemut, valeur_fonciere, land_m2, allocated_price FROM priced"""

MARKET_CUBE_SQL = "WITH" + _PRICED_PARCELS_SQL + """,
r AS (SELECT year(datemut) AS year, left(idpar, 2) AS department, left(idpar, 5) AS commune_code, * FROM priced)
SELECT year, department, commune_code, typologie, count(DISTINCT idmutation) AS sales,
       count(DISTINCT idpar) AS parcels, sum(allocated_price) AS value, sum(land_m2) AS land_m2
FROM r GROUP BY CUBE (year), ROLLUP (department, commune_code), CUBE (typologie)"""

COMPARABLE_SALES_SQL = "WITH" + TRANSACTIONS_SQL + """,
s AS (SELECT *, price / land_m2 AS price_m2,
             CASE WHEN round(land_m2, 2) < 250 THEN 0 WHEN round(land_m2, 2) < 1000 THEN 1
                  WHEN round(land_m2, 2) < 5000 THEN 2 ELSE 3 END AS size FROM tx WHERE land_m2 > 0 AND price > 1),
p AS (SELECT a.idmutation, a.land_m2, a.price, b.price_m2
      FROM s a JOIN s b ON a.commune_key IS NOT DISTINCT FROM b.commune_key
       AND a.typologie IS NOT DISTINCT FROM b.typologie AND a.size = b.size
       AND (b.datemut, b.idmutation) < (a.datemut, a.idmutation) AND b.datemut >= a.datemut - 730
      QUALIFY row_number() OVER (PARTITION BY a.idmutation ORDER BY b.datemut DESC, b.idmutation DESC) <= 5)
SELECT idmutation, count(*) AS comparables, median(price_m2) * any_value(land_m2) AS estimate, any_value(price) AS price
FROM p GROUP BY idmutation HAVING count(*) >= 3"""

POSTCODE_REPAIR_SQL = "WITH" + CURRENT_ROWS_SQL + """,
r AS (SELECT *, left(idpar, 5) AS code, coalesce(regexp_full_match(codepostal, '[0-9]{5}'), false) AS valid FROM cur),
known AS (SELECT code, codepostal AS k, count(*) AS n FROM r WHERE valid GROUP BY ALL),
usual AS (SELECT code, k AS u FROM known QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, k) = 1)
SELECT idmutation, idpar, datemut, codepostal, coalesce(z.k, u) AS repaired,
       CASE WHEN z.k IS NOT NULL THEN 'zeros' WHEN u IS NOT NULL THEN 'commune' ELSE 'none' END AS source
FROM r LEFT JOIN usual ON r.code = usual.code
LEFT JOIN known z ON r.code = z.code AND regexp_full_match(codepostal, '[0-9]{1,4}') AND z.k = lpad(codepostal, 5, '0')
WHERE NOT valid"""
