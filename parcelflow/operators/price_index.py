"""A yearly index of land prices that compares like with like.

The logarithm of a sale's price per m² is modelled as the effect of its cell (commune,
kind of property, size of land) plus the effect of its year, by least squares. Cells
that sell more in one year than in another therefore do not move the index.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.analytics import priced_transactions
from parcelflow.operators.markets import size_class

CELL = ("commune_key", "typologie", "size")


def year_equations(sales: DataFrame) -> DataFrame:
    """The normal equations of the year effects, the cells' effects removed.

    ``sales`` has the columns of ``CELL``, ``year`` and ``y``. One row per pair of years
    that share a cell: (year, other, n, weight, excess). On the diagonal, ``n`` counts the
    year's sales and ``excess`` sums how far they lie above the means of their cells.
    """
    cells = (sales.groupBy(*CELL, "year").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"))
             .groupBy(*CELL).agg(F.collect_list(F.struct("year", "n", "s")).alias("years"),
                                 F.sum("n").alias("n"), F.sum("s").alias("s")))   # a cell has one entry per year
    one = cells.select("years", "n", (F.col("s") / F.col("n")).alias("mean"), F.explode("years").alias("t"))
    two = one.select("n", "mean", "t", F.explode("years").alias("u"))
    same = F.col("t.year") == F.col("u.year")
    return two.groupBy(F.col("t.year").alias("year"), F.col("u.year").alias("other")).agg(
        F.sum(F.when(same, F.col("t.n")).otherwise(0)).alias("n"),
        F.sum(F.when(same, F.col("t.n")).otherwise(0) - F.col("t.n") * F.col("u.n") / F.col("n")).alias("weight"),
        F.sum(F.when(same, F.col("t.s") - F.col("t.n") * F.col("mean")).otherwise(0.0)).alias("excess"))


def solve_years(equations: list[tuple[int, int, int, float, float]]) -> list[tuple[int, int, float | None]]:
    """(year, sales, index) from the rows of ``year_equations``.

    The index is 100 in the year with the most sales (the earliest of equals), and None
    in years that no chain of common cells links to it.
    """
    sales = {year: n for year, other, n, _, _ in equations if year == other}
    if not sales:
        return []
    base = min(sales, key=lambda year: (-sales[year], year))
    common: dict[int, set[int]] = {year: set() for year in sales}
    for year, other, *_ in equations:
        common[year].add(other)
    linked, ahead = {base}, [base]
    while ahead:
        new = common[ahead.pop()] - linked
        linked |= new
        ahead += new
    free = sorted(linked - {base})
    place = {year: i for i, year in enumerate(free)}
    matrix, right = np.zeros((len(free), len(free))), np.zeros(len(free))
    for year, other, _, weight, excess in equations:
        if year in place and other in place:
            matrix[place[year], place[other]] = weight
        if year == other and year in place:
            right[place[year]] = excess
    effects = dict(zip(free, np.linalg.solve(matrix, right))) | {base: 0.0}
    return [(year, sales[year], 100 * float(np.exp(effects[year])) if year in linked else None) for year in sorted(sales)]


def like_for_like_price_index(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """Per year with a sale: sales, and the index of land prices per m² (100 in the busiest year)."""
    sales = priced_transactions(mutations, classes).select(
        "commune_key", "typologie", size_class(F.col("land_m2")).alias("size"),
        F.year("datemut").alias("year"), F.log("price_m2").alias("y"))
    # One row per pair of calendar years reaches the driver.
    rows = [tuple(row) for row in year_equations(sales.where(F.col("year").isNotNull())).collect()]
    return mutations.sparkSession.createDataFrame(solve_years(rows), "year int, sales bigint, index double")
