"""Exact grouped quantiles without gathering a group in memory or in one task.

``percentile``/``median`` keep every distinct value of a group in one hash map,
which fails for a hot group (one commune can hold a tenth of all sales). Here
equal values are counted first, then counted again by value range. The range
counts tell which ranges hold the order statistics wanted, and only those are
sorted, each range on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of values per factor e: each spans about 1.6 % of a value's size.
RANGES_PER_E = 64


def value_range(value: Column) -> Column:
    """The number of the range a value lies in; greater values never lie in lower ranges."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * RANGES_PER_E)).cast("long")


def grouped_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      quantiles: dict[str, float], keep_if_any: str | None = None,
                      also_in: tuple[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For a group of ``n`` values sorted ascending, quantile ``q`` sits at the
    1-based position ``1 + (n - 1) * q``; between two positions the values are
    interpolated. ``q = 0.5`` is the median (the mean of the two middle values
    when ``n`` is even). NULL values are ignored. Output: ``group_cols``, ``n``
    and one column per entry of ``quantiles``. With ``keep_if_any`` (a boolean
    column), only groups where some row has it true are returned.

    ``also_in`` is for overlapping groups, such as trailing months: one of the group
    columns, and a function from its value to the array of all values whose groups the
    row counts in. Only range counts are copied to those, and the values of the
    ranges that hold the quantiles. Groups without a row of their own are left out.
    """
    groups = list(group_cols)
    keep = F.col(keep_if_any) if keep_if_any else F.lit(True)
    counts = (df.where(F.col(value_col).isNotNull())
              .select(*groups, F.col(value_col).alias("_v"), keep.alias("_keep"))
              .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"), F.max("_keep").alias("_keep"))
              .withColumn("_range", value_range(F.col("_v"))))

    whole = Window.partitionBy(*groups)
    upward = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_range = counts.groupBy(*groups, "_range").agg(F.sum("_c").alias("_c"), F.max("_keep").alias("_keep"))
    if also_in:
        column, targets = also_in
        per_range = (per_range.withColumn("_source", F.col(column)).withColumn(column, F.explode(targets(F.col(column))))
                     .groupBy(*groups, "_range").agg(
                         F.sum("_c").alias("_c"), F.max(F.col("_keep") & (F.col("_source") == F.col(column))).alias("_keep"),
                         F.collect_set("_source").alias("_sources")))
    ranges = (per_range
              .withColumn("_below", F.sum("_c").over(upward) - F.col("_c"))
              .withColumn("_n", F.sum("_c").over(whole))
              .withColumn("_keep", F.max("_keep").over(whole)).where("_keep"))
    places = {name: F.lit(1.0) + (F.col("_n") - 1) * F.lit(q) for name, q in quantiles.items()}

    def holds(rank: Column) -> Column:
        return (F.col("_below") < rank) & (rank <= F.col("_below") + F.col("_c"))

    wanted = reduce(or_, [holds(end(p)) for p in places.values() for end in (F.floor, F.ceil)])
    ranges = ranges.where(wanted)
    own = {g: F.col(g) for g in groups}
    if also_in:
        ranges, own[column] = ranges.withColumn("_source", F.explode("_sources")), F.col("_source")
    ranges = ranges.select(*[own[g].alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_range").alias("_r"),
                           *([F.col(column).alias("_target")] if also_in else []), "_below", "_n")
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)])
    in_range = (Window.partitionBy(*groups, "_range").orderBy("_v")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = counts.join(ranges, same & (F.col("_range") == F.col("_r")))
    if also_in:
        rows = rows.withColumn(column, F.col("_target"))
    rows = (rows
            .withColumn("_below", F.col("_below") + F.sum("_c").over(in_range) - F.col("_c"))
            .where(wanted))
    picks = []
    for name, place in places.items():
        low, high = (F.max(F.when(holds(end(place)), F.col("_v"))) for end in (F.floor, F.ceil))
        picks.append((low + (high - low) * F.max(place - F.floor(place))).alias(name))
    # Counting the flag keeps it in this branch too, so that both read the same shuffle.
    return (rows.groupBy(*groups).agg(F.max("_n").alias("n"), *picks, F.count("_keep").alias("_flags"))
            .where(F.col("_flags") > 0).drop("_flags"))


def grouped_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                   out: str = "median", keep_if_any: str | None = None,
                   also_in: tuple[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Exact median per group (mean of the two middle values for even n)."""
    return grouped_quantiles(df, group_cols, value_col, {out: 0.5}, keep_if_any, also_in)
