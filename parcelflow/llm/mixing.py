"""Mixing the sources of a corpus to target weights.

Every document gets a random key by hash. Within each source, documents are
ordered by that key, and running totals of their words tell where the source's
budget ends. The running totals are distributed: keys are cut into ranges, the
ranges' totals are added up first, and then each range is summed by itself, so a
source of any size is spread over many tasks. A source whose target exceeds its
size is taken whole as often as it fits, and then in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.tables import saved

RANGE_ROWS = 1_000        # documents in a range of keys, about
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Column, most_epochs: int = 3) -> DataFrame:
    """``sizes`` (source, source_size, ...) with the ``target`` of each source.

    The sources share the total of all sizes by weight. A target stops at
    ``most_epochs`` times its source's size, and the others share the excess by
    weight. So sources stop in the order of size per weight, and the first
    that need not stop gives the common rate of all later ones. Sources without
    words come first and get nothing.
    """
    ranked = (sizes.withColumn("_weight", weights).withColumn("_cap", F.col("source_size") * most_epochs)
              .withColumn("_at", F.row_number().over(Window.orderBy(
                  F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last()))))
    order = Window.orderBy("_at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rated = (ranked
             .withColumn("_left", F.sum("source_size").over(everything)
                         - F.coalesce(F.sum("_cap").over(before), F.lit(0)))
             .withColumn("_weights", F.sum("_weight").over(everything)
                         - F.coalesce(F.sum("_weight").over(before), F.lit(0)))
             .withColumn("_rate", F.col("_left") / F.col("_weights"))
             .withColumn("_open", F.col("_rate") * F.col("_weight") < F.col("_cap")))
    rate = F.min(F.when(F.col("_open"), F.struct("_at", "_rate"))).over(everything)
    return (rated.withColumn("_common", rate["_rate"])
            .withColumn("target", F.least(F.col("_cap").cast("double"),
                                          F.coalesce(F.col("_common") * F.col("_weight"), F.col("_cap").cast("double"))))
            .select(*sizes.columns, "target"))


def cycling_weights(weights: tuple[int, ...]) -> Column:
    """Weights dealt to sources in the order of their names' code points, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return F.element_at(F.array(*(F.lit(w) for w in weights)), (turn + 1).cast("int"))


def mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_epochs: int = 3, seed: int = 17,
        with_row: bool = False) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row of ``documents``.

    ``size`` is a text's number of words, 0 if it is null. ``taken`` is how many
    of its words the mix takes, repeats counted: the document's size times the
    whole epochs of its source, plus its share of the last one, where the
    document that the budget ends in gives just the words that fill it. Sources
    named null form one source. Rows that share a ``doc_id``, or have none, are
    ordered by their size; equal rows get different parts of the budget. The same
    rows and seed always give the same mix. ``with_row`` adds ``row``, the whole
    input row as a struct, for callers whose ids don't tell rows apart.
    """
    row = ["row"] if with_row else []
    if with_row:
        documents = documents.withColumn("row", F.struct(*documents.columns))
    sized = saved(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                   .cast("long").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("key"), *row),
                  "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    # Read back from a file, the table has an exact size, by which Spark decides whether to broadcast it.
    budgets = saved(source_targets(totals, cycling_weights(weights), most_epochs)
               .withColumn("_budget", F.round("target").cast("long"))
               .withColumn("_epochs", F.when(F.col("source_size") > 0, F.expr("_budget div source_size")).otherwise(0))
               .withColumn("_rest", F.col("_budget") - F.col("_epochs") * F.col("source_size"))
               .withColumn("_ranges", F.ceil(F.col("_rows") / RANGE_ROWS)), "source-budgets")
    same_source = F.col("source").eqNullSafe(F.col("_of"))
    in_range = (sized.join(budgets.withColumnRenamed("source", "_of"), same_source)
                .withColumn("_range", F.floor((F.shiftrightunsigned("key", 32) / F.lit(float(1 << 32))) * F.col("_ranges"))))
    starts = saved(in_range.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
              .withColumn("_start", F.sum("_sum").over(Window.partitionBy("source").orderBy("_range")) - F.col("_sum"))
              .select(F.col("source").alias("_of2"), F.col("_range").alias("_range2"), "_start"), "range-starts")
    inside = (Window.partitionBy("source", "_range")
              .orderBy("key", "doc_id", "size", *(F.xxhash64(c) for c in row))
              .rowsBetween(Window.unboundedPreceding, 0))
    before = F.col("_start") + F.col("_inside") - F.col("size")
    return (in_range.withColumn("_inside", F.sum("size").over(inside))
            .join(starts, F.col("source").eqNullSafe(F.col("_of2")) & (F.col("_range") == F.col("_range2")))
            .select(*row, "doc_id", "size", "source_size", "target",
                    (F.col("_epochs") * F.col("size")
                     + F.greatest(F.lit(0), F.least("size", F.col("_rest") - before))).alias("taken")))
