"""The quality report kept up to date run by run, from saved counts per batch.

``add_batches`` reads newly staged rows once and saves, per batch, how often each
declared test fails, and the row ids it uses as bitmaps. ``report`` adds the saved
counts up and finds ids that several batches of a run share. Staged rows of earlier
loads are never read again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.id_sets import id_blocks, positions, repeated_ids
from parcelflow.operators.quality import DECLARED_TESTS, violation

BATCH = ("run_id", "batch")
COUNTED = [test for test in DECLARED_TESTS if test[2] != "unique"]


def _failures(mutations: DataFrame, classes: DataFrame) -> DataFrame:
    """(run_id, batch, failures): per batch of either table, the failures of each test in ``COUNTED``."""
    flags = None
    for name, table in (("mutations", mutations), ("classes", classes)):
        own = table.select(*BATCH, *[
            (F.coalesce(violation(check, F.col(column), argument), F.lit(False)) if of == name else F.lit(False)).alias(f"t{i}")
            for i, (of, column, check, argument) in enumerate(COUNTED)])
        flags = own if flags is None else flags.unionByName(own)
    counts = [F.count_if(f"t{i}").alias(f"t{i}") for i in range(len(COUNTED))]
    return flags.groupBy(*BATCH).agg(*counts).select(*BATCH, F.array(*[f"t{i}" for i in range(len(COUNTED))]).alias("failures"))


def add_batches(mutations: DataFrame, classes: DataFrame, folder: str) -> None:
    """Save the counts of newly staged batches; a batch that is added again replaces its earlier counts.

    Both tables must hold the batches whole. NULL batches count as one batch.
    """
    mutations, classes = (t.withColumn("batch", F.coalesce("batch", F.lit(""))) for t in (mutations, classes))
    # Ids repeated within the batch, by their place in the block's bitmap.
    repeated = (repeated_ids(mutations, *BATCH)
                .groupBy(*BATCH, F.bitmap_bucket_number("idg").alias("block"))
                .agg(F.collect_list(F.bitmap_bit_position("idg").cast("int")).alias("repeated")))
    blocks = id_blocks(mutations, *BATCH).drop("n").join(repeated, [*BATCH, "block"], "left")
    (_failures(mutations, classes).unionByName(blocks, allowMissingColumns=True).withColumn("added", F.lit(time.time_ns()))
     .write.mode("append").parquet(folder))


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared test per run, passing ones included, from the saved counts.

    Columns: run_id, table_name, column_name, check_name, failures, passed.
    """
    saved = spark.read.parquet(folder)
    # Each load writes one row of counts per batch; the last one is in force.
    latest = saved.where(F.col("failures").isNotNull()).groupBy(*BATCH).agg(F.max("added").alias("added"))
    rows = saved.join(latest, (saved["batch"] == latest["batch"]) & saved["run_id"].eqNullSafe(latest["run_id"])
                      & (saved["added"] == latest["added"]), "left_semi")

    tests = F.array(*[F.struct(*[F.lit(text).alias(name) for name, text in
                                 zip(("table_name", "column_name", "check_name"), test)]) for test in COUNTED])
    counted = (rows.where(F.col("failures").isNotNull())
               .select("run_id", F.explode(F.arrays_zip(tests.alias("test"), F.col("failures").alias("n"))).alias("t"))
               .groupBy("run_id", "t.test").agg(F.sum("t.n").alias("failures"))
               .select("run_id", "test.*", "failures"))

    blocks = rows.where(F.col("ids").isNotNull())
    per_block = blocks.groupBy("run_id", "block").agg(
        F.sum(F.bitmap_count("ids")).alias("n"), F.bitmap_count(F.bitmap_or_agg("ids")).alias("distinct"),
        F.sum(F.coalesce(F.size("repeated"), F.lit(0))).alias("repeated"))
    # Where batches share ids, the ids themselves are counted; elsewhere the batches' own repeats add up.
    shared = per_block.where(F.col("n") > F.col("distinct")).select("run_id", "block")
    ids = (blocks.join(shared, ["run_id", "block"], "left_semi")
           .select("run_id", "block", F.explode(F.concat(
               positions(F.col("ids")), F.coalesce("repeated", F.array().cast("array<int>")))).alias("id"))
           .groupBy("run_id", "block", "id").count().where(F.col("count") > 1))
    found = (per_block.where(F.col("n") == F.col("distinct")).select("run_id", "repeated")
             .unionByName(ids.select("run_id", F.lit(1).cast("long").alias("repeated"))))
    none = rows.where(F.col("failures").isNotNull()).select("run_id", F.lit(0).cast("long").alias("repeated"))
    unique = found.unionByName(none).groupBy("run_id").agg(F.sum("repeated").alias("failures")).select(
        "run_id", F.lit("mutations").alias("table_name"), F.lit("idg").alias("column_name"),
        F.lit("unique").alias("check_name"), "failures")
    return counted.unionByName(unique).withColumn("passed", F.col("failures") == 0)
