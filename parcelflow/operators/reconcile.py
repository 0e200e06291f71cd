"""Staged rows against the fetch log they should have come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators import flatten

COMPARED = ("idpar", "idmutation", "vefa", "typologie", "datemut", "nature", *flatten.ADDRESS_FIELDS,
            "valeur_fonciere", "vendu")


def staged_batch_reconciliation(mutations: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run and batch: rows staged, rows the log yields, and how many of them match one to one.

    ``status``: ``no_log``, ``not_staged``, ``other_log`` (nothing matches),
    ``same`` or ``partial``. Equal rows are counted on both sides before they
    meet, so no join is needed and copies match as often as both sides have them.
    """
    staged = mutations.select("run_id", "batch", *COMPARED, F.lit(1).alias("s"), F.lit(0).alias("l"))
    logged = flatten.flatten_responses(responses).select(
        "run_id", F.col("zone_id").alias("batch"), *COMPARED, F.lit(0).alias("s"), F.lit(1).alias("l"))
    rows = (staged.unionByName(logged).groupBy("run_id", "batch", *COMPARED)
            .agg(F.sum("s").alias("s"), F.sum("l").alias("l")))
    out = rows.groupBy("run_id", "batch").agg(
        F.sum("s").alias("staged_rows"), F.sum("l").alias("log_rows"),
        F.sum(F.least("s", "l")).alias("matched_rows"))
    staged_n, log_n, matched = F.col("staged_rows"), F.col("log_rows"), F.col("matched_rows")
    return out.withColumn("status", F.when(log_n == 0, "no_log").when(staged_n == 0, "not_staged")
                          .when(matched == 0, "other_log")
                          .when((matched == staged_n) & (matched == log_n), "same")
                          .otherwise("partial"))
