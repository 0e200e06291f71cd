"""Folders of Parquet files: load staged batches into the curated tables, publish exports as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.plans.consolidate import consolidate_run, publish_views
from parcelflow.sources.staging_files import pair_batch_files, read_batches, read_prefixed


class MissingClassFiles(RuntimeError):
    """Parcel files without their class twin; nothing was loaded."""


def consolidate_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load every staged parcel file of a folder with its class twin; report each file's share.

    The rows of all files are consolidated together and exported to
    ``out_dir``. A missing twin fails the load before anything is written;
    class files without a parcel file are ignored. The report has, per batch,
    the rows read from its two files and how many of them, and of what value
    and area, the curated tables hold.
    """
    paired, missing, _ = pair_batch_files(spark, folder)
    lacking = missing.count()
    if lacking:
        examples = ", ".join(r.batch for r in missing.orderBy("batch").limit(10).collect())
        raise MissingClassFiles(f"{lacking} parcel files have no class file, among them: {examples}")
    parcels = read_batches(spark, folder, "mutations").withColumn("run_id", F.lit(0))
    classes = read_batches(spark, folder, "classes").withColumn("run_id", F.lit(0))
    curated, curated_classes = consolidate_run(spark, parcels, classes, out_dir, run_id=0)
    batch_of = parcels.select("idg", "batch")
    read = [parcels.groupBy("batch").agg(F.count(F.lit(1)).alias("parcel_rows")),
            classes.groupBy("batch").agg(F.count(F.lit(1)).alias("class_rows")),
            curated.join(batch_of, "idg").groupBy("batch").agg(
                F.count(F.lit(1)).alias("kept_parcels"), F.sum("valeur_fonciere").alias("kept_value")),
            curated_classes.join(batch_of, "idg").groupBy("batch").agg(
                F.count(F.lit(1)).alias("kept_classes"), F.sum("surface").alias("kept_surface"))]
    report = paired.select("batch")
    for part in read:
        report = report.join(part, "batch", "left")
    counts = ["parcel_rows", "class_rows", "kept_parcels", "kept_classes"]
    return report.select("batch", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                         *[F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c)
                           for c in ("kept_value", "kept_surface")])


def publish_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a folder's exports as the views ``mutations`` and ``classes``; total both per run.

    A view holds the rows of all Parquet files directly in the folder whose
    names start with its own.
    """
    publish_views(read_prefixed(spark, folder, "mutations"), read_prefixed(spark, folder, "classes"))
    totals = []
    for view, amount in (("mutations", "valeur_fonciere"), ("classes", "surface")):
        rows = spark.table(view)
        run = F.col("run_id") if "run_id" in rows.columns else F.lit(None)
        totals.append(rows.groupBy(run.cast("bigint").alias("run_id")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.col(amount).cast("double")).alias("amount"))
            .select(F.lit(view).alias("view_name"), "run_id", "rows", "amount"))
    return totals[0].unionByName(totals[1])
