"""A persistent table of the current state of every batch, merged in place.

Rows are stored in Parquet partitioned by a hash bucket of ``batch``. A
merge reads only the buckets its updates touch, resolves each batch to the
rows of its latest run, and rewrites just those buckets with a dynamic
partition overwrite, so re-running a merge with the same input changes
nothing and untouched buckets are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.operators.history import PRICED_KEY, rows_of_latest_runs
from parcelflow.session import checkpoint_dir, exists

MERGE_BUCKETS = 64


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("batch"), F.lit(buckets)).cast("int")


def resolve_current(rows: DataFrame, key=PRICED_KEY) -> DataFrame:
    """Per batch keep only its latest run's rows; per key the lowest idg."""
    latest = rows_of_latest_runs(rows, ts="source_ts", run="source_run_id")
    per_key = Window.partitionBy("batch", *key).orderBy("idg")
    return (latest.withColumn("_k", F.row_number().over(per_key)).where(F.col("_k") == 1)
            .drop("_k"))


def merge_into_current(spark: SparkSession, table_path: str, updates: DataFrame,
                       buckets: int = MERGE_BUCKETS) -> None:
    """Merge rows of (batch, run) into the table; see the module docstring.

    ``updates`` carries the table's columns: the row attributes, ``idg``,
    ``source_run_id`` and ``source_ts`` (the run's staging time).
    """
    checkpoint_dir(spark)
    updates = updates.withColumn("bucket", _bucket(buckets))
    combined = updates
    if exists(spark, table_path):
        # At most ``buckets`` small integers reach the driver, to prune the read.
        touched = [r.bucket for r in updates.select("bucket").distinct().collect()]
        if not touched:
            return
        existing = spark.read.parquet(table_path).where(F.col("bucket").isin(touched))
        combined = existing.unionByName(updates.select(*existing.columns))
    merged = resolve_current(combined)
    # The merged rows are written to the reliable checkpoint folder first, so
    # the overwrite never reads the files it replaces.
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table_path))


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop("bucket")
