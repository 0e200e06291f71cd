"""Reading text tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.session import configure, scratch_path
from parcelflow.sources.tables import read_table

# Texts vary from nothing to megabytes, so batches handed to Python are bounded
# by bytes as well as by rows.
BATCH_BYTES = str(8 * 1024 * 1024)


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    bound_batches(spark)
    return read_table(spark, data_dir, name)


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs only its own tasks and nothing is computed twice.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
