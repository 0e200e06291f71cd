"""Access to the Parquet tables a data folder holds, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the extraction domain, as the jobs read them.
ZONE_FILES = "zone_files"
TILE_RESPONSES = "tile_responses"
TILE_REQUESTS = "tile_requests"
STAGED_MUTATIONS = "staged_mutations"
STAGED_CLASSES = "staged_classes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
