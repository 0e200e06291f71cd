"""Joins against lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_lookup(big: DataFrame, lookup: DataFrame, big_key: Column, lookup_key: str,
                  *value_columns: str) -> DataFrame:
    """Left-join the value columns of a lookup onto ``big`` by one key.

    Spark broadcasts the lookup if its size in bytes allows, else both sides are
    shuffled and adaptive execution splits skewed keys.
    """
    side = lookup.select(F.col(lookup_key).alias("__lookup_key"), *value_columns)
    return big.join(side, big_key == F.col("__lookup_key"), "left").drop("__lookup_key")
