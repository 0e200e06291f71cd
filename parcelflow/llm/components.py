"""Connected components of a link table, by alternating star operations.

Every round turns each node's links into links to its smallest neighbour, first
towards larger nodes, then towards smaller ones. Components become stars around
their smallest node in logarithmically many rounds, and no node's neighbours are
ever gathered in one place: a round is two aggregations and two joins. Each
round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import checkpoint_dir


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("high", "low") % 1_000_000_007).alias("mark")).first()
    return row["n"], row["mark"]


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) of every linked node but the smallest of each component.

    ``links`` has two long columns, the ends of each link, in any order and
    repeated at will. The label is the smallest node of the component.
    """
    checkpoint_dir(links.sparkSession)
    one, other = (F.col(c) for c in links.columns)
    edges = (links.where(one != other)
             .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
             .distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).unionAll(
            edges.select(F.col("low").alias("node"), F.col("high").alias("next")))
        smallest = (around.groupBy("node").agg(F.min("next").alias("least"))
                    .select("node", F.least("node", "least").alias("least")))
        outward = (around.where(F.col("next") > F.col("node")).join(smallest, "node")
                   .select(F.col("next").alias("high"), F.col("least").alias("low")).distinct())
        lowest = outward.groupBy("high").agg(F.min("low").alias("least"))
        inward = (outward.join(lowest, "high").where(F.col("low") != F.col("least"))
                  .select(F.col("low").alias("high"), F.col("least").alias("low")))
        edges = inward.unionAll(lowest.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("label"))
