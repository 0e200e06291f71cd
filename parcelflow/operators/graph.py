"""Property groups: parcels connected by being sold in the same transaction.

Instead of linking every pair of parcels of a transaction, each parcel is linked
to the smallest one sold with it, so a 300-parcel portfolio sale adds 299 links,
not 45,000. Parcels that were only ever sold alone have no link, and the search
for components never sees them. The search alternates star operations: every
round turns each parcel's links into links to its smallest neighbour, first for
larger parcels, then for smaller ones, until components are stars around their
smallest parcel. Each round's links are checkpointed to the shared folder, which
keeps the plan short and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.session import checkpoint_dir, saved


def sale_edges(mutations: DataFrame) -> DataFrame:
    """Distinct (idpar, idmutation) pairs of all staged rows."""
    return (mutations.where(F.col("idpar").isNotNull() & F.col("idmutation").isNotNull())
            .select("idpar", "idmutation").distinct())


def component_labels(links: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(idpar, label) of every linked parcel but the smallest of each component, which is the label.

    ``links`` has the columns high and low, with high > low. Long chains converge in
    a logarithmic number of rounds.
    """
    checkpoint_dir(links.sparkSession)
    links = links.distinct().checkpoint()
    # Stars stay as they are; the sum doesn't depend on the order of links.
    state = F.struct(F.count(F.lit(1)).alias("links"), F.sum(F.xxhash64("high", "low") % 1_000_000_007).alias("mark"))
    before = links.agg(state).first()[0]
    for _ in range(max_rounds):
        around = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = around.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("low"), F.least("high", "least").alias("least"))
        outward = links.join(smallest, "low").select("high", F.col("least").alias("low"))
        # Dealt out once for the three steps that go by the larger parcel.
        outward = outward.repartition("high").distinct()
        lowest = outward.groupBy("high").agg(F.min("low").alias("least"))
        inward = outward.join(lowest, "high").where(F.col("low") != F.col("least")).select(
            F.col("low").alias("high"), F.col("least").alias("low"))
        links = inward.unionAll(lowest.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        after = links.agg(state).first()[0]
        if after == before:
            return links.select(F.col("high").alias("idpar"), F.col("low").alias("label"))
        before = after
    raise RuntimeError(f"links still changing after {max_rounds} rounds")


def property_groups(mutations: DataFrame) -> DataFrame:
    """One row per parcel: its group (smallest idpar), group size and transactions."""
    edges = saved(sale_edges(mutations), "sale_edges")
    sales = edges.groupBy("idmutation").agg(F.min("idpar").alias("low"), F.count(F.lit(1)).alias("n"))
    links = (edges.join(sales.where(F.col("n") > 1), "idmutation").where(F.col("idpar") != F.col("low"))
             .select(F.col("idpar").alias("high"), "low"))
    labels = component_labels(links)
    # All parcels of a sale are in one group, so its smallest parcel tells which.
    per_parcel = (edges.select("idpar", F.lit(0).alias("sales")).distinct()
                  .unionAll(sales.select(F.col("low").alias("idpar"), F.lit(1).alias("sales")))
                  .groupBy("idpar").agg(F.sum("sales").alias("sales")))
    parcels = per_parcel.join(labels, "idpar", "left").select(
        "idpar", F.coalesce("label", "idpar").alias("group_id"), "sales")
    groups = parcels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), F.sum("sales").alias("transactions"))
    return parcels.join(groups, "group_id").select("idpar", "group_id", "group_size", "transactions")
