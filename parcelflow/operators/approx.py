"""Sketch-based aggregates for dashboards over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.current import transactions, with_commune_key

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_distinct_parcels_by_commune(mutations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sold parcels per commune key, all runs.

    Each partition builds a fixed-size sketch per commune; only sketches are
    shuffled, so a hot commune costs no more than a cold one.
    """
    sold = with_commune_key(mutations.where(F.col("vendu")).select("idpar", "commune"),
                            mutations)
    return sold.groupBy("commune_key").agg(
        F.approx_count_distinct("idpar", rsd).alias("parcels"))


def approx_price_quantiles_by_typology(mutations: DataFrame, classes: DataFrame,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate price deciles per kind of property (exact transaction count ``n``).

    ``percentile_approx`` keeps a bounded quantile summary per group; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    tx = transactions(mutations, classes)
    qs = F.array(*[F.lit(q) for q in DECILES])
    agg = tx.groupBy("typologie").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", qs, accuracy).alias("_p"))
    return agg.select("typologie", F.posexplode("_p").alias("_i", "price_q"), "n").select(
        "typologie", F.round((F.col("_i") + 1) / 10.0, 1).alias("q"), "n", "price_q")
