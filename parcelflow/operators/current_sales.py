"""The current sales of every zone, rebuilt from saved answers.

A fetch that loses tiles must not wipe out sales that an earlier one found. So each
zone takes its latest pass that answered the zone's whole ground, and only without
one the latest pass that found anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.flatten import POSITIONS, Walk
from parcelflow.operators.passes import answers_with_pass
from parcelflow.operators.tiles import TILE, latest_answer

PASS = ("zone_id", "run_id", "pass_no")
SALE = ("zone_id", "idmutation", "idpar", "datemut", "valeur_fonciere")
DETAILS = ("vefa", "typologie", "nature", "commune", "codepostal", "vendu")


def answered_tiles(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Per pass and tile its last answer: when it came, its outcome and the digest of its body."""
    return (answers_with_pass(responses, requests).where(F.col("pass_no").isNotNull())
            .groupBy(*TILE, "pass_no").agg(latest_answer().alias("_a"), F.max("received_at").alias("last_at"))
            .select(*PASS, "tile_path", "last_at", "_a.attempt", "_a.received_at", "_a.outcome",
                    F.sha2("_a.body", 256).alias("digest")))


def reached_tiles(tiles: DataFrame) -> DataFrame:
    """Split and successful tiles whose pass split every tile above them."""
    depth = F.length("tile_path")
    tiles = tiles.where(F.col("outcome").isin("split", "success"))
    splits = tiles.where(F.col("outcome") == "split").select(*PASS, F.col("tile_path").alias("above"))
    prefixes = F.transform(F.sequence(F.lit(1), depth), lambda n: F.substring("tile_path", F.lit(1), n - 1))
    found = (tiles.where(depth > 0).select(*PASS, "tile_path", F.explode(prefixes).alias("above"))
             .join(splits, [*PASS, "above"]).groupBy(*PASS, "tile_path").agg(F.count(F.lit(1)).alias("_above")))
    return (tiles.join(found, [*PASS, "tile_path"], "left")
            .where(F.coalesce("_above", F.lit(0)) == depth).drop("_above"))


def passes_in_force(tiles: DataFrame, reached: DataFrame) -> DataFrame:
    """One pass per zone: (zone_id, run_id, pass_no, complete).

    Each split leaves one tile more to answer, so a pass is complete when its
    successful tiles outnumber its splits by one.
    """
    ends = tiles.groupBy(*PASS).agg(F.max("last_at").alias("last_at"))
    counts = reached.groupBy(*PASS).agg(F.count_if(F.col("outcome") == "success").alias("found"),
                                        F.count_if(F.col("outcome") == "split").alias("splits"))
    complete = (F.col("found") == F.col("splits") + 1).alias("complete")
    return (counts.where(F.col("found") > 0).join(ends, list(PASS))
            .groupBy("zone_id").agg(F.max(F.struct(complete, "last_at", "run_id", "pass_no")).alias("_p"))
            .select("zone_id", "_p.run_id", "_p.pass_no", "_p.complete"))


def rebuild_current_sales(responses: DataFrame, requests: DataFrame, tiles_path: str) -> tuple[DataFrame, DataFrame]:
    """(sales, zones): the current sales, and the zones without a complete pass.

    ``tiles_path`` takes the table of answered tiles, so that the bodies of the answers
    are read once to judge them and once to flatten the chosen ones. ``zones`` names the
    pass in force, NULL for zones in which nothing was found.
    """
    answered_tiles(responses, requests).write.mode("overwrite").parquet(tiles_path)
    tiles = responses.sparkSession.read.parquet(tiles_path)
    reached = reached_tiles(tiles)
    chosen = passes_in_force(tiles, reached)
    wanted = (reached.where(F.col("outcome") == "success").join(chosen, list(PASS))
              .select(*TILE, "attempt", "received_at", "digest"))
    answers = (responses.where(F.col("status") == 200).withColumn("digest", F.sha2("body", 256))
               .join(wanted, [*TILE, "attempt", "received_at", "digest"], "left_semi").drop("digest"))
    first = F.min_by(F.struct("run_id", *DETAILS), F.struct("tile_path", *POSITIONS))
    sales = (Walk(answers).staged_parcels().groupBy(*SALE).agg(first.alias("_s")).select(*SALE, "_s.*")
             .join(chosen.drop("run_id"), "zone_id").select(*SALE, *DETAILS, "run_id", "pass_no", "complete"))
    known = requests.select("zone_id").union(responses.select("zone_id")).distinct()
    zones = (known.join(chosen, "zone_id", "left").where(~F.coalesce("complete", F.lit(False)))
             .select("zone_id", "run_id", "pass_no"))
    return sales, zones
