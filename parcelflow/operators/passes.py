"""Passes over a zone: which tiling of a zone an answer belongs to, and what the last one teaches.

A zone can be started again from its root within one run. The fetch log then
holds answers of several tilings that may cut the zone differently; the
request ledger tells them apart by pass number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import geometry as G
from parcelflow.operators.geometry import zone_rings
from parcelflow.operators.tiles import CLASSIFIED_SQL, TILE, latest_answer, response_classify
from parcelflow.sources.zones import scan_zones


def answers_with_pass(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Every distinct answer with the pass of its request, NULL when no request fits."""
    sent = (requests.where(F.col("answered_at").isNotNull())
            .groupBy(*TILE, "attempt", F.col("answered_at").alias("received_at"))
            .agg(F.min_by("pass_no", "request_id").alias("pass_no")))
    return response_classify(responses).join(sent, [*TILE, "attempt", "received_at"], "left")


def tile_answer_history(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Per tile, every pass that answered it within a run.

    ``outcome`` is that of the pass's last answer. ``restarted`` tells a tile
    answered by an earlier pass of the same run from one that was only retried.
    """
    passes = answers_with_pass(responses, requests).groupBy(*TILE, "pass_no").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("attempt") > 1).alias("retries"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
        latest_answer()["outcome"].alias("outcome"))
    first_pass = F.min("pass_no").over(Window.partitionBy(*TILE))
    return passes.withColumn("restarted", F.coalesce(first_pass < F.col("pass_no"), F.lit(False)))


def next_run_tile_plan(zone_files: DataFrame, responses: DataFrame, requests: DataFrame) -> DataFrame:
    """The tiles to ask first in the next run: zone_id, tile_path, origin, ring, geometry.

    A zone is cut as its latest pass had to cut it, so no request is spent on a
    tile known to be too large. ``origin`` is ``answered``, ``unsent`` for tiles
    that pass never got an answer for, or ``whole`` for zones that start from
    their root: no pass is known, or one of the tiles cannot be cut out of the
    zone's polygon. ``geometry`` is the GeoJSON text to send.
    """
    key = ["zone_id", "tile_path"]
    zones = scan_zones(zone_files)[0].select("zone_id", "geometry")
    history = tile_answer_history(responses, requests).where(F.col("pass_no").isNotNull())
    model = (history.groupBy("zone_id")
             .agg(F.max(F.struct("last_at", "run_id", "pass_no")).alias("_m"))
             .select("zone_id", "_m.run_id", "_m.pass_no"))
    tiles = (history.join(model, ["zone_id", "run_id", "pass_no"])
             .select(*key, (F.col("outcome") == "split").alias("split")))
    # A split counts when all tiles above it were split too.
    splits = tiles.where("split").select(*key)
    above = splits.select("zone_id", F.col("tile_path").alias("below"), F.explode(F.transform(
        F.sequence(F.lit(0), F.char_length("tile_path")),
        lambda n: F.substring("tile_path", F.lit(1), n))).alias("tile_path"))
    cut = (above.join(splits, key).groupBy("zone_id", F.col("below").alias("tile_path"))
           .agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") == F.char_length("tile_path") + 1).select(*key))
    halves = cut.select("zone_id", F.explode(F.array(
        F.concat("tile_path", F.lit("0")), F.concat("tile_path", F.lit("1")))).alias("tile_path"))
    leaves = (model.select("zone_id", F.lit("").alias("tile_path")).unionByName(halves)
              .join(cut, key, "left_anti")
              .join(tiles.select(*key, F.lit("answered").alias("origin")), key, "left"))
    rings = zone_rings(zone_files).select("zone_id", "ring")
    planned = (zones.join(leaves, "zone_id").join(rings, "zone_id", "left")
               .select(*key, F.coalesce("origin", F.lit("unsent")).alias("origin"), "geometry",
                       G.ring_at_path(F.col("ring"), F.col("tile_path")).alias("ring")))
    # The plan feeds both the search for impossible cuts and the result.
    planned = planned.checkpoint()
    is_root = F.col("tile_path") == ""
    usable = planned.groupBy("zone_id").agg(F.bool_and(is_root | F.col("ring").isNotNull()).alias("_ok"))
    usable = usable.where("_ok").select("zone_id")
    cut_text = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.array("ring").alias("coordinates")))
    plan = planned.join(usable, "zone_id", "left_semi").select(
        *key, "origin", F.when(is_root, F.col("geometry")).otherwise(cut_text).alias("geometry"))
    whole = zones.join(usable, "zone_id", "left_anti").select(
        "zone_id", F.lit("").alias("tile_path"), F.lit("whole").alias("origin"), "geometry")
    return plan.unionByName(whole)


TILE_ANSWER_HISTORY_SQL = "WITH" + CLASSIFIED_SQL[len("\nWITH"):] + """,
sent AS (SELECT run_id, zone_id, tile_path, attempt, answered_at AS received_at, arg_min(pass_no, request_id) AS pass_no
         FROM tile_requests WHERE answered_at IS NOT NULL GROUP BY ALL),
a AS (SELECT c.*, pass_no FROM c LEFT JOIN sent USING (run_id, zone_id, tile_path, attempt, received_at)),
o AS (SELECT run_id, zone_id, tile_path, pass_no, outcome FROM a
      QUALIFY row_number() OVER (PARTITION BY run_id, zone_id, tile_path, pass_no
        ORDER BY attempt DESC NULLS LAST, received_at DESC NULLS LAST, status DESC NULLS LAST, body DESC NULLS LAST) = 1),
p AS (SELECT run_id, zone_id, tile_path, pass_no, count(*) AS answers, count(*) FILTER (WHERE attempt > 1) AS retries,
             min(received_at) AS first_at, max(received_at) AS last_at FROM a GROUP BY ALL)
SELECT p.*, o.outcome, coalesce(EXISTS (SELECT 1 FROM p q WHERE q.run_id = p.run_id AND q.zone_id = p.zone_id
         AND q.tile_path = p.tile_path AND q.pass_no < p.pass_no), false) AS restarted
FROM p JOIN o ON p.run_id = o.run_id AND p.zone_id = o.zone_id AND p.tile_path = o.tile_path
  AND p.pass_no IS NOT DISTINCT FROM o.pass_no"""

# The same plan, found by walking down from each zone's root.
NEXT_RUN_TILES_SQL = "WITH RECURSIVE" + f"""
h AS ({TILE_ANSWER_HISTORY_SQL}),
model AS (SELECT zone_id, run_id, pass_no FROM h WHERE pass_no IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY last_at DESC, run_id DESC, pass_no DESC) = 1),
t AS (SELECT zone_id, tile_path, outcome FROM h JOIN model USING (zone_id, run_id, pass_no)),
walk AS (SELECT zone_id, '' AS tile_path FROM model
         UNION ALL
         SELECT w.zone_id, w.tile_path || v.half FROM walk w JOIN t USING (zone_id, tile_path), (VALUES ('0'), ('1')) v(half)
         WHERE t.outcome = 'split')
SELECT w.zone_id, w.tile_path, CASE WHEN t.outcome IS NULL THEN 'unsent' ELSE 'answered' END AS origin
FROM walk w LEFT JOIN t USING (zone_id, tile_path) WHERE t.outcome IS DISTINCT FROM 'split'"""
