"""What to send next: tiles cut by their surface, and the requests a killed fetch left open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions import geometry as G
from parcelflow.operators.geometry import zone_rings
from parcelflow.operators.tiles import TILE, outcome, response_classify
from parcelflow.sources.zones import scan_zones

MAX_DEPTH = 32
_TILES = "array<struct<path: string, ring: array<array<double>>, surface: double>>"


def cut_below(ring: Column, surface: Column, limit: Column, max_depth: int = MAX_DEPTH) -> Column:
    """Halve a polygon, then every part whose surface is ``limit`` or more: an array of (path, ring, surface).

    Surfaces follow from the polygon's own and the share of its area. NULL if the
    polygon has no ring or area, its surface is unknown, or a part cannot be cut.
    """
    def cut(whole: Column) -> Column:
        area = F.abs(G.signed_area(whole["ring"]))

        def halves(tile: Column, per: Column) -> Column:
            # A part that cannot be cut stays with a NULL ring, which spoils the plan.
            return G.let(G.bisect_halves(tile["ring"]), lambda h: F.array(*(F.struct(
                F.concat(tile["path"], F.lit(str(i))).alias("path"), F.get(h, i).alias("ring"),
                (whole["surface"] * F.abs(G.signed_area(F.get(h, i))) / per).alias("surface")) for i in (0, 1))))

        def rounds(per: Column) -> Column:
            start = F.array(F.struct(F.lit("").alias("path"), whole["ring"].alias("ring"),
                                     whole["surface"].alias("surface"))).cast(_TILES)
            return F.aggregate(F.sequence(F.lit(1), F.lit(max_depth)), start, lambda tiles, level: F.flatten(F.transform(
                tiles, lambda t: F.when((level == 1) | (t["surface"] >= limit), halves(t, per))
                .otherwise(F.array(t)).cast(_TILES))))

        return F.when(whole["surface"].isNotNull() & (area > 0), G.let(area, rounds))

    tiles = G.let(F.struct(ring.alias("ring"), surface.alias("surface")), cut)
    return G.let(tiles, lambda t: F.when(F.forall(t, lambda tile: tile["ring"].isNotNull()), t))


def surface_limit(responses: DataFrame) -> float | None:
    """The smallest surface the service has refused, None if it refused none."""
    return (response_classify(responses).where(F.col("surface_km2") > 0)
            .agg(F.min("surface_km2")).first()[0])


def tile_plan_by_surface(zone_files: DataFrame, responses: DataFrame) -> DataFrame:
    """All tiles of each zone that was refused as too large: zone_id, tile_path, surface_km2, geometry.

    The zone's surface is that of its latest refusal. A zone that cannot be cut
    gets one row for itself; ``geometry`` is the GeoJSON text to send, NULL if the
    zone files no longer hold the zone.
    """
    refused = (response_classify(responses).where((F.col("outcome") == "split") & (F.col("tile_path") == ""))
               .groupBy("zone_id").agg(F.max(F.struct("received_at", "surface_km2"))["surface_km2"].alias("surface_km2")))
    zones = (refused.join(scan_zones(zone_files)[0].select("zone_id", "geometry"), "zone_id", "left")
             .join(zone_rings(zone_files).select("zone_id", "ring"), "zone_id", "left"))
    limit = F.lit(surface_limit(responses)).cast("double")
    whole = F.array(F.struct(F.lit("").alias("path"), F.lit(None).alias("ring"), F.col("surface_km2").alias("surface"))).cast(_TILES)
    cut = F.to_json(F.struct(F.lit("Polygon").alias("type"), F.array("_t.ring").alias("coordinates")))
    return (zones.select("zone_id", "geometry", F.explode(F.coalesce(
        cut_below(F.col("ring"), F.col("surface_km2"), limit), whole)).alias("_t"))
        .select("zone_id", F.col("_t.path").alias("tile_path"), F.col("_t.surface").alias("surface_km2"),
                F.when(F.col("_t.ring").isNull(), F.col("geometry")).otherwise(cut).alias("geometry")))


def open_requests(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Tiles a killed fetch still has to ask for, by its request ledger: TILE, reason, next_attempt.

    Only a zone's latest pass counts. ``unanswered``: the tile's last request has no
    answer. ``retry``: its first one asks for another. ``unsent``: the tile is half
    of one that was too large, and was never asked for.
    """
    of_zone = Window.partitionBy("run_id", "zone_id")
    latest = (requests.withColumn("_last", F.max("pass_no").over(of_zone)).where(F.col("pass_no") == F.col("_last"))
              .groupBy(*TILE).agg(F.max(F.struct("attempt", "request_id", "answered_at")).alias("_r"))
              .select(*TILE, "_r.attempt", F.col("_r.answered_at").alias("received_at")))
    answers = (responses.groupBy(*TILE, "attempt", "received_at").agg(F.max(F.struct("status", "body")).alias("_a"))
               .withColumn("outcome", outcome(F.col("_a.status"), F.col("_a.body"))).drop("_a"))
    asked = latest.join(answers, [*TILE, "attempt", "received_at"], "left")
    again = (F.when(F.col("outcome").isNull(), F.struct(F.lit("unanswered").alias("reason"), F.col("attempt").alias("next_attempt")))
             .when((F.col("outcome") == "retry") & (F.col("attempt") == 1),
                   F.struct(F.lit("retry").alias("reason"), F.lit(2).alias("next_attempt"))))
    halves = (asked.where(F.col("outcome") == "split")
              .select("run_id", "zone_id", F.explode(F.array(*(F.concat("tile_path", F.lit(h)) for h in "01"))).alias("tile_path"))
              .join(latest, list(TILE), "left_anti")
              .select(*TILE, F.lit("unsent").alias("reason"), F.lit(1).alias("next_attempt")))
    return (asked.select(*TILE, again.alias("_n")).where(F.col("_n").isNotNull()).select(*TILE, "_n.*")
            .unionByName(halves))


REQUEST_JOURNAL_RECOVERY_SQL = """
WITH p AS (SELECT * FROM tile_requests q WHERE pass_no = (SELECT max(pass_no) FROM tile_requests r
             WHERE r.run_id = q.run_id AND r.zone_id = q.zone_id)),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY run_id, zone_id, tile_path
        ORDER BY attempt DESC, request_id DESC) = 1),
a AS (SELECT l.*, t.status, t.body, t.run_id IS NOT NULL AS answered FROM l LEFT JOIN tile_responses t
        ON t.run_id = l.run_id AND t.zone_id = l.zone_id AND t.tile_path = l.tile_path AND t.attempt = l.attempt
        AND t.received_at = l.answered_at
      QUALIFY row_number() OVER (PARTITION BY l.run_id, l.zone_id, l.tile_path
        ORDER BY t.status DESC NULLS LAST, t.body DESC NULLS LAST) = 1),
h AS (SELECT run_id, zone_id, tile_path || v.half AS tile_path FROM a, (VALUES ('0'), ('1')) v(half)
      WHERE answered AND status = 403 AND regexp_full_match(body,
        '\\s*\\{\\s*"message"\\s*:\\s*"\\s*Surface\\s+.*\\s+du\\s+GeoJSON\\s+trop\\s+grande\\s*"\\s*\\}\\s*', 's'))
SELECT run_id, zone_id, tile_path, 'unanswered' AS reason, attempt AS next_attempt FROM a WHERE NOT answered
UNION ALL SELECT run_id, zone_id, tile_path, 'retry', 2 FROM a WHERE answered AND status IN (402, 501) AND attempt = 1
UNION ALL SELECT run_id, zone_id, tile_path, 'unsent', 1 FROM h
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = h.run_id AND p.zone_id = h.zone_id AND p.tile_path = h.tile_path)"""
