import json
import os

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import tiles
from parcelflow.sources.fetch import LogReplayTransport

TOO_LARGE = '{"message":"Surface 12 km2 du GeoJSON trop grande"}'
QUOTA = '{"message":"Surface 1402 km2 du GeoJSON trop grande"}'
OK_BODY = json.dumps({"type": "FeatureCollection", "features": []})


def _zones(spark, n):
    # Made-up zone file with n rectangles.
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": {"type": "Polygon",
                                          "coordinates": [[[0, 0], [4, 0], [4, 2], [0, 2], [0, 0]]]}}
        for _ in range(n)]}
    return spark.createDataFrame([("z.geojson", json.dumps(doc))], "file_name string, content string")


def _log(spark, answers):
    """Made-up log of run 0 from (zone index, tile_path, attempt, status, body)."""
    rows = [(0, f"z.geojson#{z}", t, a, s, b, "2025-01-01 00:00:00") for z, t, a, s, b in answers]
    log = spark.createDataFrame(rows, "run_id long, zone_id string, tile_path string, attempt int, "
                                      "status int, body string, ts string")
    return log.withColumn("received_at", F.to_timestamp("ts")).drop("ts")


def _script(spark, answers):
    """A service that gives the scripted answers."""
    return LogReplayTransport(_log(spark, answers), 0)


def test_replaying_a_logged_run_reaches_its_answers(spark, sf_mid, scratch_dir):
    from parcelflow import jobs
    final = jobs.adaptive_tiling(spark, sf_mid, work_dir=os.path.join(scratch_dir, "r"), run_id=1)
    log = jobs._responses(spark, sf_mid).where("run_id = 1").dropDuplicates()
    # Zones tiled twice in the run (a restart re-sent the whole tree) cannot be
    # replayed exactly; compare the zones whose root was sent once.
    once = (log.where("tile_path = '' AND attempt = 1").groupBy("zone_id").count()
            .where("count = 1").select("zone_id"))
    logged = tiles.final_answers(log.join(once, "zone_id", "left_semi"))
    got = {(r.zone_id, r.tile_path): r.outcome for r in final.collect()}
    want = {(r.zone_id, r.tile_path): r.outcome for r in logged.collect()}
    reached = {k: v for k, v in want.items() if k in got}
    assert reached and all(got[k] == v for k, v in reached.items())
    assert set(want) <= set(got)


def test_zone_scan_writes_what_it_sets_aside(spark, sf_mid, scratch_dir):
    from parcelflow import jobs

    jobs.zone_scan(spark, sf_mid, scratch_dir)
    assert spark.read.parquet(scratch_dir).count() == jobs.zone_scan_rejects(spark, sf_mid).count() > 0
