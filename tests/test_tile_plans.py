"""Tiles planned by surface, requests left open, coverage and salvaged rows, against plain Python or SQL."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelflow import jobs
from parcelflow.functions import geometry as G
from parcelflow.operators import flatten, tile_plans
from parcelflow.sources.fetch import Transport
from tests import geometry_ref as ref
from tests import json_walk
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_open_requests_match_sql(spark, data_dir):
    assert_same_rows(jobs.request_journal_recovery(spark, data_dir), tile_plans.REQUEST_JOURNAL_RECOVERY_SQL, data_dir)


def test_surface_plan_matches_python(spark, data_dir):
    answers = jobs.response_classify(spark, data_dir)
    limit = min(r.surface_km2 for r in answers.collect() if (r.surface_km2 or 0) > 0)
    refused = {}
    for r in jobs._responses(spark, data_dir).where("status = 403 AND tile_path = ''").collect():
        if "trop grande" in r.body:
            surface = float(r.body.split("Surface")[1].split()[0])
            refused[r.zone_id] = max(refused.get(r.zone_id, (r.received_at, surface)), (r.received_at, surface))
    rings = {r.zone_id: r.ring for r in jobs.polygon_rings(spark, data_dir).collect()}

    def cut(path, ring, surface, per_area):
        halves = ref.bisect(ring)
        if halves is None:
            raise ValueError
        for bit, half in zip("01", halves[2:]):
            size = surface * abs(ref.signed_area(half)) / per_area
            if size >= limit:
                yield from cut(path + bit, half, surface, per_area)
            else:
                yield path + bit, size

    expected = {}
    for zone, (_, surface) in refused.items():
        ring = rings.get(zone)
        try:
            tiles = list(cut("", ring, surface, abs(ref.signed_area(ring))))
        except (TypeError, ValueError, ZeroDivisionError, IndexError):      # no ring, area or cut
            tiles = [("", surface)]
        expected |= {(zone, path): size for path, size in tiles}
    got = {(r.zone_id, r.tile_path): r.surface_km2 for r in jobs.tile_plan_by_surface(spark, data_dir).collect()}
    assert set(got) == set(expected) and len(got) > len(refused)
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


class AreaService(Transport):
    """Refuses tiles of 2 units or more and names their surface."""

    def __init__(self):
        self.rounds = 0

    def fetch(self, requests):
        self.rounds += 1
        ring = F.from_json(F.get_json_object("geometry", "$.coordinates[0]"), "array<array<double>>")
        area = F.abs(G.signed_area(ring))
        message = F.concat(F.lit('{"message":"Surface '), F.round(area, 3).cast("string"), F.lit(' km2 du GeoJSON trop grande"}'))
        return requests.select("zone_id", "tile_path", "attempt", F.when(area >= 2, 403).otherwise(200).alias("status"),
                               F.when(area >= 2, message).otherwise(area.cast("string")).alias("body"),
                               F.current_timestamp().alias("received_at"))


def test_coverage_matches_python(spark, data_dir):
    con = duck(data_dir)
    log = con.execute("SELECT DISTINCT run_id, zone_id, tile_path, attempt, received_at, status, body FROM tile_responses").fetchall()
    rings = {r.zone_id: r.ring for r in jobs.polygon_rings(spark, data_dir).collect()}

    def ring_at(zone, path):
        ring = rings[zone]
        for bit in path:
            halves = ring and ref.bisect(ring)
            ring = halves[2 + int(bit)] if halves else None
        return ring

    answered, tiles = defaultdict(set), defaultdict(dict)
    for run, zone, path, attempt, at, status, body in log:
        if zone in rings:
            answered[run, zone]
            rank = (attempt, at, status is not None, status or 0, body)
            tiles[run, zone][path] = max(tiles[run, zone].get(path, rank), rank)
            if status == 200 and ring_at(zone, path) is not None:
                answered[run, zone].add(path)
    got = {(r.run_id, r.zone_id): r for r in jobs.tile_coverage_check(spark, data_dir).collect()}
    assert set(got) == set(answered)
    for (run, zone), paths in answered.items():
        top = [p for p in paths if not any(p[:n] in paths for n in range(len(p)))]
        lost = sum(1 for attempt, _, _, status, body in tiles[run, zone].values()
                   if not (status == 200 or status in (402, 501) and attempt == 1 or status == 403 and "trop grande" in body))
        row = got[run, zone]
        assert row.missing_tiles == lost
        if all(len(p) >= 2 for p in rings[zone]) and rings[zone]:
            assert row.ok_area == pytest.approx(sum(abs(ref.signed_area(ring_at(zone, p))) for p in top))
            assert row.covered is None or row.covered <= 1 + 1e-6


def _sound_parcels(body):
    """Positions of all sound parcels, by removing everything invalid from the document and walking it again."""
    try:
        document = json.loads(body)
        features = document["features"]
        assert isinstance(features, list)
    except (ValueError, TypeError, KeyError, AssertionError):
        return []
    found = []
    for f, feature in enumerate(features):
        dispositions = feature["properties"]["dispositions"] if isinstance(feature, dict) and isinstance(
            feature.get("properties"), dict) and isinstance(feature["properties"].get("dispositions"), list) else []
        for d, disposition in enumerate(dispositions):
            parcels = disposition.get("parcelles") if isinstance(disposition, dict) else None
            for p, parcel in enumerate(parcels if isinstance(parcels, list) else []):
                alone = {"features": [{"properties": feature["properties"] | {"dispositions": [disposition | {"parcelles": [parcel]}]}}]}
                rows, _, _, _ = json_walk.walk(json.dumps(alone))
                if rows and json_walk.parse_date(rows[0]["datemut_text"]):
                    found.append((f, d, p, rows[0]["idpar"], rows[0]["idmutation"], rows[0]["valeur_fonciere"]))
    return found
