import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelflow import jobs
from parcelflow.functions import geometry as G
from tests import geometry_ref as ref
from tests.compare import duck


def _zone_table(spark, geometries):
    # Made-up zone file holding the given geometries as features.
    doc = {"type": "FeatureCollection",
           "features": [{"type": "Feature", "geometry": g} for g in geometries]}
    return spark.createDataFrame([("made_up.geojson", json.dumps(doc))], "file_name string, content string")


def _poly(*rings):
    return {"type": "Polygon", "coordinates": list(rings)}


def _close(a, b):
    return len(a) == len(b) and all(math.isclose(x, y, abs_tol=1e-12) for p, q in zip(a, b)
                                    for x, y in zip(p, q))


def test_tables_match_python(spark, sf_mid):
    con = duck(sf_mid)
    zones, _ = __import__("parcelflow.sources.zones", fromlist=["scan_zones"]).scan_zones(
        jobs._zone_files(spark, sf_mid))
    want_rings = {}
    for r in zones.collect():
        ring = ref.decode_ring(r.geometry)
        if ring is not None:
            want_rings[r.zone_id] = ring
    got_rings = {r.zone_id: r.ring for r in jobs.polygon_rings(spark, sf_mid).collect()}
    assert got_rings == want_rings
    halves = {}
    for r in jobs.polygon_bisect(spark, sf_mid).collect():
        halves[(r.zone_id, r.tile_path)] = r.ring
    for zone, ring in want_rings.items():
        b = ref.bisect(ring)
        if b is None:
            assert (zone, "0") not in halves
            continue
        assert _close(halves[(zone, "0")], b[2]) and _close(halves[(zone, "1")], b[3])
    areas = {r.zone_id: r for r in jobs.zone_area(spark, sf_mid).collect()}
    for zone, ring in want_rings.items():
        if ring and all(len(p) == 2 for p in ring):
            assert math.isclose(areas[zone].signed_area, ref.signed_area(ring), rel_tol=1e-9, abs_tol=1e-15)
    del con


def test_rebuilt_tiles_follow_their_parents(spark, sf_mid):
    tiles = {(r.zone_id, r.tile_path): r for r in jobs.tile_geometry_rebuild(spark, sf_mid).collect()}
    for (zone, path), r in tiles.items():
        if not path or (zone, path[:-1]) not in tiles:
            continue
        parent = tiles[(zone, path[:-1])]
        if parent.ring is None:
            assert r.ring is None and r.ok is False
            continue
        b = ref.bisect(parent.ring)
        if b is None:
            assert r.ring is None
        else:
            assert _close(r.ring, b[2] if path[-1] == "0" else b[3])


points = st.lists(st.tuples(st.integers(-50, 50), st.integers(-50, 50)), min_size=3, max_size=12)


@settings(max_examples=25, deadline=None)
@given(points)
def test_halves_areas_sum_to_the_whole(spark, pts):
    ring = [list(map(float, p)) for p in pts] + [list(map(float, pts[0]))]
    df = spark.createDataFrame([(ring,)], "ring array<array<double>>")
    row = df.select(G.bisect_halves(F.col("ring")).alias("h"),
                    G.signed_area(F.col("ring")).alias("a")).collect()[0]
    if row.h is None:
        assert ref.bisect(ring) is None
        return
    lo, hi = row.h
    assert math.isclose(ref.signed_area(lo) + ref.signed_area(hi), row.a, abs_tol=1e-6)


def test_zone_scan_matches_python(spark, data_root):
    import os
    for sf in ("sf0.01", "odd"):
        d = os.path.join(data_root, sf)
        want = {}
        for name, content in duck(d).execute("SELECT file_name, content FROM zone_files").fetchall():
            try:
                doc = json.loads(content)
            except ValueError:
                continue
            if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
                continue
            for i, f in enumerate(doc["features"]):
                if isinstance(f, dict) and isinstance(f.get("geometry"), dict):
                    g = f["geometry"]
                    t = g.get("type")
                    want[f"{name}#{i}"] = (name, i, t if isinstance(t, str) or t is None else json.dumps(t), g)
        got = {r.zone_id: (r.source_file, r.feature_pos, r.geometry_type, json.loads(r.geometry))
               for r in jobs.zone_scan(spark, d).collect()}
        assert got == want
        texts = {r.zone_id: r.geometry for r in jobs.zone_scan(spark, d).collect()}
        assert all(t == json.dumps(want[z][3], separators=(",", ":"), ensure_ascii=False)
                   for z, t in texts.items())


def test_zone_scan_rejects_give_reasons(spark, data_root):
    import os
    rejects = jobs.zone_scan_rejects(spark, os.path.join(data_root, "sf0.01")).collect()
    reasons = {r.reason for r in rejects}
    assert "file is not a JSON object with a features array" in reasons
    assert all(r.path for r in rejects)
    # Made-up file: one good feature, one number, one without geometry.
    doc = {"features": [{"geometry": {"type": "Polygon", "coordinates": []}}, 5, {"properties": {}}]}
    zones = spark.createDataFrame([("f.json", json.dumps(doc))], "file_name string, content string")
    from parcelflow.sources.zones import scan_zones
    good, bad = scan_zones(zones)
    assert [r.zone_id for r in good.collect()] == ["f.json#0"]
    assert {(r.zone_id, r.reason) for r in bad.collect()} == {
        ("f.json#1", "feature is not an object"), ("f.json#2", "feature has no geometry object")}


def test_zone_folder_reads_top_level_files_only(spark, scratch_dir):
    import os
    from parcelflow.sources.zones import read_zone_folder, scan_zones
    folder = os.path.join(scratch_dir, "zones with spaces")
    os.makedirs(os.path.join(folder, "old"))
    poly = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    # Made-up zone folder: two GeoJSON files with odd extensions, a note, a subfolder and a hidden file.
    with open(os.path.join(folder, "a.geojson"), "w") as f:
        json.dump({"features": [{"geometry": poly}, {"geometry": poly}]}, f)
    with open(os.path.join(folder, "b.json"), "w") as f:
        json.dump({"features": [{"geometry": poly}]}, f)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("fetch again next quarter\n")
    with open(os.path.join(folder, "old", "c.geojson"), "w") as f:
        json.dump({"features": [{"geometry": poly}]}, f)
    with open(os.path.join(folder, ".hidden.geojson"), "w") as f:
        json.dump({"features": [{"geometry": poly}]}, f)
    files = read_zone_folder(spark, folder)
    assert sorted(r.file_name for r in files.collect()) == ["a.geojson", "b.json", "notes.txt"]
    zones, rejects = scan_zones(files)
    assert sorted(r.zone_id for r in zones.collect()) == ["a.geojson#0", "a.geojson#1", "b.json#0"]
    assert [r.path for r in rejects.collect()] == ["notes.txt"]
