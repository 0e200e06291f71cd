"""Features, dispositions, parcels, addresses, classes and dates of saved answers, and clips, against plain Python."""

import json
import math
import os
from collections import Counter

import pytest

from parcelflow import jobs
from tests import geometry_ref as ref
from tests import json_walk
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def kind(value, wanted):
    """A value of the wanted JSON type, else None."""
    return value if isinstance(value, wanted) and (wanted is bool or not isinstance(value, bool)) else None


def inner(value, *names):
    for name in names:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def levels(data_dir):
    """Every level's rows by query name, whatever the validity of what is above them."""
    out = {name: Counter() for name in ("response_features", "transaction_project", "disposition_explode", "parcel_explode",
                                        "first_address", "class_explode")}
    cursor = duck(data_dir).execute("SELECT * FROM tile_responses")
    names = [d[0] for d in cursor.description]
    for key, row in json_walk.saved_answers([dict(zip(names, r)) for r in cursor.fetchall()]):
        try:
            features = kind(inner(json.loads(row["body"]), "features"), list)
        except ValueError:
            features = None
        if features is None:
            out["response_features"][(*key, -1, False)] += 1
            continue
        for f, feature in enumerate(features):
            properties = kind(inner(feature, "properties"), dict)
            out["response_features"][(*key, f, True, isinstance(feature, dict), properties is not None)] += 1
            if properties is None:
                continue
            fields = (kind(properties.get("vefa"), bool), kind(properties.get("datemut"), str),
                      kind(inner(properties, "typologie", "libelle"), str), kind(inner(properties, "nature_mutation", "libelle"), str))
            dispositions = kind(properties.get("dispositions"), list)
            count = None if dispositions is None else len(dispositions)
            out["transaction_project"][(*key, f, *fields, count, None not in (*fields, count))] += 1
            for d, disposition in enumerate(dispositions or []):
                number, price = kind(inner(disposition, "idmutation"), int), kind(inner(disposition, "valeurfonc"), (int, float))
                number = number if number is not None and 0 <= number < 2 ** 63 else None
                parcels = kind(inner(disposition, "parcelles"), list)
                count = None if parcels is None else len(parcels)
                out["disposition_explode"][(*key, f, d, isinstance(disposition, dict), number, price, count,
                                            None not in (number, price, count))] += 1
                for p, parcel in enumerate(parcels or []):
                    at = (*key, f, d, p)
                    idpar, sold = kind(inner(parcel, "idpar"), str), kind(inner(parcel, "parcvendue"), bool)
                    areas, addresses = kind(inner(parcel, "dcnt"), list), kind(inner(parcel, "adresses"), list)
                    address = kind(addresses[0], dict) if addresses else None
                    checks = (areas is not None, address is not None)
                    out["parcel_explode"][(*at, isinstance(parcel, dict), idpar, sold, *checks,
                                           None not in (idpar, sold) and all(checks))] += 1
                    if address is not None:
                        out["first_address"][(*at, *(kind(address.get(k), str) for k in json_walk.ADDRESS))] += 1
                    for c, area in enumerate(areas or []):
                        label, size = kind(inner(area, "libregroupement"), str), kind(inner(area, "surface"), (int, float))
                        if label is not None and size is not None and size >= 1:
                            out["class_explode"][(*at, c, label, float(size))] += 1
    return out


def test_every_level_matches_python(spark, data_dir):
    expected = levels(data_dir)
    for name, rows in expected.items():
        got = Counter(tuple(r) if name != "response_features" or r.body_ok else tuple(r)[:5]
                      for r in getattr(jobs, name)(spark, data_dir).collect())
        assert got == rows and rows, name
    texts = {row[5] for row in expected["transaction_project"] if row[5] is not None}
    dates = {r.datemut_text: (r.datemut, r.day_number) for r in jobs.date_parse(spark, data_dir).collect()}
    days = {t: json_walk.parse_date(t) for t in texts}
    assert dates == {t: (d, d and d.toordinal() - 719_163) for t, d in days.items()}


@pytest.mark.parametrize("axis,side", [("x", "low"), ("x", "high"), ("y", "low"), ("y", "high")])
def test_clips_match_python(spark, data_dir, axis, side):
    expected = {}
    for r in jobs.polygon_rings(spark, data_dir).where("dims_ok AND n_points > 0").collect():
        low_x, high_x, low_y, high_y = ref.bbox(r.ring)
        cut = (low_x + high_x) / 2 if axis == "x" else (low_y + high_y) / 2
        ring = ref.clip(r.ring, axis, cut, side == "low")
        if len(ring) >= 4:
            expected[r.zone_id] = (cut, ring)
    got = {r.zone_id: (r.cut, r.ring) for r in jobs.polygon_clip(spark, data_dir, axis, side).collect()}
    assert set(got) == set(expected) and got
    for zone, (cut, ring) in expected.items():
        assert got[zone][0] == cut and len(got[zone][1]) == len(ring)
        assert all(math.isclose(a, b, abs_tol=1e-12) for p, q in zip(got[zone][1], ring) for a, b in zip(p, q))


def test_zone_fetch_asks_once_for_every_zone(spark, data_dir, scratch_dir):
    log = jobs._responses(spark, data_dir)
    run = log.agg({"run_id": "max"}).first()[0]
    rows = jobs.zone_fetch(spark, data_dir, scratch_dir).collect()
    zones = {r.zone_id for r in jobs.zone_scan(spark, data_dir).collect()}
    assert len(rows) == len(zones) and {r.zone_id for r in rows} == zones
    assert {(r.tile_path, r.attempt) for r in rows} == {("", 1)}
    answered = {r.zone_id for r in log.where(f"run_id = {run} AND tile_path = '' AND attempt = 1").collect()}
    assert {r.zone_id for r in rows if r.body != "no answer in the log"} == answered & zones
