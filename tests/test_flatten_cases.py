"""Hand-built answers: the base example and its variations, one answer per tile."""

import copy
import json

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import flatten
from tests import json_walk

# Made-up answer in the service's shape.
BASE = {"features": [{"properties": {
    "vefa": False, "datemut": "2023-01-05",
    "typologie": {"libelle": "Maison"}, "nature_mutation": {"libelle": "Vente"},
    "dispositions": [{"idmutation": 7, "valeurfonc": 250000.5, "parcelles": [
        {"idpar": "A", "parcvendue": True,
         "adresses": [{"novoie": "12", "voie": "DES LILAS", "commune": "ALPHA", "codepostal": "01000"},
                      {"commune": "IGNORED"}],
         "dcnt": [{"libregroupement": "sol", "surface": 120},
                  {"libregroupement": "jardin", "surface": 0.999}]},
        {"idpar": "B", "parcvendue": False,
         "adresses": [{"novoie": 14, "codepostal": "1000"}], "dcnt": []},
        {"idpar": "C", "parcvendue": True,
         "adresses": [{}], "dcnt": [{"libregroupement": "bois", "surface": 1}, 5]}]}]}}]}


def _variant(name):
    doc = copy.deepcopy(BASE)
    feat = doc["features"][0]
    disp = feat["properties"]["dispositions"]
    b = disp[0]["parcelles"][1]
    if name == "b_empty_addresses":
        b["adresses"] = []
    elif name == "b_sold_as_text":
        b["parcvendue"] = "true"
    elif name == "b_no_dcnt":
        del b["dcnt"]
    elif name == "b_is_number":
        disp[0]["parcelles"][1] = 5
    elif name.startswith("idmutation_"):
        disp[0]["idmutation"] = {"idmutation_neg": -1, "idmutation_float": 7.0,
                                 "idmutation_text": "7"}[name]
    elif name == "price_null":
        disp[0]["valeurfonc"] = None
    elif name == "feature_5_first":
        doc["features"].insert(0, 5)
    elif name == "disposition_5_first":
        disp.insert(0, 5)
    elif name == "empty_disposition_first":
        disp.insert(0, {"parcelles": []})
    elif name == "impossible_date":
        feat["properties"]["datemut"] = "2023-02-30"
    return json.dumps(doc)


# Which parcels survive each variation (rows keep their date unless it is impossible).
EXPECTED = {
    "base": {"A", "B", "C"},
    "b_empty_addresses": {"A"},
    "b_sold_as_text": {"A"},
    "b_no_dcnt": {"A"},
    "b_is_number": {"A", "C"},
    "idmutation_neg": set(),
    "idmutation_float": set(),
    "idmutation_text": set(),
    "price_null": set(),
    "feature_5_first": set(),
    "disposition_5_first": {"A", "B", "C"},
    "empty_disposition_first": set(),
    "impossible_date": set(),
}

RAW = {
    "not_json": '{"features": [',
    "trailing_text": json.dumps(BASE) + " trailing",
    "trailing_space": json.dumps(BASE) + "  \n",
    "root_array": json.dumps([BASE]),
    "features_not_array": json.dumps({"features": {"a": 1}}),
    "duplicate_key_last_wins": json.dumps(BASE)[:-1] + ', "features": []}',
}
RAW_EXPECTED = {"not_json": set(), "trailing_text": set(), "trailing_space": {"A", "B", "C"},
                "root_array": set(), "features_not_array": set(), "duplicate_key_last_wins": set()}


@pytest.fixture(scope="module")
def log(spark):
    bodies = {name: _variant(name) for name in EXPECTED} | RAW
    rows = [(0, name, "", 1, 200, body, "2025-01-01 00:00:00") for name, body in bodies.items()]
    df = spark.createDataFrame(rows, "run_id long, zone_id string, tile_path string, attempt int, "
                                     "status int, body string, ts string")
    return df.withColumn("received_at", F.to_timestamp("ts")).drop("ts"), bodies


def test_surviving_parcels(log):
    df, bodies = log
    got = {}
    for r in flatten.flatten_responses(df).collect():
        got.setdefault(r.zone_id, set()).add(r.idpar)
    for name in bodies:
        want = (EXPECTED | RAW_EXPECTED)[name]
        assert got.get(name, set()) == want, name
        parcels, _, _, _ = json_walk.walk(bodies[name])
        dated = {p["idpar"] for p in parcels if json_walk.parse_date(p["datemut_text"])}
        assert dated == want, name


def test_base_rows_and_classes(log):
    df, _ = log
    rows = {r.idpar: r for r in flatten.flatten_responses(df.where("zone_id = 'base'")).collect()}
    a, b, c = rows["A"], rows["B"], rows["C"]
    assert (a.novoie, a.voie, a.commune, a.codepostal, a.vendu) == ("12", "DES LILAS", "ALPHA", "01000", True)
    assert (b.novoie, b.codepostal, b.vendu) == (None, "1000", False)
    assert (c.commune, c.codepostal) == (None, None)
    assert {r.idmutation for r in rows.values()} == {7}
    assert {r.valeur_fonciere for r in rows.values()} == {250000.5}
    classes = {(r.parcel_pos, r.libelle, r.surface)
               for r in flatten.flatten_classes(df.where("zone_id = 'base'")).collect()}
    assert classes == {(0, "sol", 120.0), (2, "bois", 1.0)}


def test_stop_reasons(log):
    df, _ = log
    rejects = flatten.flatten_rejects(df).collect()
    got = {(r.zone_id, r.stage): (r.path, r.field) for r in rejects if r.stage == "truncate"}
    assert got[("b_empty_addresses", "truncate")] == ("f0.d0.p1", "adresses")
    assert got[("b_sold_as_text", "truncate")] == ("f0.d0.p1", "parcvendue")
    assert got[("b_no_dcnt", "truncate")] == ("f0.d0.p1", "dcnt")
    assert got[("idmutation_float", "truncate")] == ("f0.d0", "idmutation")
    assert got[("price_null", "truncate")] == ("f0.d0", "valeurfonc")
    assert got[("feature_5_first", "truncate")] == ("f0", "properties")
    assert got[("empty_disposition_first", "truncate")] == ("f0.d0", "valeurfonc")
    assert got[("trailing_text", "truncate")] == ("body", "body")
    assert {(r.path, r.field) for r in rejects if r.zone_id == "impossible_date"} == {
        ("f0.d0.p0", "datemut"), ("f0.d0.p1", "datemut"), ("f0.d0.p2", "datemut")}
    assert ("base", "truncate") not in got and ("trailing_space", "truncate") not in got
    checks = {r.zone_id: r for r in flatten.record_validate(df).collect()}
    assert checks["b_is_number"].skipped_elements == 1 and not checks["b_is_number"].truncated
    assert checks["disposition_5_first"].skipped_elements == 1
    assert checks["b_empty_addresses"].kept_parcels == 1
