from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelflow import jobs
from parcelflow.operators import flatten
from tests import json_walk
from tests.compare import duck

KEY = ("run_id", "zone_id", "tile_path")
POS = ("feature_pos", "disposition_pos", "parcel_pos")


def _expected(data_dir):
    con = duck(data_dir)
    cur = con.execute("SELECT * FROM tile_responses")
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    return [(key, json_walk.walk(r["body"])) for key, r in json_walk.saved_answers(rows)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    import os
    d = os.path.join(data_root, request.param)
    return d, _expected(d)


def test_staged_parcels_match_python_walk(spark, case):
    data_dir, expected = case
    want = Counter()
    for key, (parcels, _, _, _) in expected:
        for p in parcels:
            date = json_walk.parse_date(p["datemut_text"])
            if date is None:
                continue
            want[key + tuple(p[c] for c in POS) + (p["idpar"], p["idmutation"], date,
                                                   p["valeur_fonciere"], p["commune"],
                                                   p["codepostal"], p["vendu"])] += 1
    got_df = jobs.flatten_responses_to_staging(spark, data_dir)
    cols = [*KEY, *POS, "idpar", "idmutation", "datemut", "valeur_fonciere", "commune",
            "codepostal", "vendu"]
    got = Counter(tuple(r[c] for c in cols) for r in got_df.select(*cols).collect())
    assert got == want


def test_classes_match_python_walk(spark, case):
    data_dir, expected = case
    want = Counter()
    for key, (parcels, classes, _, _) in expected:
        dated = {tuple(p[c] for c in POS) for p in parcels
                 if json_walk.parse_date(p["datemut_text"]) is not None}
        for c in classes:
            pos = tuple(c[k] for k in POS)
            if pos in dated:
                want[key + pos + (c["class_pos"], c["libelle"], c["surface"])] += 1
    got = Counter(tuple(r) for r in jobs.flatten_classes_to_staging(spark, data_dir).collect())
    assert got == want


def test_record_validate_matches_python_walk(spark, case):
    data_dir, expected = case
    want = Counter(key + (stop is not None, stop[0] if stop else None, len(parcels), skipped)
                   for key, (parcels, _, stop, skipped) in expected)
    got = Counter(tuple(r[c] for c in KEY) + (r.truncated, r.first_error, r.kept_parcels,
                                              r.skipped_elements)
                  for r in jobs.record_validate(spark, data_dir).collect())
    assert got == want


def test_rejects_match_python_walk(spark, case):
    data_dir, expected = case
    want = Counter()
    for key, (parcels, _, stop, _) in expected:
        if stop:
            want[key + ("truncate",) + stop] += 1
        for p in parcels:
            if json_walk.parse_date(p["datemut_text"]) is None:
                want[key + ("date", "f{feature_pos}.d{disposition_pos}.p{parcel_pos}".format(**p),
                            "datemut")] += 1
    got = Counter(tuple(r) for r in jobs.flatten_rejects(spark, data_dir).collect())
    assert got == want


def test_surrogate_keys_are_dense_and_ordered(spark, sf_mid):
    rows = jobs.surrogate_key(spark, sf_mid).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append(r)
    for run, rs in by_run.items():
        rs.sort(key=lambda r: r.idg)
        assert [r.idg for r in rs] == list(range(len(rs)))
        order = [(r.zone_id, r.tile_path, r.feature_pos, r.disposition_pos, r.parcel_pos) for r in rs]
        assert order == sorted(order)


def test_surrogate_keys_do_not_depend_on_partitioning(spark, sf_mid):
    from parcelflow.sources.tables import read_table
    resp = read_table(spark, sf_mid, "tile_responses")
    a = Counter(tuple(r) for r in flatten.surrogate_key(resp).collect())
    b = Counter(tuple(r) for r in flatten.surrogate_key(resp.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b


def _python_types(data_dir):
    import json as _json
    con = duck(data_dir)
    cur = con.execute("SELECT * FROM tile_responses")
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    occ, resp = Counter(), {}

    def kind(v):
        if isinstance(v, dict):
            return "object"
        if isinstance(v, list):
            return "array"
        if isinstance(v, bool):
            return "boolean"
        if v is None:
            return "null"
        if isinstance(v, str):
            return "string"
        return "integer" if isinstance(v, int) else "decimal"

    def visit(v, path, ident):
        if isinstance(v, dict):
            for k, x in v.items():
                p = f"{path}.{k}" if path else k
                occ[(p, kind(x))] += 1
                resp.setdefault((p, kind(x)), set()).add(ident)
                visit(x, p, ident)
        elif isinstance(v, list):
            for x in v:
                p = path + "[]"
                occ[(p, kind(x))] += 1
                resp.setdefault((p, kind(x)), set()).add(ident)
                visit(x, p, ident)

    for key, r in json_walk.saved_answers(rows):
        try:
            doc = _json.loads(r["body"])
        except ValueError:
            continue
        visit(doc, "", id(r))
    return {k: (n, len(resp[k])) for k, n in occ.items()}


def test_field_types_match_python(spark, sf_mid):
    want = _python_types(sf_mid)
    got = {(r.path, r.json_type): (r.occurrences, r.responses)
           for r in jobs.response_field_types(spark, sf_mid).collect()}
    assert got == want
