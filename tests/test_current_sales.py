import re
from collections import defaultdict

import pytest

from parcelflow import jobs
from parcelflow.operators.tiles import SPLIT_MESSAGE
from tests import json_walk
from tests.compare import duck

COLUMNS = ("vefa", "typologie", "nature", "commune", "codepostal", "vendu")


def low(value):
    """A sort key that puts None first."""
    return value is not None, value


def expected(data_dir):
    """Current sales and incomplete zones, found zone by zone in plain Python."""
    def rows(table):
        found = duck(data_dir).execute(f"SELECT * FROM {table}")
        names = [d[0] for d in found.description]
        return [dict(zip(names, row)) for row in found.fetchall()]

    log, ledger = rows("tile_responses"), rows("tile_requests")
    sent = {}
    for r in sorted((r for r in ledger if r["answered_at"]), key=lambda r: r["request_id"]):
        sent.setdefault((r["run_id"], r["zone_id"], r["tile_path"], r["attempt"], r["answered_at"]), r["pass_no"])
    passes = defaultdict(lambda: defaultdict(list))
    for r in log:
        number = sent.get((r["run_id"], r["zone_id"], r["tile_path"], r["attempt"], r["received_at"]))
        if number is not None:
            passes[r["zone_id"], r["run_id"], number][r["tile_path"]].append(r)
    best = {}
    for (zone, run, number), tiles in passes.items():
        last = {t: max(a, key=lambda r: [low(r[c]) for c in ("attempt", "received_at", "status", "body")]) for t, a in tiles.items()}
        left, found, complete = [""], [], True
        while left:
            tile = left.pop()
            answer = last.get(tile)
            if answer and answer["status"] == 403 and re.search(SPLIT_MESSAGE, answer["body"] or ""):
                left += [tile + "0", tile + "1"]
            elif answer and answer["status"] == 200:
                found.append(answer)
            else:
                complete = False
        if found:
            rank = (complete, max(r["received_at"] for a in tiles.values() for r in a), run, number)
            if zone not in best or rank > best[zone][0]:
                best[zone] = (rank, found)
    sales = {}
    for zone, ((complete, _, run, number), found) in best.items():
        for answer in sorted(found, key=lambda r: r["tile_path"]):
            for p in json_walk.walk(answer["body"])[0]:
                day = json_walk.parse_date(p["datemut_text"])
                if day:
                    sales.setdefault((zone, p["idmutation"], p["idpar"], day, p["valeur_fonciere"]),
                                     (*[p[c] for c in COLUMNS], run, number, complete))
    zones = {r["zone_id"] for r in log + ledger}
    return sales, {z for z in zones if z not in best or not best[z][0][0]}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_sales_match_a_plain_walk(spark, request, scratch_dir, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.rebuild_current_sales(spark, data_dir, scratch_dir).collect()
    sales, incomplete = expected(data_dir)
    assert len(rows) == len(sales) and {tuple(r[:5]): tuple(r[5:]) for r in rows} == sales
    assert sales and incomplete
    zones = spark.read.parquet(f"{scratch_dir}/incomplete_zones.parquet").collect()
    assert len(zones) == len(incomplete) and {r.zone_id for r in zones} == incomplete
