import datetime as dt
import json

import pytest

from parcelflow import jobs
from parcelflow.operators import passes, reconcile
from tests.compare import assert_same_rows, duck

TOO_LARGE = '{"message":"Surface 20 km2 du GeoJSON trop grande"}'
SQUARE = {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 2], [0, 2], [0, 0]]]}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_history_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.tile_answer_history(spark, data_dir), passes.TILE_ANSWER_HISTORY_SQL, data_dir)


def test_plan_matches_sql_for_zones_that_can_be_cut(spark, sf_mid):
    got = jobs.next_run_tile_plan(spark, sf_mid).collect()
    whole = {r.zone_id for r in got if r.origin == "whole"}
    zones = {r.zone_id for r in got}
    want = {r for r in duck(sf_mid).execute(passes.NEXT_RUN_TILES_SQL).fetchall() if r[0] in zones - whole}
    assert {tuple(r) for r in got if r.zone_id not in whole} == want
    assert zones == {r.zone_id for r in jobs.zone_scan(spark, sf_mid).collect()}


def log(spark, rows):
    """Log and ledger of run 0 from (zone, tile, pass, status, minute), made up for the test."""
    at = [dt.datetime(2025, 1, 1, 0, r[4]) for r in rows]
    answers = [(0, z, t, 1, s, TOO_LARGE if s == 403 else "{}", when) for (z, t, _, s, _), when in zip(rows, at)]
    sent = [(i, 0, z, p, t, 1, when) for i, ((z, t, p, _, _), when) in enumerate(zip(rows, at))]
    return (spark.createDataFrame(answers, "run_id long, zone_id string, tile_path string, attempt int, status int, "
                                           "body string, received_at timestamp"),
            spark.createDataFrame(sent, "request_id long, run_id long, zone_id string, pass_no int, tile_path string, "
                                        "attempt int, answered_at timestamp"))


def test_plan_follows_the_latest_pass(spark, scratch_dir):
    features = [{"type": "Feature", "geometry": g, "properties": {}}
                for g in (SQUARE, {"type": "Polygon", "coordinates": []}, SQUARE)]
    files = spark.createDataFrame([("f", json.dumps({"features": features}))], "file_name string, content string")
    answers, sent = log(spark, [("f#0", "", 1, 200, 1), ("f#0", "", 2, 403, 2), ("f#0", "1", 2, 403, 3),
                                ("f#0", "10", 2, 200, 4), ("f#0", "000", 2, 200, 5), ("f#1", "", 1, 403, 1)])
    plan = passes.next_run_tile_plan(files, answers, sent).collect()
    assert {(r.zone_id, r.tile_path, r.origin) for r in plan} == {
        ("f#0", "0", "unsent"), ("f#0", "10", "answered"), ("f#0", "11", "unsent"),
        ("f#1", "", "whole"), ("f#2", "", "whole")}
    half = json.loads(next(r.geometry for r in plan if r.tile_path == "0"))
    assert max(x for x, _ in half["coordinates"][0]) == 2
    restarted = {(r.tile_path, r.pass_no): r.restarted
                 for r in passes.tile_answer_history(answers, sent).where("zone_id = 'f#0'").collect()}
    assert restarted[("", 1)] is False and restarted[("", 2)] is True


def test_reconciliation_counts_copies_once_each(spark, sf_mid):
    responses = spark.read.parquet(f"{sf_mid}/tile_responses.parquet")
    logged = (reconcile.flatten.flatten_responses(responses).withColumnRenamed("zone_id", "batch")
              .select("run_id", "batch", *reconcile.COMPARED))
    same = reconcile.staged_batch_reconciliation(logged, responses).collect()
    assert same and {r.status for r in same} == {"same"}
    twice = reconcile.staged_batch_reconciliation(logged.unionByName(logged), responses).collect()
    assert all(r.staged_rows == 2 * r.log_rows and r.matched_rows == r.log_rows for r in twice)
    none = reconcile.staged_batch_reconciliation(logged.where("false"), responses).collect()
    assert {r.status for r in none} == {"not_staged"}
