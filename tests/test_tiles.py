import pytest

from parcelflow import jobs
from parcelflow.operators import tiles
from tests.compare import assert_same_rows

CASES = [
    ("response_classify", tiles.RESPONSE_CLASSIFY_SQL),
    ("fetch_outcome_summary", tiles.FETCH_OUTCOME_SUMMARY_SQL),
    ("split_depth_stats", tiles.SPLIT_DEPTH_STATS_SQL),
    ("tile_retry_queue", tiles.TILE_RETRY_QUEUE_SQL),
    ("resume_pending_tiles", tiles.RESUME_PENDING_TILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def test_classification_uses_the_status_only(spark):
    # Made-up log rows: a 1402 km2 refusal must split, a quota error with 403 in the text must retry.
    rows = [(0, "z", "", 1, 403, '{"message":"Surface 1402 km2 du GeoJSON trop grande"}'),
            (0, "z", "0", 1, 402, '{"message":"Quota 403 depasse"}'),
            (0, "z", "1", 1, 403, '{"message":"Forbidden"}'),
            (0, "z", "00", 1, None, "operation timed out"),
            (0, "z", "01", 1, 403, '{ "message" : "Surface   12.5 km2\\n du  GeoJSON trop grande" }')]
    df = spark.createDataFrame(rows, "run_id long, zone_id string, tile_path string, attempt int, "
                                     "status int, body string").withColumn(
        "received_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    got = {r.tile_path: (r.outcome, r.surface_km2) for r in tiles.classified_answers(df).collect()}
    assert got == {"": ("split", 1402.0), "0": ("retry", None), "1": ("drop", None),
                   "00": ("drop", None), "01": ("split", 12.5)}


def test_empty_zone_report_counts_staged_rows(spark, sf_mid):
    report = {(r.run_id, r.zone_id): r for r in jobs.empty_zone_report(spark, sf_mid).collect()}
    staged = jobs.flatten_responses_to_staging(spark, sf_mid).groupBy("run_id", "zone_id").count().collect()
    for r in staged:
        assert report[(r.run_id, r.zone_id)].parcel_rows == r["count"]
    assert all(r.empty == (r.parcel_rows == 0) for r in report.values())
    assert sum(r.parcel_rows for r in report.values()) == sum(r["count"] for r in staged)
