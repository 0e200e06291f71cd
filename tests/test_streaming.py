import os
from collections import Counter

import duckdb
import pytest

from parcelflow import jobs
from parcelflow.streaming import fetch_log, staging
from tests.compare import assert_same_rows


def _split(source, folder, parts, order="file_row_number"):
    """Copy a table into `parts` files, in the given order, to feed a stream batch by batch."""
    os.makedirs(folder)
    con = duckdb.connect()
    src = f"read_parquet('{source}', file_row_number = true)"
    n = con.execute(f"SELECT count(*) FROM {src}").fetchone()[0]
    size = -(-n // parts)
    for i in range(parts):
        con.execute(f"COPY (SELECT * EXCLUDE (_i, file_row_number) FROM (SELECT *, row_number() "
                    f"OVER (ORDER BY {order}) - 1 AS _i FROM {src}) "
                    f"WHERE _i >= {i * size} AND _i < {(i + 1) * size}) "
                    f"TO '{folder}/part-{i:03d}.parquet' (FORMAT PARQUET)")
    return folder


@pytest.fixture(scope="module")
def log_parts(sf_mid, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log") / "parts")
    return _split(os.path.join(sf_mid, "tile_responses.parquet"), folder, 6)


def test_flatten_stream_survives_restarts(spark, sf_mid, log_parts, scratch_dir):
    out = os.path.join(scratch_dir, "flat")
    fetch_log.run_flatten_stream(spark, log_parts, out, files_per_batch=1, max_batches=2)
    got = fetch_log.run_flatten_stream(spark, log_parts, out, files_per_batch=1)
    cols = list(fetch_log.STAGED_COLUMNS)
    want = Counter(tuple(r) for r in jobs.flatten_responses_to_staging(spark, sf_mid).select(*cols).collect())
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == want
    assert len(os.listdir(os.path.join(out, "staged"))) >= 2


def test_flatten_stream_keeps_runs_delivered_newest_first(spark, sf_mid, tmp_path_factory, scratch_dir):
    folder = str(tmp_path_factory.mktemp("late") / "parts")
    _split(os.path.join(sf_mid, "tile_responses.parquet"), folder, 3, order="run_id DESC, file_row_number")
    out = os.path.join(scratch_dir, "late")
    fetch_log.run_flatten_stream(spark, folder, out, files_per_batch=1, max_batches=1)
    got = fetch_log.run_flatten_stream(spark, folder, out, files_per_batch=1)
    cols = list(fetch_log.STAGED_COLUMNS)
    want = Counter(tuple(r) for r in jobs.flatten_responses_to_staging(spark, sf_mid).select(*cols).collect())
    assert Counter(tuple(r) for r in got.collect()) == want


def test_hourly_outcomes_count_each_row_once(spark, sf_mid, log_parts, scratch_dir):
    got = fetch_log.run_hourly_outcomes(spark, log_parts, os.path.join(scratch_dir, "o"),
                                        files_per_batch=1)
    sql = fetch_log.STREAMING_FETCH_OUTCOMES_SQL
    assert_same_rows(got, sql, sf_mid)


def test_staged_upsert_ignores_arrival_order(spark, sf_mid, tmp_path_factory, scratch_dir):
    folder = str(tmp_path_factory.mktemp("staged") / "parts")
    _split(os.path.join(sf_mid, "staged_mutations.parquet"), folder, 5, order="hash(idg * 7 + run_id)")
    got = staging.run_staged_upsert(spark, folder, os.path.join(scratch_dir, "cur"),
                                    os.path.join(scratch_dir, "ck"), files_per_batch=1)
    sql = staging.STREAMING_STAGED_UPSERT_SQL
    assert_same_rows(got, sql, sf_mid)
