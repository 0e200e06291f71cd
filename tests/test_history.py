import os

import pytest

from parcelflow import jobs
from parcelflow.operators import history
from parcelflow.sources.current_table import merge_into_current, read_current
from parcelflow.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = [
    ("run_change_set", history.RUN_CHANGE_SET_SQL),
    ("parcel_history_scd2", history.PARCEL_HISTORY_SCD2_SQL),
    ("incremental_upsert_curated", history.INCREMENTAL_UPSERT_CURATED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def test_merge_is_idempotent_and_order_free(spark, sf_mid, scratch_dir):
    m = read_table(spark, sf_mid, "staged_mutations")
    path = os.path.join(scratch_dir, "current")
    # Runs merged newest first must give the state of merging all at once.
    runs = sorted(r.run_id for r in m.select("run_id").distinct().collect())
    for run in reversed(runs):
        merge_into_current(spark, path, history.authoritative_rows(m.where(m.run_id == run)))
    first = read_current(spark, path)
    cols = list(history.CURRENT_COLUMNS) + ["source_run_id"]
    assert_same_rows(first.select(*cols), history.INCREMENTAL_UPSERT_CURATED_SQL, sf_mid)
    merge_into_current(spark, path, history.authoritative_rows(m))
    assert_same_rows(read_current(spark, path).select(*cols),
                     history.INCREMENTAL_UPSERT_CURATED_SQL, sf_mid)


def test_history_maintained_per_run_equals_batch_history(spark, sf_mid, scratch_dir):
    kept = jobs.maintain_parcel_history(spark, sf_mid, os.path.join(scratch_dir, "hist"))
    assert_same_rows(kept, history.PARCEL_HISTORY_SCD2_SQL, sf_mid)
