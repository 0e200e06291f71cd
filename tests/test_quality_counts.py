import pytest
from pyspark.sql import functions as F

from parcelflow import jobs
from parcelflow.operators import id_sets, quality
from parcelflow.plans import quality_counts
from tests.compare import assert_same_rows

MUTATIONS = "run_id long, batch string, idg long, idpar string, idmutation long, vefa boolean, codepostal string"
CLASSES = "run_id long, batch string, idg long, libelle string, surface double"


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_report_equals_the_full_one(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.incremental_quality_report(spark, data_dir), quality.QUALITY_REPORT_SQL, data_dir)


def staged(spark, rows):
    return spark.createDataFrame([(1, batch, i, "p", 1, True, "75001") for batch, i in rows], MUTATIONS)


def repeated(spark, folder):
    return quality_counts.report(spark, folder).where("check_name = 'unique'").first()["failures"]


def test_ids_shared_by_batches_and_batches_added_again(spark, scratch_dir):
    folder, none = f"{scratch_dir}/counts", spark.createDataFrame([], CLASSES)
    # 5 is repeated within its batch, 7 and 40,000 are shared by two batches, 5 also by both.
    quality_counts.add_batches(staged(spark, [("a", 5), ("a", 5), ("a", 7), ("a", 40000), (None, 8)]), none, folder)
    assert repeated(spark, folder) == 1
    quality_counts.add_batches(staged(spark, [("b", 5), ("b", 7), ("b", 40000), ("b", None)]), none, folder)
    assert repeated(spark, folder) == 3
    quality_counts.add_batches(staged(spark, [("b", 9)]), none, folder)
    assert repeated(spark, folder) == 1
    assert quality_counts.report(spark, folder).where("column_name = 'idg' AND failures > 0").count() == 1


def test_positions_read_a_bitmap_back(spark):
    ids = [0, 1, 7, 8, 32767, 32768, 32769, 70000, -1, -32768, 2 ** 40]
    rows = spark.createDataFrame([(i,) for i in ids], "idg long")
    blocks = id_sets.id_blocks(rows).select("block", F.explode(id_sets.positions(F.col("ids"))).alias("p"))
    want = rows.select(F.bitmap_bucket_number("idg"), F.bitmap_bit_position("idg"))
    assert sorted(map(tuple, blocks.collect())) == sorted(map(tuple, want.collect()))


def test_only_doubtful_rows_are_compared_by_id(spark):
    parents = spark.createDataFrame([(r, i) for r in (1, 2) for i in range(0, 90000, 3)] + [(1, 3), (None, 1)], "run_id long, idg long")
    rows = [(1, 0, "x"), (1, 1, "x"), (1, 1, "x"), (2, 89997, "x"), (2, 89998, "x"), (3, 0, "x"), (None, 1, "x"), (1, None, "x")]
    children = spark.createDataFrame(rows, "run_id long, idg long, name string")
    found = id_sets.rows_without_parent(children, parents, "run_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [rows[i] for i in (1, 2, 4, 5, 6, 7)]))
    assert [tuple(r) for r in id_sets.repeated_ids(parents, "run_id").collect()] == [(1, 3, 2)]
