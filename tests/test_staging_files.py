import os

from pyspark.sql import functions as F

from parcelflow.sources import staging_files as sf
from parcelflow.sources.tables import read_table


def test_pairing_and_prefix_union(spark, sf_small, scratch_dir):
    m = read_table(spark, sf_small, "staged_mutations").where("run_id = 0")
    c = read_table(spark, sf_small, "staged_classes").where("run_id = 0")
    folder = os.path.join(scratch_dir, "staging")
    batches = [r.batch for r in m.select("batch").distinct().orderBy("batch").limit(3).collect()]
    for b in batches[:2]:
        sf.write_batch_files(m.where(F.col("batch") == b), c.where(F.col("batch") == b), folder, b)
    # A parent batch whose class twin is missing, and a stale class batch without parent.
    third = m.where(F.col("batch") == batches[2])
    third.select(*sf.MUTATIONS_COLUMNS).write.parquet(os.path.join(folder, f"mutations_{batches[2]}.parquet"))
    c.limit(1).select("idg", "libelle", "surface").write.parquet(os.path.join(folder, "classes_stale.parquet"))
    os.makedirs(os.path.join(folder, "sub", "mutations_hidden.parquet"))
    paired, missing, orphans = sf.pair_batch_files(spark, folder)
    assert {r.batch for r in paired.collect()} == set(batches[:2])
    assert [r.batch for r in missing.collect()] == [batches[2]]
    assert [r.batch for r in orphans.collect()] == ["stale"]
    union = sf.read_prefixed(spark, folder, "mutations")
    assert union.count() == m.where(F.col("batch").isin(batches)).count()
    empty = sf.read_prefixed(spark, os.path.join(scratch_dir, "none"), "classes")
    assert empty.count() == 0 and empty.columns == ["idg", "libelle", "surface"]
