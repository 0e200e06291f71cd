import os

import pytest
from parcelflow.plans import folders


def test_published_views_take_files_by_prefix(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 4.0)], "run_id long, valeur_fonciere double")
    for name in ("mutations.parquet", "mutations_b.parquet", "other.parquet", "old/mutations_a.parquet"):
        rows.write.parquet(os.path.join(scratch_dir, name))
    got = {tuple(r) for r in folders.publish_folder(spark, scratch_dir).collect()}
    assert got == {("mutations", 1, 4, 10.0), ("mutations", 2, 2, 8.0)}
    assert spark.table("classes").columns == ["idg", "libelle", "surface"]
