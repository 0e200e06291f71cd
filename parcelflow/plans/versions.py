"""Curated exports kept as versions, so that readers always get a matching pair of tables.

A version is a folder with both tables. It counts from the moment its last file, an
empty mark, is there; until then, and if the load fails, readers keep getting the
version before. Earlier versions stay readable.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.plans import consolidate

COMPLETE = "_COMPLETE"
REPORT = ("run_id bigint, status string, current_run_id bigint, parcels bigint, classes bigint, "
          "value decimal(38,2), surface decimal(38,2)")


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _folders(spark: SparkSession, base: str, inside: str = "") -> list[tuple[int, int]]:
    system, pattern = _path(spark, f"{base.rstrip('/')}/version=*{inside}")
    names = [re.search(r"version=(\d+)-run=(-?\d+)", str(entry.getPath())) for entry in system.globStatus(pattern) or []]
    return sorted((int(name[1]), int(name[2])) for name in names if name)


def versions(spark: SparkSession, base: str) -> list[tuple[int, int]]:
    """(version, run_id) of every complete version, the current one last."""
    return _folders(spark, base, f"/{COMPLETE}")


def add_version(spark: SparkSession, mutations: DataFrame, classes: DataFrame, base: str, run_id: int) -> None:
    """Load one run as a new version and make it the current one.

    Raises ``LoadRefused`` if the run breaks a constraint; the current version then stays.
    """
    number = max((v for v, _ in _folders(spark, base)), default=0) + 1
    folder = f"{base.rstrip('/')}/version={number:06d}-run={run_id}"
    consolidate.export_run(mutations, classes, folder, run_id)
    system, mark = _path(spark, f"{folder}/{COMPLETE}")
    system.create(mark, False).close()


def read_version(spark: SparkSession, base: str, version: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(mutations, classes) of a version, by default the current one."""
    found = [v for v in versions(spark, base) if version in (None, v[0])]
    if not found:
        raise FileNotFoundError(f"no complete version {version or ''} in {base}")
    folder = "{}/version={:06d}-run={}".format(base.rstrip("/"), *found[-1])
    return tuple(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("mutations", "classes"))


def load_runs(spark: SparkSession, mutations: DataFrame, classes: DataFrame, base: str) -> DataFrame:
    """Load all runs as versions, in the order they were staged, and report what readers get after each.

    One row per run: ``status`` is published or refused, the other columns count and
    sum the two tables of the then current version, NULL if there is none.
    """
    runs = mutations.groupBy("run_id").agg(F.max("staged_at").alias("at")).orderBy("at", "run_id").collect()
    report = []
    for run in runs:
        try:
            add_version(spark, mutations, classes, base, run.run_id)
            status = "published"
        except consolidate.LoadRefused:
            status = "refused"
        known = versions(spark, base)
        figures = [None] * 4
        if known:
            parcels, areas = read_version(spark, base)
            (n, value), (k, surface) = (table.agg(F.count(F.lit(1)), F.coalesce(
                F.sum(column), F.lit(0)).cast("decimal(38,2)")).first() for table, column in (
                (parcels, "valeur_fonciere"), (areas, "surface")))
            figures = [n, k, value, surface]
        report.append((run.run_id, status, known[-1][1] if known else None, *figures))
    return spark.createDataFrame(report, REPORT)
