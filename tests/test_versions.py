"""Versions of the curated exports, and full runs that go on where they failed."""

import pytest
from pyspark.sql import functions as F

from parcelflow.plans import  versions
from parcelflow.sources.fetch import LogReplayTransport
from parcelflow.sources.tables import read_table


def test_report_of_loaded_runs(spark, sf_mid, scratch_dir):
    m, c = read_table(spark, sf_mid, "staged_mutations"), read_table(spark, sf_mid, "staged_classes")
    order = [r.run_id for r in m.groupBy("run_id").agg(F.max("staged_at").alias("t")).orderBy("t", "run_id").collect()]
    broken = m.withColumn("idpar", F.when(F.col("run_id") != order[0], F.col("idpar")))       # the first run lacks its ids
    report = {r.run_id: r for r in versions.load_runs(spark, broken, c, scratch_dir).collect()}
    assert tuple(report[order[0]])[1:] == ("refused", None, None, None, None, None)
    last = report[order[-1]]
    assert (last.status, last.current_run_id) == ("published", order[-1])
    parcels, classes = versions.read_version(spark, scratch_dir)
    assert (last.parcels, last.classes) == (parcels.count(), classes.count())
    assert last.value == parcels.agg(F.sum("valeur_fonciere")).first()[0]


class CountingTransport(LogReplayTransport):
    fetches = 0

    def fetch(self, requests):
        CountingTransport.fetches += 1
        return super().fetch(requests)
