import numpy as np
from pyspark.sql import functions as F

from parcelflow.functions.stats import grouped_median, grouped_quantiles, value_range


def test_quantiles_of_a_hot_group_with_ties_and_negative_values(spark):
    rng = np.random.default_rng(5)
    groups = {"hot": np.round(rng.lognormal(11, 1, 20000), 1), "low": -rng.lognormal(2, 1, 501),
              "tied": np.array([3.0] * 10), "mixed": rng.normal(0, 5, 40), None: np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("tied", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5}).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        np.testing.assert_allclose([got[g].q1, got[g].q2], np.quantile(values, [0.25, 0.5]), rtol=1e-12)


def test_ranges_follow_values_and_split_a_hot_group(spark):
    df = spark.range(20000).select((F.exp(11 + F.randn(3))).alias("v")).withColumn("r", value_range(F.col("v")))
    assert df.groupBy("r").count().agg(F.max("count")).first()[0] < 20000 / 50
    signed = df.limit(500).select(F.explode(F.array("v", -F.col("v"), F.col("v") / 1e6)).alias("v"))
    ranges = [r.r for r in signed.orderBy("v").select(value_range(F.col("v")).alias("r")).collect()]
    assert ranges == sorted(ranges)


def test_groups_without_a_kept_row_are_left_out(spark):
    df = spark.createDataFrame([("a", 1.0, True), ("a", 3.0, False), ("b", 1.0, False)], "g string, v double, own boolean")
    got = grouped_quantiles(df, ["g"], "v", {"m": 0.5}, keep_if_any="own").collect()
    assert [(r.g, r.n, r.m) for r in got] == [("a", 2, 2.0)]


def test_values_that_count_in_the_next_groups_too(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 1.0), ("a", 2, 5.0), ("a", 4, 9.0), ("b", 1, 7.0)], "g string, m int, v double")
    got = grouped_median(df, ["g", "m"], "v", also_in=("m", lambda m: F.array(m, m + 1))).collect()
    assert {tuple(r) for r in got} == {("a", 1, 1, 5.0), ("a", 2, 3, 5.0), ("a", 4, 1, 9.0), ("b", 1, 1, 7.0)}
