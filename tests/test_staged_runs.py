import pandas as pd
from pyspark.sql import functions as F

from parcelflow.operators import flatten


def _answers(spark, run):
    # A made-up answer whose only feature is invalid.
    return spark.createDataFrame([(run, "z", "", 1, 200, '{"features":[{}]}')],
                                 "run_id bigint, zone_id string, tile_path string, attempt int, status int, body string"
                                 ).withColumn("received_at", F.current_timestamp())


def test_python_takes_large_texts_in_small_batches(spark):
    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([int(texts.str.len().sum())] * len(texts))

    texts = spark.range(40, numPartitions=1).select(F.repeat(F.lit("x"), 1_000_000).alias("t"))
    assert texts.select(together("t").alias("n")).agg(F.max("n")).first()[0] <= 6_000_000
