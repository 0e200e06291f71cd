import datetime as dt

from pyspark.sql import functions as F

from parcelflow.functions import json as J
from parcelflow.functions.text import strip_leading_zeros
from parcelflow.operators.flatten import parse_date


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_strict_refuses_trailing_text(spark):
    texts = ['{"a":1}', '{"a":1}   ', '{"a":1} x', '{"a":1}}', '{"a":1}]', '{"a":1},{"b":2}',
             '[1]', "", "nope", '{"a":1,"a":2}']
    ok, root = J.parse_strict(F.col("t"))
    got = _one(spark, texts, "t string", ok)
    assert got == [True, True, False, False, False, False, True, False, False, True]
    last = _one(spark, ['{"a":1,"a":2}'], "t string", F.try_variant_get(root, "$.a", "int"))
    assert last == [2]


def test_json_types(spark):
    doc = ('{"o":{},"a":[],"s":"x","i":7,"d":7.0,"e":1e3,"b":true,"n":null,'
           '"big":99999999999999999999,"neg":-1}')
    keys = ["o", "a", "s", "i", "d", "e", "b", "n", "big", "neg"]
    df = spark.createDataFrame([(doc,)], "t string").select(F.try_parse_json("t").alias("v"))
    row = df.select(*[J.json_type(J.get(F.col("v"), f"$.{k}")).alias(k) for k in keys]).first()
    assert [row[k] for k in keys] == ["object", "array", "string", "integer", "decimal", "decimal",
                                      "boolean", "null", "integer", "integer"]
    nat = df.select(*[J.as_natural_long(J.get(F.col("v"), f"$.{k}")).alias(k)
                      for k in ["i", "d", "s", "big", "neg"]]).first()
    assert list(nat) == [7, None, None, None, None]
    num = df.select(*[J.as_number(J.get(F.col("v"), f"$.{k}")).alias(k)
                      for k in ["i", "d", "e", "s", "n"]]).first()
    assert list(num) == [7.0, 7.0, 1000.0, None, None]


def test_number_at_least_compares_the_value_as_sent(spark):
    doc = '{"a":0.999,"b":1,"c":0.9999999999999999999,"d":1e0,"e":"5"}'
    df = spark.createDataFrame([(doc,)], "t string").select(F.try_parse_json("t").alias("v"))
    row = df.select(*[J.number_at_least(J.get(F.col("v"), f"$.{k}"), 1.0).alias(k)
                      for k in "abcde"]).first()
    assert list(row) == [False, True, False, True, None]


def test_dates(spark):
    texts = ["2023-01-05", "2023-1-5", "2023-02-30", "05/01/2023", "2023", "2023-01-05T00:00:00",
             " 2023-01-05", "2024-02-29", "2023-001-05"]
    got = _one(spark, texts, "t string", parse_date(F.col("t")))
    assert got == [dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None, None, None, None,
                   dt.date(2024, 2, 29), None]


def test_leading_zeros(spark):
    got = _one(spark, ["0012", "0", "000", "12", None, "0A"], "t string",
               strip_leading_zeros(F.col("t")))
    assert got == ["12", "0", "0", "12", None, "A"]


def test_jobs_apply_their_session_settings(spark, sf_small):
    from parcelflow import jobs
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    jobs.record_validate(spark, sf_small)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


def test_strict_json_refuses_text_after_the_root(spark):
    # Made-up bodies; the last three go on after a complete value.
    bodies = ['{"features":[]}', ' [1] ', '{"features":[]},"x":1', '{"features":[]},"v":{}', '{"a":1}] ,0]']
    from parcelflow.functions.json import parse_strict

    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in rows.select(F.coalesce(parse_strict(F.col("body"))[0], F.lit(False))).collect()] == [
        True, True, False, False, False]
