"""Schema-drift profile: the JSON types found at each field path of the answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import json as J
from parcelflow.operators.flatten import saved_answers


def field_nodes(answers: DataFrame) -> DataFrame:
    """Every node below the root of each parseable answer: (_answer, path, node).

    Paths join object keys with '.' and mark array elements with '[]'. The
    tree is expanded one level per step; each step is a narrow explode, and
    the loop ends when a level has no containers left (one small action per
    level, bounded by the documents' depth).
    """
    ok, root = J.parse_strict(F.col("body"))
    level = answers.where(ok).select("_answer", F.lit("").alias("path"), root.alias("node"))
    levels = []
    while True:
        obj = F.try_variant_get(F.col("node"), "$", "map<string,variant>")
        arr = J.as_array(F.col("node"), "$")
        prefix = F.when(F.col("path") == "", F.lit("")).otherwise(F.concat(F.col("path"), F.lit(".")))
        children = F.coalesce(
            F.transform(F.map_entries(obj), lambda e: F.struct(
                F.concat(prefix, e["key"]).alias("path"), e["value"].alias("node"))),
            F.transform(arr, lambda x: F.struct(
                F.concat(F.col("path"), F.lit("[]")).alias("path"), x.alias("node"))))
        nxt = (level.where(obj.isNotNull() | arr.isNotNull())
               .select("_answer", F.explode(children).alias("c")).select("_answer", "c.path", "c.node"))
        nxt = nxt.persist()
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    out = nxt
    for more in levels:
        out = out.unionByName(more)
    return out


def response_field_types(responses: DataFrame) -> DataFrame:
    """Per (path, JSON type): occurrences and the number of distinct answers."""
    nodes = field_nodes(saved_answers(responses))
    return (nodes.groupBy("path", J.json_type(F.col("node")).alias("json_type"))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("_answer").alias("responses")))

