"""Zone collections: GeoJSON files whose ``features[]`` are the zones to extract.

A zone is identified by ``file_name#position``. Files that are not JSON
objects with a ``features`` array, and features that are not objects with a
``geometry`` object, are set aside as rejects with a reason; they never stop
the rest of the folder.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from parcelflow.functions import json as J

# Stands around the digits of numbers while a document is parsed, so that they stay as written.
_AS_WRITTEN = "\x01"


def _number(digits: str) -> str:
    return f"{_AS_WRITTEN}{digits}{_AS_WRITTEN}"


@F.pandas_udf(ArrayType(StringType()))
def _exact_geometries(contents: pd.Series) -> pd.Series:
    """The geometry object of each feature as compact text with its numbers as in the file.

    Spark's own JSON functions write numbers anew: ``1.10`` becomes ``1.1``.
    """
    def compact(feature) -> str | None:
        geometry = feature.get("geometry") if isinstance(feature, dict) else None
        return re.sub(r'"\\u0001([^"]*)\\u0001"', r"\1", json.dumps(geometry, ensure_ascii=False, separators=(",", ":")))

    return pd.Series([text and [compact(f) for f in json.loads(text, parse_float=_number, parse_int=_number)["features"]]
                      for text in contents], dtype=object)


def read_zone_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file directly inside ``folder``, whatever its extension: (file_name, content).

    Files in subfolders are ignored; hidden files (``.``/``_`` prefixes) are
    skipped by Spark's file listing.
    """
    base = folder.rstrip("/")
    files = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(base)
             .select(F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("value").alias("content")))
    # File paths are URIs, so compare them with the folder's own URI.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = re.sub(r"^file:/+", "file:/", system.makeQualified(path).toUri().toString())
    parent = F.regexp_extract(F.regexp_replace("_path", "^file:/+", "file:/"), r"^(.*)/[^/]*$", 1)
    return files.where(parent == uri).drop("_path")


def _features(zone_files: DataFrame) -> DataFrame:
    ok, root = J.parse_strict(F.col("content"))
    file_ok = ok & J.as_array(root, "$.features").isNotNull()
    # Raw text of each feature, keys and numbers as written in the file.
    raw = F.from_json("content", "struct<features: array<string>>")["features"]
    return zone_files.select("file_name", file_ok.alias("file_ok"),
                             F.arrays_zip(F.when(file_ok, raw).alias("text"),
                                          _exact_geometries(F.when(file_ok, F.col("content"))).alias("geometry")).alias("_raw"))


def scan_zones(zone_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(zones, rejects)`` from a table of files (file_name, content).

    zones: zone_id, source_file, feature_pos, geometry_type, geometry (compact
    JSON text). rejects: stage, zone_id, tile_path, path, reason.
    """
    files = _features(zone_files)
    bad_files = files.where(~F.col("file_ok")).select(
        F.lit("zone_scan").alias("stage"), F.lit(None).cast("string").alias("zone_id"),
        F.lit(None).cast("string").alias("tile_path"), F.col("file_name").alias("path"),
        F.lit("file is not a JSON object with a features array").alias("reason"))
    feats = files.where("file_ok").select(
        "file_name", F.posexplode("_raw").alias("feature_pos", "_f")).select(
        "file_name", "feature_pos", F.col("_f.text").alias("_text"), F.col("_f.geometry").alias("geometry"))
    fv = F.try_parse_json("_text")
    geometry_ok = J.is_object(J.get(fv, "$.geometry"))
    feats = feats.select(
        F.concat("file_name", F.lit("#"), F.col("feature_pos").cast("string")).alias("zone_id"),
        F.col("file_name").alias("source_file"), "feature_pos",
        J.is_object(fv).alias("_is_obj"), geometry_ok.alias("_geom_ok"),
        "geometry")
    zones = feats.where(F.col("_is_obj") & F.col("_geom_ok")).select(
        "zone_id", "source_file", "feature_pos",
        F.get_json_object("geometry", "$.type").alias("geometry_type"), "geometry")
    bad_feats = feats.where(~(F.col("_is_obj") & F.col("_geom_ok"))).select(
        F.lit("zone_scan").alias("stage"), "zone_id", F.lit(None).cast("string").alias("tile_path"),
        F.col("source_file").alias("path"),
        F.when(~F.col("_is_obj"), "feature is not an object")
        .otherwise("feature has no geometry object").alias("reason"))
    return zones, bad_files.unionByName(bad_feats)
