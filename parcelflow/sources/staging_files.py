"""Staged batches kept as one file (or Spark folder) per batch, named by table and batch.

A staging folder holds ``mutations_<batch>.parquet`` and its twin
``classes_<batch>.parquet`` for every zone that yielded rows. These readers
list the folder with the ``binaryFile`` source (paths only; file contents are
never read for the listing), pair the twins with joins, and union the files
of one table by name prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.plans.consolidate import MUTATIONS_COLUMNS
from parcelflow.session import any_match

PREFIXES = ("mutations", "classes")
# Staged schemas: ids are 64-bit, prices and areas doubles.
STAGED_MUTATIONS_FILE_SCHEMA = (
    "idg bigint, idpar string, idmutation bigint, vefa boolean, typologie string, datemut date, "
    "nature string, btq string, voie string, novoie string, codvoie string, commune string, "
    "typvoie string, codepostal string, valeur_fonciere double, vendu boolean")
STAGED_CLASSES_FILE_SCHEMA = "idg bigint, libelle string, surface double"


def list_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """(prefix, batch, path) of the ``<prefix>_<batch>.parquet`` entries directly in ``folder``.

    ``<prefix>.parquet``, as exports are named, is the batch with an empty name.

    Single files and Spark-written folders both count; names starting with
    '_' or '.' are skipped.
    """
    base = folder.rstrip("/")
    entries = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
               .select("path"))
    rel = F.regexp_replace("path", r"^.*?" + _escape(base.split(":", 1)[-1]) + "/", "")
    top = F.split(rel, "/").getItem(0)
    named = entries.select(top.alias("entry"))
    pattern = r"^(mutations|classes)_?(.*)\.parquet$"
    return (named.where(F.col("entry").rlike(pattern)).distinct()
            .select(F.regexp_extract("entry", pattern, 1).alias("prefix"),
                    F.regexp_extract("entry", pattern, 2).alias("batch"),
                    F.concat(F.lit(base + "/"), F.col("entry")).alias("path")))


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)


def pair_batch_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(paired, missing_twin, orphan_classes)`` batch listings of a staging folder.

    A ``mutations`` batch without its ``classes`` twin cannot be loaded; a
    ``classes`` batch without a parent batch is ignored.
    """
    files = list_batch_files(spark, folder)
    parents = files.where(F.col("prefix") == "mutations").select("batch", F.col("path").alias("mutations_path"))
    children = files.where(F.col("prefix") == "classes").select("batch", F.col("path").alias("classes_path"))
    paired = parents.join(children, "batch")
    missing = parents.join(children, "batch", "left_anti")
    orphans = children.join(parents, "batch", "left_anti")
    return paired, missing, orphans


def read_prefixed(spark: SparkSession, folder: str, prefix: str, schema: str | None = None) -> DataFrame:
    """UNION ALL of the ``<prefix>*.parquet`` entries directly inside ``folder``.

    The columns are those of ``schema``, else those the files have. With no
    matching file the result is empty with the staged schema.
    """
    staged = STAGED_MUTATIONS_FILE_SCHEMA if prefix == "mutations" else STAGED_CLASSES_FILE_SCHEMA
    pattern = f"{folder.rstrip('/')}/{prefix}*.parquet"
    if not any_match(spark, pattern):
        return spark.createDataFrame([], schema or staged)
    return (spark.read.schema(schema) if schema else spark.read).parquet(pattern)


def read_batches(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """The staged rows of ``read_prefixed`` with ``batch``, the batch their file is named for."""
    staged = STAGED_MUTATIONS_FILE_SCHEMA if prefix == "mutations" else STAGED_CLASSES_FILE_SCHEMA
    rows = read_prefixed(spark, folder, prefix, staged)
    if not any_match(spark, f"{folder.rstrip('/')}/{prefix}*.parquet"):
        return rows.withColumn("batch", F.lit(None).cast("string"))
    # The entry is the last part of the path that bears the prefix; paths are URL-encoded.
    entry = F.regexp_extract("_metadata.file_path", rf"/{prefix}_?([^/]*)\.parquet(?:/[^/]*)?$", 1)
    return rows.withColumn("batch", F.url_decode(F.replace(entry, F.lit("+"), F.lit("%2B"))))


def write_batch_files(mutations: DataFrame, classes: DataFrame, folder: str, batch: str) -> None:
    """Stage one batch as ``mutations_<batch>.parquet`` and ``classes_<batch>.parquet`` (Snappy)."""
    base = folder.rstrip("/")
    mutations.select(*MUTATIONS_COLUMNS).write.mode("overwrite").option("compression", "snappy") \
        .parquet(f"{base}/mutations_{batch}.parquet")
    classes.select("idg", "libelle", "surface").write.mode("overwrite") \
        .option("compression", "snappy").parquet(f"{base}/classes_{batch}.parquet")
