"""Turns raw documents into a training mix, one stage after the other.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last adds how many words of each document the mix
takes. Stages are saved to the shared folder, so a run that loses executors
repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import decontaminate, line_dedup, mixing, quality, simhash
from parcelflow.llm.queries import GOOD_QUALITY
from parcelflow.llm.tables import bound_batches, read_texts, saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from those that are labelled."""
    bound_batches(spark)
    labels = read_texts(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality.train(docs, labels).score(F.col("text")) >= GOOD_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat."""
    bound_batches(spark)
    cleaned = line_dedup.drop_repeated_lines(docs)
    return (cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    bound_batches(spark)
    copies = (simhash.near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = read_texts(spark, sf_dir, "benchmark")
    leaks = decontaminate.contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes words from, and how many, repeats counted."""
    return mixing.mix(docs, with_row=True).where(F.col("taken") > 0).select("row.*", F.col("taken").alias("taken_words"))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
