"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import (chat_format, decontaminate, exact_dedup, language_model, line_dedup,
                            mixing, periodic_runs, piece_tokens, quality, secret_scan, simhash,
                            substring_dedup)
from parcelflow.llm.tables import read_texts

GOOD_QUALITY = 0.7


def _held_out(parts: int) -> Column:
    """Rows kept out of learning: one part in ``parts``, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in 3 bits or fewer."""
    return simhash.near_duplicates(read_texts(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    labels = read_texts(spark, data_dir, "labels").where(~_held_out(4))
    return quality.train(read_texts(spark, data_dir, "documents"),
                         labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    model = quality_model(spark, data_dir)
    return (read_texts(spark, data_dir, "documents")
            .select("doc_id", _held_out(4).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many repeated lines each document loses, and a digest of what it keeps."""
    return (line_dedup.drop_repeated_lines(read_texts(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, also with changed numbers or names."""
    return decontaminate.contaminated(read_texts(spark, data_dir, "documents"),
                                      read_texts(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5, 2, 1 takes."""
    return mixing.mix(read_texts(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts but for white space, and which of them stays."""
    return exact_dedup.exact_duplicates(read_texts(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    documents = read_texts(spark, data_dir, "documents")
    model = secret_scan.train(secret_scan.labelled_samples(documents))
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter(spans, lambda s: s["kind"] != secret_scan.RANDOM)
    return (documents.select("doc_id", secret_scan.find_secrets(F.col("text"), model).alias("spans"))
            .select("doc_id", count(secret_scan.ASSIGN), count(secret_scan.ACCESS), count(secret_scan.HEX),
                    F.sha2(listed(known), 256).alias("base_sha256"), listed(spans).alias("spans")))


def read_back(turns: DataFrame) -> DataFrame:
    """Format conversations and report what their formatted texts say."""
    said = chat_format.read_turns(F.col("formatted"))
    lines = F.array_join(F.transform(said, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chat_format.format_conversations(turns)
            .withColumn("learned", chat_format.loss_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size(said).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    documents = read_texts(spark, data_dir, "documents")
    scores = language_model.score_texts(documents, ~_held_out(7))
    return scores.select("doc_id", _held_out(7).alias("held_out"), *scores.columns[1:])


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes each document loses as parts of repeated strings of 200 bytes."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return (substring_dedup.drop_repeated_strings(documents)
            .select("doc_id", *substring_dedup.ADDED, F.sha2("kept", 256).alias("kept_sha256")))


def piece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of what they decode to.

    ``model_file`` is read here, not by the tasks; by default it is the merge-type
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return (read_texts(spark, data_dir, "documents").select("doc_id", piece_tokens.tokens(F.col("text"), model).alias("t"))
            .select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("t.ids", ","), 256).alias("ids_sha256"),
                    F.sha2("t.decoded", 256).alias("decoded_sha256")))


def periodic_passages(documents: DataFrame) -> DataFrame:
    """Every document's runs: their number, the one with most periods, and digests of all and of the collapsed text."""
    runs = F.col("found.runs")
    # Runs are in order, so the first of equals stays.
    strongest = F.reduce(runs, F.get(runs, 0), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (documents.select("doc_id", periodic_runs.collapse_runs(F.col("text")).alias("found"))
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), strongest.alias("best"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.*",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
