"""The fetch log read as a stream: hourly outcome counts and continuous flattening.

Answers arrive in arrival order, some of them up to three days late, and a few
are logged twice. The hourly counts use ``received_at`` as event time, with a
watermark of four days that bounds their state. Flattening has no watermark, so
that a run delivered long after newer ones is staged like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import flatten
from parcelflow.operators.tiles import outcome
from parcelflow.session import exists, stream_reader

LATENESS = "4 days"
LOG_SCHEMA = ("zone_id string, tile_path string, attempt int, status int, body string, "
              "received_at timestamp, run_id bigint")


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return stream_reader(spark, path, LOG_SCHEMA, files_per_batch).load()


def _row_digest(log: DataFrame) -> Column:
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in log.columns]
    return F.sha2(F.concat_ws("\u0001", *cols), 256)


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """Identical log rows once, even when they arrive in different micro-batches.

    The deduplication state holds a SHA-256 digest of each row, not the row
    (answer bodies run to hundreds of kilobytes), and is dropped four days of
    event time after the row.
    """
    return (log.withColumn("_row", _row_digest(log)).withWatermark("received_at", LATENESS)
            .dropDuplicatesWithinWatermark(["_row", "received_at"]).drop("_row"))


def hourly_outcomes(log: DataFrame) -> DataFrame:
    """Streaming counts per (hour, outcome); emitted in update mode as they change."""
    rows = distinct_log_rows(log).withColumn("outcome", outcome(F.col("status"), F.col("body")))
    return (rows.groupBy(F.window("received_at", "1 hour").alias("w"), "outcome")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("window_start"), "outcome", "requests"))


def _latest_versions(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import Window

    rows = spark.read.parquet(path)
    latest = Window.partitionBy("window_start", "outcome").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_k", F.row_number().over(latest)).where(F.col("_k") == 1)
            .select("window_start", "outcome", "requests"))


def run_hourly_outcomes(spark: SparkSession, log_path: str, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the final counts.

    Each micro-batch's updated counts are written under its batch id
    (overwriting on a retry, so exactly once); the current count of a window
    is its latest version.
    """
    base = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .parquet(f"{base}/updates/batch_id={batch_id}"))

    query = (hourly_outcomes(read_log_stream(spark, log_path, files_per_batch))
             .writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _latest_versions(spark, f"{base}/updates")


STAGED_COLUMNS = ("run_id", "zone_id", "tile_path", "feature_pos", "disposition_pos", "parcel_pos",
                  "idpar", "idmutation", "datemut", "valeur_fonciere", "commune")


def run_flatten_stream(spark: SparkSession, log_path: str, out_dir: str,
                       files_per_batch: int | None = None,
                       max_batches: int | None = None) -> DataFrame:
    """Flatten answers as they arrive, appending staged rows and rejects exactly once.

    Progress lives in the checkpoint, so a restart resumes after the last
    committed micro-batch; a re-run micro-batch overwrites its own output.
    Answers count however late they arrive: rows logged twice are told by a table
    of the digests staged so far, of the same runs, not by a bounded state.
    ``max_batches`` stops the stream early (a deliberate stop, for restarts).
    """
    base = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_row", _row_digest(batch)).dropDuplicates(["_row"])
        if exists(spark, f"{base}/seen"):
            earlier = (spark.read.schema("run_id bigint, _row string, batch_id bigint").parquet(f"{base}/seen")
                       .where(F.col("batch_id") < batch_id))
            rows = rows.join(earlier, (rows["_row"] == earlier["_row"])
                             & rows["run_id"].eqNullSafe(earlier["run_id"]), "left_anti")
        rows = rows.persist()
        (rows.select("run_id", "_row").write.mode("overwrite").parquet(f"{base}/seen/batch_id={batch_id}"))
        walk = flatten.Walk(rows.drop("_row"))
        (walk.staged_parcels().select(*STAGED_COLUMNS).write.mode("overwrite")
         .parquet(f"{base}/staged/batch_id={batch_id}"))
        stops = walk.stops().select(*flatten.RESPONSE_KEY, F.lit("truncate").alias("stage"),
                                    "path", "field")
        (stops.unionByName(walk.date_rejects().drop("_answer")).write.mode("overwrite")
         .parquet(f"{base}/rejects/batch_id={batch_id}"))
        rows.unpersist()

    writer = (read_log_stream(spark, log_path, files_per_batch).writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{base}/checkpoint"))
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        while query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches:
            query.awaitTermination(0.2)
            if not query.isActive:
                break
        query.stop()
    return spark.read.parquet(f"{base}/staged").select(*STAGED_COLUMNS)


# SQL (DuckDB dialect) stating the final hourly counts over the whole log.
STREAMING_FETCH_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM tile_responses)
SELECT time_bucket(INTERVAL 1 HOUR, received_at::TIMESTAMP) AS window_start,
  CASE WHEN status = 200 THEN 'success' WHEN status IN (402, 501) THEN 'retry'
       WHEN status = 403 AND regexp_full_match(body,
         '\\s*\\{\\s*"message"\\s*:\\s*"\\s*Surface\\s+.*\\s+du\\s+GeoJSON\\s+trop\\s+grande\\s*"\\s*\\}\\s*', 's')
       THEN 'split' ELSE 'drop' END AS outcome, count(*) AS requests
FROM d GROUP BY ALL"""
