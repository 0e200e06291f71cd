"""The fetch log: how every tile request was answered and what is left to do.

Each log row is one request for a tile (a zone, or a piece of it after
bisection) in one run. Answers are classified on the integer status alone:
200 is a success, 402 and 501 are retried once, a 403 whose body is the
"surface too large" message is split in two, anything else (other statuses,
network errors without a status) is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.operators import flatten

TILE = ("run_id", "zone_id", "tile_path")
RETRY_STATUSES = (402, 501)
RETRY_WAIT_SECONDS = 60
# The service's refusal of a too-large polygon, white space between words free.
SPLIT_MESSAGE = (r'(?s)^\s*\{\s*"message"\s*:\s*"\s*Surface\s+.*\s+du\s+GeoJSON\s+trop\s+grande\s*"'
                 r'\s*\}\s*$')
SURFACE_NUMBER = r'Surface\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)'


def is_split(status: Column, body: Column) -> Column:
    return F.coalesce((status == 403) & body.rlike(SPLIT_MESSAGE), F.lit(False))


def outcome(status: Column, body: Column) -> Column:
    return (F.when(status == 200, "success")
            .when(status.isin(*RETRY_STATUSES), "retry")
            .when(is_split(status, body), "split")
            .otherwise("drop"))


def refused_surface(status: Column, body: Column) -> Column:
    """The surface in km2 that a split message names, else NULL."""
    return F.when(is_split(status, body), F.regexp_extract(body, SURFACE_NUMBER, 1).try_cast("double"))


def response_classify(responses: DataFrame) -> DataFrame:
    """Every distinct log row with its outcome and, for splits, the reported surface."""
    rows = responses.dropDuplicates()
    surface = refused_surface(F.col("status"), F.col("body"))
    return rows.select(*TILE, "attempt", "status",
                       outcome(F.col("status"), F.col("body")).alias("outcome"),
                       surface.alias("surface_km2"), "received_at", "body")


def classified_answers(responses: DataFrame) -> DataFrame:
    """The columns of the classification report."""
    return response_classify(responses).select(*TILE, "attempt", "status", "outcome", "surface_km2")


def latest_answer() -> Column:
    """The greatest row by attempt, time, status and body (NULL lowest), with its outcome."""
    return F.max(F.struct("attempt", "received_at", "status", "body", "outcome"))


def final_answers(responses: DataFrame) -> DataFrame:
    """Per tile, its answer: the row with the highest attempt, then the latest."""
    classified = response_classify(responses)
    return (classified.groupBy(*TILE).agg(latest_answer().alias("_a"))
            .select(*TILE, "_a.attempt", "_a.status", "_a.outcome", "_a.received_at", "_a.body"))


def fetch_outcome_summary(responses: DataFrame) -> DataFrame:
    """Per run and outcome: requests, tiles whose answer has it, and their zones."""
    requests = (response_classify(responses).groupBy("run_id", "outcome")
                .agg(F.count(F.lit(1)).alias("requests")))
    tiles = (final_answers(responses).groupBy("run_id", "outcome")
             .agg(F.count(F.lit(1)).alias("tiles"), F.count_distinct("zone_id").alias("zones")))
    return (requests.join(tiles, ["run_id", "outcome"], "full_outer")
            .select("run_id", "outcome",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.coalesce("tiles", F.lit(0)).cast("bigint").alias("tiles"),
                    F.coalesce("zones", F.lit(0)).cast("bigint").alias("zones")))


def split_depth_stats(responses: DataFrame) -> DataFrame:
    """Per run and zone: tiles, depth of bisection, split tiles, answered leaves, time span."""
    rows = response_classify(responses)
    per_tile = rows.groupBy(*TILE).agg(
        latest_answer()["outcome"].alias("answer"),
        F.max(F.col("status") == 200).alias("has_ok"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    return per_tile.groupBy("run_id", "zone_id").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.max(F.char_length("tile_path")).alias("max_depth"),
        F.count_if(F.col("answer") == "split").alias("splits"),
        F.count_if(F.col("has_ok")).alias("leaves"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def tile_retry_queue(responses: DataFrame) -> DataFrame:
    """Tiles whose answer asks for a retry at attempt 1, with the earliest retry time."""
    last = final_answers(responses)
    return (last.where(F.col("status").isin(*RETRY_STATUSES) & (F.col("attempt") == 1))
            .select(*TILE, (F.col("received_at") + F.expr(f"INTERVAL {RETRY_WAIT_SECONDS} SECONDS"))
                    .alias("retry_at")))


def resume_pending_tiles(responses: DataFrame) -> DataFrame:
    """Tiles that still need a request: retries due, and halves of split tiles never sent."""
    last = final_answers(responses)
    retries = (last.where(F.col("status").isin(*RETRY_STATUSES) & (F.col("attempt") == 1))
               .select(*TILE, F.lit(2).alias("next_attempt")))
    halves = (last.where(F.col("outcome") == "split")
              .select("run_id", "zone_id",
                      F.explode(F.array(F.concat("tile_path", F.lit("0")),
                                        F.concat("tile_path", F.lit("1")))).alias("tile_path")))
    known = responses.select(*TILE).distinct()
    unsent = (halves.join(known, list(TILE), "left_anti")
              .select(*TILE, F.lit(1).alias("next_attempt")))
    return retries.unionByName(unsent)


def empty_zone_report(responses: DataFrame) -> DataFrame:
    """Per run and zone: tiles, answered tiles, staged parcel and class rows, and emptiness."""
    rows = responses.dropDuplicates()
    tiles = rows.groupBy(*TILE).agg(F.max(F.col("status") == 200).alias("_ok"))
    zones = tiles.groupBy("run_id", "zone_id").agg(
        F.count(F.lit(1)).alias("tiles"), F.count_if(F.col("_ok")).alias("ok_tiles"))
    walk = flatten.Walk(responses)
    staged = walk.staged_parcels()
    parcels = staged.groupBy("run_id", "zone_id").agg(F.count(F.lit(1)).alias("parcel_rows"))
    classes = (flatten.valid_classes(staged).groupBy("run_id", "zone_id")
               .agg(F.count(F.lit(1)).alias("class_rows")))
    out = (zones.join(parcels, ["run_id", "zone_id"], "left")
           .join(classes, ["run_id", "zone_id"], "left"))
    return out.select("run_id", "zone_id", "tiles", "ok_tiles",
                      F.coalesce("parcel_rows", F.lit(0)).cast("bigint").alias("parcel_rows"),
                      F.coalesce("class_rows", F.lit(0)).cast("bigint").alias("class_rows"),
                      (F.coalesce("parcel_rows", F.lit(0)) == 0).alias("empty"))


CLASSIFIED_SQL = """
WITH d AS (SELECT DISTINCT * FROM tile_responses),
c AS (SELECT *, CASE WHEN status = 200 THEN 'success' WHEN status IN (402, 501) THEN 'retry'
             WHEN status = 403 AND regexp_full_match(body,
               '\\s*\\{\\s*"message"\\s*:\\s*"\\s*Surface\\s+.*\\s+du\\s+GeoJSON\\s+trop\\s+grande\\s*"\\s*\\}\\s*', 's')
             THEN 'split' ELSE 'drop' END AS outcome FROM d),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY run_id, zone_id, tile_path
  ORDER BY attempt DESC NULLS LAST, received_at DESC NULLS LAST, status DESC NULLS LAST, body DESC NULLS LAST) = 1)"""

RESPONSE_CLASSIFY_SQL = "WITH" + CLASSIFIED_SQL[len("\nWITH"):] + """
SELECT run_id, zone_id, tile_path, attempt, status, outcome,
  CASE WHEN outcome = 'split' THEN TRY_CAST(regexp_extract(body, 'Surface\\s+([-+]?[0-9]*\\.?[0-9]+)', 1) AS DOUBLE) END AS surface_km2
FROM c"""

FETCH_OUTCOME_SUMMARY_SQL = "WITH" + CLASSIFIED_SQL[len("\nWITH"):] + """,
r AS (SELECT run_id, outcome, count(*) AS requests FROM c GROUP BY ALL),
t AS (SELECT run_id, outcome, count(*) AS tiles, count(DISTINCT zone_id) AS zones FROM last GROUP BY ALL)
SELECT coalesce(r.run_id, t.run_id) AS run_id, coalesce(r.outcome, t.outcome) AS outcome,
       coalesce(requests, 0) AS requests, coalesce(tiles, 0) AS tiles, coalesce(zones, 0) AS zones
FROM r FULL OUTER JOIN t ON r.run_id = t.run_id AND r.outcome = t.outcome"""

SPLIT_DEPTH_STATS_SQL = "WITH" + CLASSIFIED_SQL[len("\nWITH"):] + """,
tiles AS (SELECT run_id, zone_id, tile_path, bool_or(status = 200) AS has_ok,
                 min(received_at) AS first_at, max(received_at) AS last_at FROM c GROUP BY ALL)
SELECT t.run_id, t.zone_id, count(*) AS tiles, max(length(t.tile_path)) AS max_depth,
       count(*) FILTER (WHERE l.outcome = 'split') AS splits, count(*) FILTER (WHERE has_ok) AS leaves,
       min(first_at) AS first_at, max(last_at) AS last_at
FROM tiles t JOIN last l USING (run_id, zone_id, tile_path) GROUP BY ALL"""

TILE_RETRY_QUEUE_SQL = "WITH" + CLASSIFIED_SQL[len("\nWITH"):] + """
SELECT run_id, zone_id, tile_path, received_at + INTERVAL 60 SECOND AS retry_at FROM last
WHERE status IN (402, 501) AND attempt = 1"""

RESUME_PENDING_TILES_SQL = "WITH" + CLASSIFIED_SQL[len("\nWITH"):] + """,
halves AS (SELECT run_id, zone_id, tile_path || h AS tile_path FROM last, (VALUES ('0'), ('1')) v(h)
           WHERE outcome = 'split')
SELECT run_id, zone_id, tile_path, 2 AS next_attempt FROM last WHERE status IN (402, 501) AND attempt = 1
UNION ALL
SELECT run_id, zone_id, tile_path, 1 FROM halves h
WHERE NOT EXISTS (SELECT 1 FROM tile_responses r WHERE r.run_id = h.run_id AND r.zone_id = h.zone_id
                  AND r.tile_path = h.tile_path)"""
