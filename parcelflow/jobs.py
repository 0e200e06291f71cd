"""Entry points ``(spark, data_dir, ...) -> DataFrame`` over a folder of tables.

Each job reads only the tables it needs from ``data_dir`` (one Parquet file or
folder per table) and returns a lazy DataFrame; nothing is collected. Jobs that
must write (staging, exports, merged tables) take an output folder and default
to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import (analytics, approx, current_sales, dedupe, flatten, geometry, graph, history,
                                  markets, models, names, overlaps, passes, price_index, profile, quality, resales,
                                  revisions, tile_plans, tiles)
from parcelflow.plans import consolidate, extract, pipeline, quality_counts
from parcelflow.session import checkpoint_dir, configure, scratch_path
from parcelflow.sources.current_table import merge_into_current, read_current
from parcelflow.sources.fetch import LogReplayTransport
from parcelflow.sources.zones import scan_zones
from parcelflow.sources.tables import (STAGED_CLASSES, STAGED_MUTATIONS, TILE_REQUESTS, TILE_RESPONSES,
                                       ZONE_FILES, read_table, table_path)
from parcelflow.streaming import fetch_log
from parcelflow.streaming import staging as staging_stream


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # The jobs' semantics rely on a few SQL settings (UTC, last duplicate JSON
    # key wins); apply them to whatever session runs the job.
    configure(spark)
    return read_table(spark, data_dir, name)


def _staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read(spark, data_dir, STAGED_MUTATIONS), _read(spark, data_dir, STAGED_CLASSES)


def _mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, STAGED_MUTATIONS)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, TILE_RESPONSES)


def _zone_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, ZONE_FILES)


# --- analytics over current rows -------------------------------------------------

def commune_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.commune_sales_summary(*_staged(spark, data_dir))


def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.transaction_rollup(*_staged(spark, data_dir))


def price_per_m2_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_per_m2_by_commune(*_staged(spark, data_dir))


def monthly_sales_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_sales_by_commune(*_staged(spark, data_dir))


def rolling_12m_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_12m_median_price(*_staged(spark, data_dir))


def land_use_mix_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.land_use_mix_by_commune(*_staged(spark, data_dir))


def top_communes_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_communes_by_sales(*_staged(spark, data_dir))


def vefa_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.vefa_share_by_year(*_staged(spark, data_dir))


# --- duplicates ------------------------------------------------------------------

def duplicate_rank(spark: SparkSession, data_dir: str, keys=dedupe.BUSINESS_KEY) -> DataFrame:
    return dedupe.duplicate_rank(_mutations(spark, data_dir), keys)


def dedupe_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    parents, _ = dedupe.dedupe_cascade(*_staged(spark, data_dir))
    return parents.select("run_id", "idg", "idmutation", "idpar", "datemut",
                          "valeur_fonciere", "commune")


def dedupe_cascade_children(spark: SparkSession, data_dir: str) -> DataFrame:
    _, children = dedupe.dedupe_cascade(*_staged(spark, data_dir))
    return children.select("run_id", "idg", "libelle", "surface")


def cross_tile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.cross_tile_duplicates(_mutations(spark, data_dir))


def dedupe_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_impact_report(*_staged(spark, data_dir))


# --- quality and constraints -----------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str, column: str = "codepostal") -> DataFrame:
    return quality.check_not_null(_mutations(spark, data_dir), column)


def check_unique(spark: SparkSession, data_dir: str, column: str = "idpar",
                 run_id: int | None = None) -> DataFrame:
    return quality.check_unique(_mutations(spark, data_dir), column, run_id)


def check_strict_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_strict_positive(_staged(spark, data_dir)[1])


def check_text_length(spark: SparkSession, data_dir: str, column: str = "codepostal",
                      n: int = 5) -> DataFrame:
    return quality.check_text_length(_mutations(spark, data_dir), column, n)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(*_staged(spark, data_dir))


def incremental_quality_report(spark: SparkSession, data_dir: str, counts_dir: str | None = None) -> DataFrame:
    """Add the runs to the saved counts one by one, each reading only its own rows; report all of them."""
    folder = counts_dir or scratch_path(spark, "quality_counts")
    tables = _staged(spark, data_dir)
    runs = tables[0].select("run_id").union(tables[1].select("run_id")).distinct()
    for run in runs.orderBy("run_id").collect():
        quality_counts.add_batches(*[table.where(F.col("run_id").eqNullSafe(F.lit(run.run_id))) for table in tables], folder)
    return quality_counts.report(spark, folder)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_check(*_staged(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.foreign_key_check(*_staged(spark, data_dir))


def cast_overflow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cast_overflow_rows(*_staged(spark, data_dir))


def search_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.search_filter(_mutations(spark, data_dir))


def staged_batch_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.staged_batch_pairing(*_staged(spark, data_dir))


# --- names, addresses, resales and sketches --------------------------------------

def commune_name_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.commune_name_canonical(_mutations(spark, data_dir))


def address_normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.address_normalize_key(_mutations(spark, data_dir))


def frequent_streets_topk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return names.frequent_streets_topk(_mutations(spark, data_dir), k)


def parcel_resale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return resales.parcel_resale_history(_mutations(spark, data_dir))


def repeat_sales_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return resales.repeat_sales_pairs(*_staged(spark, data_dir))


def near_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return resales.near_duplicate_sales(_mutations(spark, data_dir))


def approx_distinct_parcels_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_parcels_by_commune(_mutations(spark, data_dir))


def approx_price_quantiles_by_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_quantiles_by_typology(*_staged(spark, data_dir))


# --- run history -----------------------------------------------------------------

def run_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.run_change_set(_mutations(spark, data_dir))


def parcel_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.parcel_history_scd2(_mutations(spark, data_dir))


def maintain_parcel_history(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Build the type-2 history as a persistent table, applying one run at a time."""
    mutations = _mutations(spark, data_dir)
    # The run list is one small row per run.
    runs = (mutations.groupBy("run_id").agg(F.min("staged_at").alias("ts"))
            .orderBy("ts", "run_id").collect())
    hist = None
    for i, run in enumerate(runs):
        run_rows = mutations.where(F.col("run_id") == run.run_id)
        if hist is None:
            hist = history.parcel_history_scd2(run_rows)
        else:
            hist = history.apply_run_to_history(hist, run_rows)
        path = f"{table_path.rstrip('/')}/v{i}"
        hist.write.mode("overwrite").parquet(path)
        hist = spark.read.parquet(path)
    return hist


def incremental_upsert_curated(spark: SparkSession, data_dir: str,
                               table_path: str | None = None) -> DataFrame:
    """Merge every run's staged rows into the persistent current table and read it back."""
    path = table_path or scratch_path(spark, "current")
    merge_into_current(spark, path, history.authoritative_rows(_mutations(spark, data_dir)))
    return read_current(spark, path).select(*history.CURRENT_COLUMNS, "source_run_id")


# --- graph and anomalies ---------------------------------------------------------

def property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.property_groups(_mutations(spark, data_dir))


def price_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_anomaly_flags(*_staged(spark, data_dir))


# --- learned models ----------------------------------------------------------------

def _save_metrics(metrics: DataFrame, path: str) -> None:
    metrics.coalesce(1).write.mode("overwrite").json(path)


def price_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit, save and evaluate the price model; returns test predictions."""
    path = model_path or scratch_path(spark, "price_model")
    predictions, metrics = models.price_model(*_staged(spark, data_dir), model_path=path)
    _save_metrics(metrics, f"{path}/metrics")
    return predictions.where(F.col("predicted") > 0)


def typology_classifier(spark: SparkSession, data_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """Fit, save and evaluate the property-kind classifier; returns test predictions."""
    path = model_path or scratch_path(spark, "typology_model")
    predictions, metrics = models.typology_classifier(*_staged(spark, data_dir), model_path=path)
    _save_metrics(metrics, f"{path}/metrics")
    return predictions


# --- flattening saved answers ------------------------------------------------------

def response_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.response_features(_responses(spark, data_dir))


def transaction_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.transaction_project(_responses(spark, data_dir))


def disposition_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.disposition_explode(_responses(spark, data_dir))


def parcel_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.parcel_explode(_responses(spark, data_dir))


def first_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.first_address(_responses(spark, data_dir))


def class_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.class_explode(_responses(spark, data_dir))


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.date_parse(_responses(spark, data_dir))


def flatten_responses_to_staging(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Stage all runs of the fetch log: parcel batches, class batches and rejects; return the parcel rows."""
    return (extract.write_staging(_responses(spark, data_dir), out_dir or scratch_path(spark, "staging"))
            .drop("idg", "_dcnt", "_answer"))


def salvage_truncated_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage every sound parcel, also those after an invalid record, and return the parcel rows."""
    return (extract.write_staging(_responses(spark, data_dir), out_dir or scratch_path(spark, "salvaged"), salvage=True)
            .drop("idg", "_dcnt", "_answer"))


def flatten_classes_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_classes(_responses(spark, data_dir))


def flatten_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_rejects(_responses(spark, data_dir))


def record_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.record_validate(_responses(spark, data_dir))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.surrogate_key(_responses(spark, data_dir))


# --- the fetch log -----------------------------------------------------------------

def response_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles.classified_answers(_responses(spark, data_dir))


def fetch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles.fetch_outcome_summary(_responses(spark, data_dir))


def split_depth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles.split_depth_stats(_responses(spark, data_dir))


def tile_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles.tile_retry_queue(_responses(spark, data_dir))


def resume_pending_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles.resume_pending_tiles(_responses(spark, data_dir))


def empty_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles.empty_zone_report(_responses(spark, data_dir))


def response_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.response_field_types(_responses(spark, data_dir))


# --- zones and geometry ------------------------------------------------------------

def zone_scan(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """The zones of all files; files and features set aside are written to ``rejects_dir``."""
    zones, rejects = scan_zones(_zone_files(spark, data_dir))
    rejects.write.mode("overwrite").parquet(rejects_dir or scratch_path(spark, "zone_rejects"))
    return zones


def polygon_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.zone_rings(_zone_files(spark, data_dir))


def polygon_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.polygon_bbox(_zone_files(spark, data_dir))


def polygon_clip(spark: SparkSession, data_dir: str, axis: str = "x",
                 side: str = "low") -> DataFrame:
    return geometry.polygon_clip(_zone_files(spark, data_dir), axis, side)


def polygon_bisect(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.polygon_bisect(_zone_files(spark, data_dir))


def region_bisect(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.region_bisect(_zone_files(spark, data_dir))


def zone_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.zone_area(_zone_files(spark, data_dir))


def tile_geometry_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.tile_geometry_rebuild(_zone_files(spark, data_dir), _responses(spark, data_dir))


def tile_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.tile_coverage_check(_zone_files(spark, data_dir), _responses(spark, data_dir))


# --- consolidation and publication -------------------------------------------------

def consolidate_staged_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           run_id: int | None = None) -> DataFrame:
    """Consolidate one run (default: the latest) into curated exports and views."""
    out = out_dir or scratch_path(spark, "curated")
    curated, _ = consolidate.consolidate_run(spark, *_staged(spark, data_dir), out, run_id)
    return curated


def consolidate_classes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run_id: int | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "curated")
    _, curated = consolidate.consolidate_run(spark, *_staged(spark, data_dir), out, run_id)
    return curated


def publish_and_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         raise_on_failure: bool = False) -> DataFrame:
    """Consolidate the latest run, publish the views and report the declared tests."""
    out = out_dir or scratch_path(spark, "curated")
    m, c = consolidate.consolidate_run(spark, *_staged(spark, data_dir), out)
    return consolidate.publish_and_validate(spark, m, c, raise_on_failure)


def run_quality_report(spark: SparkSession, data_dir: str, report_path: str) -> DataFrame:
    """Write the per-run quality report, then fail if any test failed."""
    report = quality.quality_report(*_staged(spark, data_dir))
    report.write.mode("overwrite").parquet(report_path)
    written = spark.read.parquet(report_path)
    if not written.where(~F.col("passed")).isEmpty():
        raise consolidate.QualityCheckFailed(written.where(~F.col("passed")).collect())
    return written


# --- extraction --------------------------------------------------------------------
# Without network access to the search service, these jobs answer requests
# from the recorded fetch log of one run (default: the last run in the log).

def _replay(spark: SparkSession, data_dir: str, run_id: int | None):
    log = _responses(spark, data_dir)
    if run_id is None:
        run_id = int(log.agg(F.max("run_id")).first()[0])
    return LogReplayTransport(log, run_id), run_id


def zone_fetch(spark: SparkSession, data_dir: str, work_dir: str | None = None,
               run_id: int | None = None) -> DataFrame:
    transport, _ = _replay(spark, data_dir, run_id)
    return extract.fetch_once(spark, _zone_files(spark, data_dir), transport,
                              work_dir or scratch_path(spark, "fetch"))


def adaptive_tiling(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    run_id: int | None = None, max_depth: int = extract.MAX_DEPTH) -> DataFrame:
    """Final answer of every tile of a replayed extraction run."""
    transport, run = _replay(spark, data_dir, run_id)
    zones, _ = scan_zones(_zone_files(spark, data_dir))
    responses, _ = extract.adaptive_tiling(spark, zones, transport,
                                           work_dir or scratch_path(spark, "tiling"), run,
                                           max_depth, retry_wait_s=0)
    return tiles.final_answers(responses).select("run_id", "zone_id", "tile_path", "attempt",
                                                 "status", "outcome")


def extract_zones_to_staging(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             run_id: int | None = None) -> DataFrame:
    transport, run = _replay(spark, data_dir, run_id)
    return extract.extract_zones_to_staging(spark, _zone_files(spark, data_dir), transport,
                                            work_dir or scratch_path(spark, "extract"), run,
                                            retry_wait_s=0)


def etl_full_run(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 run_id: int | None = None, raise_on_failure: bool = False) -> DataFrame:
    transport, run = _replay(spark, data_dir, run_id)
    return pipeline.etl_full_run(spark, _zone_files(spark, data_dir), transport,
                                 work_dir or scratch_path(spark, "etl"), run, retry_wait_s=0,
                                 raise_on_failure=raise_on_failure)


# --- streaming -----------------------------------------------------------------------

def streaming_fetch_outcomes(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    configure(spark)
    return fetch_log.run_hourly_outcomes(spark, table_path(data_dir, TILE_RESPONSES),
                                         out_dir or scratch_path(spark, "outcomes_stream"))


def streaming_flatten_responses(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    configure(spark)
    return fetch_log.run_flatten_stream(spark, table_path(data_dir, TILE_RESPONSES),
                                        out_dir or scratch_path(spark, "flatten_stream"))


def streaming_staged_upsert(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    configure(spark)
    base = (out_dir or scratch_path(spark, "upsert_stream")).rstrip("/")
    return staging_stream.run_staged_upsert(spark, table_path(data_dir, STAGED_MUTATIONS),
                                            f"{base}/current", f"{base}/checkpoint")


# --- further queries -------------------------------------------------------------------

def zone_scan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone files and features the zone scan set aside, with the reason."""
    _, rejects = scan_zones(_zone_files(spark, data_dir))
    return rejects.select("path", "zone_id", "reason")


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return resales.repeat_sales_index(*_staged(spark, data_dir))


def parcel_price_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.parcel_price_allocation(*_staged(spark, data_dir))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_cube(*_staged(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.comparable_sales(*_staged(spark, data_dir))


def postcode_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all current rows with repaired postcodes; return those that needed a repair."""
    path = out_dir or scratch_path(spark, "postcodes")
    markets.with_repaired_postcodes(_mutations(spark, data_dir)).write.mode("overwrite").parquet(path)
    return (spark.read.parquet(path).where(F.col("source") != "kept")
            .select("idmutation", "idpar", "datemut", "codepostal", "repaired", "source"))


def tile_answer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return passes.tile_answer_history(_responses(spark, data_dir), _read(spark, data_dir, TILE_REQUESTS))


def next_run_tile_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the next run's first requests with their polygons; return the plan without them."""
    path = out_dir or scratch_path(spark, "tile_plan")
    plan = passes.next_run_tile_plan(_zone_files(spark, data_dir), _responses(spark, data_dir),
                                     _read(spark, data_dir, TILE_REQUESTS))
    plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("zone_id", "tile_path", "origin")


def tile_plan_by_surface(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tiles of all refused zones with their polygons; return the plan without them."""
    path = out_dir or scratch_path(spark, "surface_plan")
    (tile_plans.tile_plan_by_surface(_zone_files(spark, data_dir), _responses(spark, data_dir))
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path).drop("geometry")


def request_journal_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return tile_plans.open_requests(_responses(spark, data_dir), _read(spark, data_dir, TILE_REQUESTS))


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return overlaps.zone_overlaps(_zone_files(spark, data_dir))


def rebuild_current_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current sales and the zones without a complete pass to ``out_dir``; return the sales."""
    out = out_dir or scratch_path(spark, "current_sales")
    sales, zones = current_sales.rebuild_current_sales(
        _responses(spark, data_dir), _read(spark, data_dir, TILE_REQUESTS), f"{out}/answered_tiles.parquet")
    zones.write.mode("overwrite").parquet(f"{out}/incomplete_zones.parquet")
    sales.write.mode("overwrite").parquet(f"{out}/sales.parquet")
    return spark.read.parquet(f"{out}/sales.parquet")


def published_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.published_figure_revisions(_mutations(spark, data_dir))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_index.like_for_like_price_index(*_staged(spark, data_dir))
