"""Staged batches read as a stream of runs, merged into the current table.

Each micro-batch is reduced to the rows of the latest run per batch it
contains and merged into the persistent current table, which keeps for every
batch only its latest run's rows. The merge is idempotent and resolves runs
by (staged_at, run_id), so a replayed micro-batch, interleaved runs or a
different arrival order give the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators.history import INCREMENTAL_UPSERT_CURATED_SQL, authoritative_rows
from parcelflow.session import stream_reader
from parcelflow.sources.current_table import merge_into_current, read_current

STAGED_SCHEMA = (
    "run_id bigint, batch string, idg bigint, idpar string, idmutation bigint, vefa boolean, "
    "typologie string, datemut date, nature string, btq string, voie string, novoie string, "
    "codvoie string, commune string, typvoie string, codepostal string, valeur_fonciere double, "
    "vendu boolean, staged_at timestamp")
OUTPUT_COLUMNS = ("batch", "idmutation", "idpar", "datemut", "valeur_fonciere", "nature", "commune",
                  "source_run_id")


def run_staged_upsert(spark: SparkSession, staged_path: str, table_path: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Merge every available staged row into the current table, then read it."""
    stream = stream_reader(spark, staged_path, STAGED_SCHEMA, files_per_batch).load()

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(spark, table_path, authoritative_rows(batch))

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current(spark, table_path).select(*OUTPUT_COLUMNS)


# SQL (DuckDB dialect) stating the final current table over all staged rows.
STREAMING_STAGED_UPSERT_SQL = ("SELECT batch, idmutation, idpar, datemut, valeur_fonciere, nature, "
                               "commune, source_run_id FROM (" + INCREMENTAL_UPSERT_CURATED_SQL + ")")
