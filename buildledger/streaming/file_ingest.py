"""Manifest uploads ingested continuously, each file exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from buildledger.operators import manifest_files as mf
from buildledger.streaming.common import read_batches, write_batch


def _files_table(raw_table: str) -> str:
    return f"{raw_table.rstrip('/')}_files"


def ingest_batch(batch: DataFrame, stream_batch: int, raw_table: str, quarantine_table: str) -> None:
    """Ingest one micro-batch of files, skipping files that earlier batches already took.

    Taken files are remembered in a compact table (one row per file, beside the raw table),
    so the check reads file ids, not ingested rows.
    """
    spark = batch.sparkSession
    seen = read_batches(spark, _files_table(raw_table), "file_id BIGINT, status STRING").filter(
        F.col("stream_batch") < stream_batch).select("file_id")
    fresh = batch.dropDuplicates(["file_id"]).join(seen, "file_id", "left_anti")
    parsed = mf.parse_files(fresh).checkpoint(eager=True)
    rows, rejected = mf.ingest_rows(parsed)
    write_batch(rows, raw_table, stream_batch)
    write_batch(rejected, quarantine_table, stream_batch)
    write_batch(mf.file_checks(parsed).select("file_id", "status"), _files_table(raw_table), stream_batch)


def start_file_ingest(files: DataFrame, raw_table: str, quarantine_table: str, checkpoint_location: str,
                      trigger: dict | None = None) -> StreamingQuery:
    def run(batch: DataFrame, stream_batch: int) -> None:
        ingest_batch(batch, stream_batch, raw_table, quarantine_table)

    # A file delivered again within the query is dropped by the de-duplication state; one
    # delivered again after a restart is caught by the table of taken files.
    return (files.dropDuplicates(["file_id"]).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_location)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_ingested(spark, raw_table: str) -> DataFrame:
    return spark.read.parquet(raw_table).select(*mf.INGEST_COLUMNS)
