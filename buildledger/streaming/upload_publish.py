"""Continuous publishing: manifest uploads arrive as a stream, and each bundle is published as soon as it has builds.

Every batch adds its files to the manifest and publishes what a run after each single file would have published.  A
bundle's descriptor holds its totals after the first file that left it with surviving builds, so the way files are
grouped into batches changes nothing.  A batch costs as much as a reconciliation of all files so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from buildledger.functions.manifest import MANIFEST_COLUMNS
from buildledger.operators.manifest_history import totals_by_step
from buildledger.operators.receipts import pending_bundles, release_descriptors
from buildledger.operators.reconcile import normalize_manifest
from buildledger.plans.publish import PublisherState, PublishFailed, publish_described, require_current
from buildledger.session import checkpoint_root
from buildledger.sources.append_log import committed, read_appended
from buildledger.sources.keys import SigningKey
from buildledger.sources.receipts import receipts_scan
from buildledger.sources.tables import RECEIPTS_SCHEMA
from buildledger.streaming.common import read_batches, stable_origin, write_batch
from buildledger.streaming.file_ingest import ingest_batch

_ROWS = ", ".join(["file_id BIGINT", "record_no BIGINT", *(f"{c} STRING" for c in MANIFEST_COLUMNS)])
_FIRST = "bundle_id STRING, file_id BIGINT"


def first_totals(rows: DataFrame, files: DataFrame) -> DataFrame:
    """For each bundle, the file after which it first had surviving builds, with its totals at that point.

    ``rows`` are manifest rows with ``file_id``; ``files`` holds ``file_id`` and ``received_at``, which order the files.
    """
    step = F.struct("received_at", "file_id")
    known = (normalize_manifest(rows.join(files, "file_id").select(*MANIFEST_COLUMNS, step.alias("step")), keep=["step"])
             .groupBy(*MANIFEST_COLUMNS).agg(F.min("step").alias("step")))
    return (totals_by_step(known).filter("artifact_count > 0").groupBy("bundle_id")
            .agg(F.min(F.struct("step", "artifact_count", "total_bytes")).alias("first"))
            .select("bundle_id", "first.step.file_id", "first.artifact_count", "first.total_bytes"))


def start_upload_publishing(uploads: DataFrame, keys: DataFrame, signing_key: SigningKey, state: PublisherState, salt: str,
                            table_root: str, checkpoint_location: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish from a stream of uploads (``file_id``, ``received_at``, ``csv_text``), in the order they were received.

    Under ``table_root`` the query keeps the rows of accepted files, rejected files with the reason, and the bundles not
    published (a NULL bundle id, which is never signed).  A batch fails if the gateway rejects a request; its valid
    receipts are stored by then, and the batch is run again after a restart.
    """
    spark = uploads.sparkSession
    checkpoint_root(spark)
    require_current(signing_key, keys)
    stable_origin(spark, f"{table_root}/_receipts_before", lambda: len(committed(spark, state.receipts_path)))
    raw, arrived = f"{table_root}/manifest", f"{table_root}/arrived"

    def run(batch: DataFrame, stream_batch: int) -> None:
        batch = batch.checkpoint(eager=True)
        ingest_batch(batch, stream_batch, raw, f"{table_root}/quarantine")
        write_batch(batch.groupBy("file_id").agg(F.min("received_at").alias("received_at")), arrived, stream_batch)
        so_far = F.col("stream_batch") <= stream_batch
        files = read_batches(spark, arrived, "file_id BIGINT, received_at TIMESTAMP").filter(so_far)
        here = files.filter(F.col("stream_batch") == stream_batch).select("file_id")
        first = (first_totals(read_batches(spark, raw, _ROWS).filter(so_far).drop("stream_batch"),
                              files.groupBy("file_id").agg(F.min("received_at").alias("received_at")))
                 .join(here, "file_id", "left_semi").checkpoint(eager=True))
        write_batch(first.select("bundle_id", "file_id"), f"{table_root}/first", stream_batch)
        write_batch(first.filter("bundle_id IS NULL").select("bundle_id", F.lit("NULL_BUNDLE_ID").alias("failure")),
                    f"{table_root}/failures", stream_batch)
        pending = pending_bundles(first, receipts_scan(spark, state.receipts_path)).withColumn("bundle_pos", F.monotonically_increasing_id())
        rejected = publish_described(release_descriptors(pending, keep=["bundle_pos"]).checkpoint(eager=True), signing_key, state, salt)
        if rejected is not None and not rejected.isEmpty():
            raise PublishFailed("some bundles were not admitted by the gateway", rejected)

    return (uploads.select("file_id", "received_at", "csv_text").writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint_location).trigger(**(trigger or {"availableNow": True})).start())


def read_published(spark: SparkSession, state: PublisherState, table_root: str) -> DataFrame:
    """The receipts added since the stream began, each with the file that led to it."""
    before = stable_origin(spark, f"{table_root}/_receipts_before", lambda: 0)
    first = read_batches(spark, f"{table_root}/first", _FIRST).select("bundle_id", "file_id")
    return read_appended(spark, state.receipts_path, RECEIPTS_SCHEMA, since=before).join(first, "bundle_id").select(
        "bundle_id", "file_id", "request_token", "publication_id", "status", "key_id", "descriptor")
