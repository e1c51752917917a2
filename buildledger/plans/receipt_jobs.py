"""Jobs over stored receipts, key metadata and current bundle totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildledger.functions.descriptors import publication_id
from buildledger.operators import receipts as rcpt
from buildledger.operators import reconcile as rc
from buildledger.operators.delivery import validate_responses
from buildledger.session import ensure_conf, scratch_dir
from buildledger.sources.keys import current_key_id, current_signing_key
from buildledger.sources.receipts import receipts_append, receipts_of_bundles, receipts_scan
from buildledger.sources.tables import read_manifest, read_table


def _bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_conf(spark)
    return rc.reconcile(read_manifest(spark, tables_dir))["bundles"]


def _receipts(spark, tables_dir):
    return read_table(spark, tables_dir, "publish_receipts")


def current_signing_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_signing_key(read_table(spark, tables_dir, "signing_keys"))


def pending_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rcpt.pending_bundles(_bundles(spark, tables_dir), _receipts(spark, tables_dir))


def reuse_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rcpt.reuse_receipts(_bundles(spark, tables_dir), _receipts(spark, tables_dir))


def bundles_by_receipt(manifest: DataFrame, receipts_path: str) -> DataFrame:
    """Every named bundle of a manifest with its stored receipt's publication id, or NULL while it is still pending.

    The receipts are looked up in the table at ``receipts_path``; with an index by bundle (``index_receipts``) they
    aren't shuffled.
    """
    ensure_conf(manifest.sparkSession)
    bundles = rc.reconcile(manifest)["bundles"].filter(F.col("bundle_id").isNotNull()).checkpoint(eager=True)
    held = receipts_of_bundles(bundles, receipts_path).checkpoint(eager=True)
    columns = ["bundle_id", "artifact_count", "total_bytes", "publication_id"]
    pending = rcpt.pending_bundles(bundles, held).withColumn("publication_id", F.lit(None).cast("string"))
    return rcpt.reuse_receipts(bundles, held).select(*columns).unionByName(pending.select(*columns))


def release_descriptors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rcpt.release_descriptors(_bundles(spark, tables_dir))


def stale_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rcpt.stale_receipts(_bundles(spark, tables_dir), _receipts(spark, tables_dir))


def key_usage_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rcpt.key_usage_summary(_receipts(spark, tables_dir), read_table(spark, tables_dir, "signing_keys"))


def receipts_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    key_id = current_key_id(read_table(spark, tables_dir, "signing_keys"))
    return rcpt.receipts_audit(_bundles(spark, tables_dir), _receipts(spark, tables_dir), key_id)


def publication_report_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Report lines of already-published bundles, also written as a text file in order."""
    ordered = rc.ordered_bundles(_bundles(spark, tables_dir))
    lines = rcpt.publication_report(ordered, _receipts(spark, tables_dir))
    target = work_dir or scratch_dir(spark, "publication-report")
    lines.select("line").write.mode("errorifexists").text(target)
    return lines


def receipt_ledger_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rcpt.receipt_ledger_reconcile(_receipts(spark, tables_dir),
                                         read_table(spark, tables_dir, "gateway_ledger"))


def publish_dry_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a publishing run would submit, and the ledger receipt any token would replay."""
    pending = rcpt.pending_bundles(_bundles(spark, tables_dir), _receipts(spark, tables_dir))
    described = rcpt.release_descriptors(pending, keep=["artifact_count", "total_bytes"])
    ledger = read_table(spark, tables_dir, "gateway_ledger").select(
        "request_token", F.col("publication_id").alias("replay_publication_id"))
    return described.join(ledger, "request_token", "left").select(
        "bundle_id", "artifact_count", "total_bytes", "descriptor", "request_token", "replay_publication_id")


def new_receipts(spark: SparkSession, tables_dir: str, receipts: DataFrame, ledger: DataFrame,
                 salt: str) -> DataFrame:
    """Receipt rows a run would add: one per pending named bundle, with the current key and
    the publication id the run assigns (the ledger's for a known token, else minted)."""
    key_id = current_key_id(read_table(spark, tables_dir, "signing_keys"))
    pending = rcpt.pending_bundles(_bundles(spark, tables_dir), receipts)
    described = rcpt.release_descriptors(pending)
    held = ledger.select("request_token", F.col("publication_id").alias("_lid"))
    return described.join(held, "request_token", "left").select(
        "bundle_id", "request_token",
        F.coalesce("_lid", publication_id(salt, F.col("request_token"))).alias("publication_id"),
        F.lit("PUBLISHED").alias("status"), F.lit(key_id).alias("key_id"), "descriptor")


def receipts_append_job(spark: SparkSession, tables_dir: str, receipts_path: str, salt: str) -> DataFrame:
    """Append the receipts of pending bundles to the receipts table at ``receipts_path``."""
    stored = receipts_scan(spark, receipts_path)
    rows = new_receipts(spark, tables_dir, stored, read_table(spark, tables_dir, "gateway_ledger"), salt)
    return receipts_append(rows, receipts_path)


def gateway_response_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored gateway response: whether it is a valid receipt for the token sent, else the first failed check."""
    ensure_conf(spark)
    responses = read_table(spark, tables_dir, "gateway_responses").select(
        "response_id", "http_status", F.col("sent_token").alias("request_token"), F.col("body").alias("response"))
    return validate_responses(responses).select("response_id", "request_token", "publication_id", "valid", "failure")
