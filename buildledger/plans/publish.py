"""The publishing run: reconcile, reuse stored receipts, sign and admit the rest once,
store their receipts and emit two report lines per bundle.

The run is idempotent.  Bundles that already hold a receipt are reported from it and never
signed again; the rest are signed on the executors, admitted by the gateway job (which
replays a token it already holds, so a run that stopped after admission heals), and their
receipts are appended in one write.  Valid receipts are stored even when some admissions
fail; the run then raises with the failed rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildledger.operators import admission, manifest_files as mf, receipts as rcpt
from buildledger.operators import reconcile as rc
from buildledger.operators.signing import sign_descriptors
from buildledger.plans.gateway_jobs import admit_and_commit
from buildledger.session import checkpoint_root, ensure_conf
from buildledger.sources.keys import SigningKey, SigningKeyError, current_key_id
from buildledger.sources.ledger import ledger_scan
from buildledger.sources.receipts import receipts_append, receipts_scan
from buildledger.sources.snapshot import manifest_snapshot
from buildledger.sources.tables import read_manifest, read_table


class PublishFailed(RuntimeError):
    """Some bundles could not be published; their rows are in ``failures``."""

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures


@dataclass(frozen=True)
class PublisherState:
    """Where a publisher keeps its state: its receipts, the gateway ledger, and the folder
    under which each run writes its report (one new subfolder per run)."""

    receipts_path: str
    ledger_path: str
    report_path: str


def require_current(signing_key: SigningKey, keys: DataFrame) -> None:
    key_id = current_key_id(keys)
    if signing_key.key_id != key_id:
        raise SigningKeyError(f"signing key {signing_key.key_id!r} is not the current key {key_id!r}")


def publish_described(described: DataFrame, signing_key: SigningKey, state: PublisherState, salt: str,
                      partitions: int | None = None, before_commit: Callable[[], None] | None = None) -> DataFrame | None:
    """Sign descriptors, have the gateway admit them, and store their receipts.

    ``described`` holds ``bundle_pos`` (unique), ``bundle_id``, ``descriptor`` and ``request_token``, and must be
    checkpointed.  Returns the bundles that were not admitted, with the reason, or None if there was nothing to do.
    """
    spark = described.sparkSession
    if described.isEmpty():
        if before_commit:
            before_commit()
        return None
    signed = sign_descriptors(described, signing_key, partitions).checkpoint(eager=True)
    requests = signed.select(F.col("bundle_pos").alias("seq"), "request_token", "signature",
                             F.lit(None).cast("string").alias("error"),
                             F.col("descriptor").alias("canonical"))
    ledger = ledger_scan(spark, state.ledger_path)
    batch_id = (ledger.agg(F.max("batch_id")).first()[0] or 0) + 1
    outcomes, _ = admit_and_commit(requests, state.ledger_path, signing_key.certificate, salt,
                                   batch_id, partitions, before_commit)
    answered = signed.join(outcomes.select(F.col("seq").alias("bundle_pos"), "outcome", "publication_id",
                                           "status"), "bundle_pos")
    ok = F.col("outcome").isin(admission.ACCEPTED, admission.REPLAYED) & (F.col("status") == "PUBLISHED") \
        & F.col("publication_id").isNotNull()
    new_receipts = answered.filter(ok).select("bundle_id", "request_token", "publication_id", "status",
                                              "key_id", "descriptor")
    # A bundle that another run has stored since keeps that receipt.
    receipts_append(new_receipts, state.receipts_path, skip_stored=True)
    return answered.filter(~ok).select("bundle_pos", "bundle_id", F.col("outcome").alias("failure"))


def publish_releases(manifest: DataFrame, keys: DataFrame, signing_key: SigningKey, state: PublisherState,
                     salt: str, partitions: int | None = None, before_commit: Callable[[], None] | None = None) -> DataFrame:
    """Run the whole publishing pass; returns the report lines.

    Runs may share their state and work at the same time: the first to commit a bundle publishes
    it, and the others report that receipt.  ``before_commit`` is called once, after the stored
    state has been read and before any of it changes.

    Each run writes ``report-<time>/lines`` (the report text, in order) and
    ``report-<time>/failures`` (bundles not published: a NULL bundle id, which is never
    signed, or a rejected admission) under ``state.report_path``.  The run raises
    ``PublishFailed`` after storing the valid receipts when any admission failed.
    """
    spark = manifest.sparkSession
    ensure_conf(spark)
    checkpoint_root(spark)
    require_current(signing_key, keys)

    bundles = rc.reconcile(manifest)["bundles"]
    ordered = rc.ordered_bundles(bundles)
    receipts = receipts_scan(spark, state.receipts_path)
    unnamed = ordered.filter(F.col("bundle_id").isNull()).select(
        "bundle_pos", "bundle_id", F.lit("NULL_BUNDLE_ID").alias("failure"))

    pending = ordered.filter(F.col("bundle_id").isNotNull()).join(
        receipts.select("bundle_id"), "bundle_id", "left_anti")
    described = rcpt.release_descriptors(pending, keep=["bundle_pos"]).checkpoint(eager=True)
    admission_failures = publish_described(described, signing_key, state, salt, partitions, before_commit)
    failures = unnamed if admission_failures is None else unnamed.unionByName(admission_failures)
    stored = receipts_scan(spark, state.receipts_path)
    lines = rcpt.publication_report(ordered, stored).checkpoint(eager=True)
    run_folder = f"{state.report_path.rstrip('/')}/report-{time.time_ns():020d}"
    lines.select("line").write.mode("errorifexists").text(f"{run_folder}/lines")
    failures.write.mode("errorifexists").parquet(f"{run_folder}/failures")
    if admission_failures is not None and not admission_failures.isEmpty():
        raise PublishFailed("some bundles were not admitted by the gateway",
                            spark.read.parquet(f"{run_folder}/failures"))
    return lines


def publish_releases_job(spark: SparkSession, tables_dir: str, signing_key: SigningKey,
                         state: PublisherState, salt: str) -> DataFrame:
    """``publish_releases`` over a folder of tables (manifest and key metadata)."""
    return publish_releases(read_manifest(spark, tables_dir), read_table(spark, tables_dir, "signing_keys"),
                            signing_key, state, salt)


def publish_uploads(files: DataFrame, keys: DataFrame, signing_key: SigningKey, state: PublisherState, salt: str,
                    snapshot_path: str, quarantine_path: str, partitions: int | None = None,
                    before_commit: Callable[[], None] | None = None) -> DataFrame:
    """A publishing run whose manifest is the rows of raw CSV uploads; returns the report lines.

    Rejected files go to the quarantine table (one row per file and reason, replaced on every run).
    The rows of all accepted files replace the manifest snapshot, which the run then publishes from.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    require_current(signing_key, keys)
    rows, rejected = mf.ingest_rows(mf.parse_files(files).checkpoint(eager=True))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return publish_releases(manifest_snapshot(rows, snapshot_path), keys, signing_key, state, salt, partitions, before_commit)
