"""Reconciliation and manifest-quality jobs over ``build_manifest``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildledger.operators import build_stats, manifest_audit, manifest_history, reconcile as rc
from buildledger.session import ensure_conf, scratch_dir
from buildledger.sources.snapshot import manifest_snapshot
from buildledger.sources.tables import read_manifest, read_table


def _reconciled(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    ensure_conf(spark)
    return rc.reconcile(read_manifest(spark, tables_dir))


def normalize_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reconciled(spark, tables_dir)["typed"]


def dedup_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reconciled(spark, tables_dir)["rows"]


def withdrawn_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reconciled(spark, tables_dir)["withdrawn"]


def surviving_builds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reconciled(spark, tables_dir)["builds"]


def bundle_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reconciled(spark, tables_dir)["bundles"]


def ordered_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.ordered_bundles(_reconciled(spark, tables_dir)["bundles"])


def manifest_snapshot_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replace the stored raw-manifest snapshot with the current rows; return it read back."""
    target = work_dir or scratch_dir(spark, "manifest-snapshot")
    return manifest_snapshot(read_manifest(spark, tables_dir), target)


def reconcile_bundles_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole reconciliation: snapshot the raw rows, reconcile them, number the bundles.

    Reconciliation reads the snapshot it just wrote, so the totals describe exactly the rows
    the snapshot holds.
    """
    target = work_dir or scratch_dir(spark, "manifest-snapshot")
    ensure_conf(spark)
    raw = manifest_snapshot(read_manifest(spark, tables_dir), target)
    return rc.ordered_bundles(rc.reconcile(raw)["bundles"])


def manifest_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_audit.manifest_profile(read_manifest(spark, tables_dir))


def manifest_quarantine_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write quarantined and clean raw rows to their tables; return the quarantined rows."""
    target = work_dir or scratch_dir(spark, "manifest-lanes")
    quarantined, _clean = manifest_audit.split_manifest(read_manifest(spark, tables_dir), target)
    return quarantined


def duplicate_row_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_audit.duplicate_row_report(read_manifest(spark, tables_dir))


def entry_id_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _reconciled(spark, tables_dir)
    return manifest_audit.entry_id_collisions(r["rows"], r["withdrawn"])


def dangling_withdrawals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_audit.dangling_withdrawals(_reconciled(spark, tables_dir)["rows"])


def late_withdrawals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_audit.late_withdrawals(_reconciled(spark, tables_dir)["rows"])


def withdrawn_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _reconciled(spark, tables_dir)
    # Whether a bundle has a surviving build doesn't depend on repeats, so these rows needn't be shuffled to remove them.
    surviving = rc.surviving_builds(r["typed"], r["withdrawn"])
    return manifest_audit.withdrawn_bundles(r["rows"], surviving, read_table(spark, tables_dir, "publish_receipts"))


def daily_manifest_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_audit.daily_manifest_activity(_reconciled(spark, tables_dir)["rows"])


def withdrawal_chains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_audit.withdrawal_chains(_reconciled(spark, tables_dir)["rows"])


def component_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stats.component_totals(_reconciled(spark, tables_dir)["builds"])


def bundle_component_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stats.bundle_component_rollup(_reconciled(spark, tables_dir)["builds"])


def largest_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stats.largest_bundles(_reconciled(spark, tables_dir)["bundles"])


def component_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stats.component_version_history(_reconciled(spark, tables_dir)["builds"])


def approx_bundle_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stats.approx_bundle_size_quantiles(_reconciled(spark, tables_dir)["builds"])


def build_size_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_stats.build_size_anomalies(_reconciled(spark, tables_dir)["builds"])


def bundle_withdrawal_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _reconciled(spark, tables_dir)
    return manifest_audit.bundle_withdrawal_rates(r["rows"], r["builds"])


def bundle_totals_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_history.bundle_totals_history(_reconciled(spark, tables_dir)["rows"])


def recall_published_builds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_history.recall_published_builds(_reconciled(spark, tables_dir)["rows"], read_table(spark, tables_dir, "publish_receipts"),
                                                    read_table(spark, tables_dir, "gateway_ledger"))
