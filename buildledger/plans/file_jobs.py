"""Jobs over raw manifest uploads (``manifest_files`` and ``manifest_uploads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildledger.operators import manifest_files as mf, reconcile as rc
from buildledger.session import checkpoint_root, scratch_dir
from buildledger.sources.tables import read_manifest, read_table


def manifest_file_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mf.file_checks(mf.parse_files(read_table(spark, tables_dir, "manifest_files")))


def ingest_files(files: DataFrame, raw_table: str, quarantine_table: str) -> DataFrame:
    """Append accepted files' rows to the raw manifest table and rejected files to the
    quarantine table (each parsed once, checkpointed before both writes); returns the rows."""
    parsed = mf.parse_files(files).checkpoint(eager=True)
    rows, rejected = mf.ingest_rows(parsed)
    rows.write.mode("append").parquet(raw_table)
    rejected.write.mode("append").parquet(quarantine_table)
    return rows


def manifest_csv_ingest_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parse every upload into the raw manifest table and the quarantine table."""
    root = work_dir or scratch_dir(spark, "manifest-ingest")
    ingest_files(read_table(spark, tables_dir, "manifest_files"), f"{root}/raw_manifest", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/raw_manifest").select(*mf.INGEST_COLUMNS)


def manifest_upload_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundles whose totals would change if the accepted ``manifest_uploads`` joined the manifest."""
    # Each upload is parsed once; the totals read its rows several times.
    parsed = mf.parse_files(read_table(spark, tables_dir, "manifest_uploads"))
    checkpoint_root(spark)
    added, _ = mf.ingest_rows(parsed.checkpoint(eager=True))
    return rc.changed_totals(read_manifest(spark, tables_dir), added)
