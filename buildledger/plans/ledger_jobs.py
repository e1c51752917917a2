"""Jobs over the gateway ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildledger.operators import ledger_checks
from buildledger.session import ensure_conf
from buildledger.sources.ledger import ledger_scan
from buildledger.sources.tables import table_path


def _ledger(spark, tables_dir):
    ensure_conf(spark)
    return ledger_scan(spark, table_path(tables_dir, "gateway_ledger"))


def ledger_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_checks.ledger_size(_ledger(spark, tables_dir))


def ledger_daily_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_checks.ledger_daily_growth(_ledger(spark, tables_dir))


def ledger_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_checks.ledger_integrity(_ledger(spark, tables_dir))


def descriptor_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_checks.descriptor_fingerprints(_ledger(spark, tables_dir))
