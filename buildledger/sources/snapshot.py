"""The stored raw-manifest snapshot, replaced on every run."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from buildledger.functions.manifest import MANIFEST_COLUMNS
from buildledger.sources.tables import list_names, write_marker


def manifest_snapshot(manifest: DataFrame, table_dir: str) -> DataFrame:
    """Replace the snapshot with this run's raw rows and return the rows as read back.

    Each run writes its rows to a new version folder, then commits the version by adding one
    small marker file under ``_commits``.  Readers take the newest committed version, so
    they see the old rows or the new rows, never a mix or a half-written set.  (A table
    format with atomic overwrite does the same in one step.)
    """
    spark = manifest.sparkSession
    root = table_dir.rstrip("/")
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    manifest.select(*MANIFEST_COLUMNS).write.mode("errorifexists").parquet(f"{root}/data/{version}")
    write_marker(spark, f"{root}/_commits/{version}", version)
    return spark.read.parquet(f"{root}/data/{version}")


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed snapshot version (version names sort by commit time)."""
    root = table_dir.rstrip("/")
    latest = max(list_names(spark, f"{root}/_commits"))
    return spark.read.parquet(f"{root}/data/{latest}")
