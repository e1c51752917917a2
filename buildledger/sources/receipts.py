"""The publisher's receipts table: one row per published bundle, append-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildledger.sources.append_log import append, read_appended
from buildledger.sources.key_index import BUCKETS, index_by_key, rows_of_keys
from buildledger.sources.tables import RECEIPT_COLUMNS, RECEIPTS_SCHEMA


class ReceiptConflict(RuntimeError):
    """New receipts hold a NULL, repeat a bundle, or name a bundle already stored."""


def receipts_scan(spark: SparkSession, path: str) -> DataFrame:
    """The receipts table; a table not created yet reads as empty."""
    return read_appended(spark, path, RECEIPTS_SCHEMA)


def index_receipts(spark: SparkSession, path: str, buckets: int = BUCKETS) -> None:
    """Store the receipts by bundle as well, so that ``receipts_of_bundles`` doesn't shuffle them."""
    index_by_key(spark, path, RECEIPTS_SCHEMA, "bundle_id", buckets)


def receipts_of_bundles(bundles: DataFrame, path: str) -> DataFrame:
    """The receipts whose ``bundle_id`` is among those of ``bundles``."""
    return rows_of_keys(bundles, path, RECEIPTS_SCHEMA, "bundle_id")


def receipts_append(new_rows: DataFrame, receipts_path: str, skip_stored: bool = False) -> DataFrame:
    """Append receipts all at once or not at all; returns the table as read back.

    Rejected before writing: any NULL column, a bundle id repeated among the new rows, or a
    bundle id already stored, also by a run that appends at the same time.  With ``skip_stored``
    the stored receipt of such a bundle stays and the new one is left out.  Creating the table
    when absent is an append to an empty table.  The new rows are checkpointed first, so checks
    and write see the same rows.
    """
    spark = new_rows.sparkSession
    rows = new_rows.select(*RECEIPT_COLUMNS).checkpoint(eager=True)
    has_null = F.lit(False)
    for c in RECEIPT_COLUMNS:
        has_null = has_null | F.col(c).isNull()
    if not rows.filter(has_null).isEmpty():
        raise ReceiptConflict("a new receipt has a NULL column")
    if not rows.groupBy("bundle_id").count().filter(F.col("count") > 1).isEmpty():
        raise ReceiptConflict("new receipts repeat a bundle_id")

    def admit(rows: DataFrame, stored: DataFrame) -> DataFrame:
        # The few new rows are the side that is looked up, so the planner can send them to the stored ones.
        known = stored.join(rows.select("bundle_id"), "bundle_id", "left_semi").select("bundle_id").checkpoint(eager=True)
        if known.isEmpty():
            return rows
        if not skip_stored:
            raise ReceiptConflict("a new receipt names a bundle_id that is already stored")
        return rows.join(known, "bundle_id", "left_anti").select(*RECEIPT_COLUMNS).checkpoint(eager=True)

    append(rows, receipts_path, RECEIPTS_SCHEMA, admit)
    return receipts_scan(spark, receipts_path)
