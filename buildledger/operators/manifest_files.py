"""Raw manifest CSV uploads: per-file checks and ingest into the eight text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from buildledger.functions.csvtext import parse_csv_text
from buildledger.functions.manifest import MANIFEST_COLUMNS
from buildledger.session import ensure_conf

BAD_FIELD_COUNT = "BAD_FIELD_COUNT"
INGEST_COLUMNS = ["file_id", "record_no"] + MANIFEST_COLUMNS


def parse_files(files: DataFrame) -> DataFrame:
    """file_id, has_bom, header, records (each file tokenised once)."""
    ensure_conf(files.sparkSession)
    parsed = files.select("file_id", parse_csv_text(F.col("csv_text")).alias("_p"))
    return parsed.select("file_id", "_p.has_bom", "_p.header", "_p.records")


def _bad_records() -> Column:
    """How many records of a file have another number of fields than its header."""
    return F.size(F.filter("records", lambda r: F.size(r) != F.size("header")))


def file_checks(parsed: DataFrame) -> DataFrame:
    """Per file: data records, records with a wrong field count, missing manifest columns,
    byte-order mark and ACCEPTED / REJECTED."""
    bad = _bad_records()
    missing = F.lit(0)
    for c in MANIFEST_COLUMNS:
        missing = missing + F.when(F.array_contains("header", c), 0).otherwise(1)
    return parsed.select(
        "file_id", F.size("records").cast("bigint").alias("data_records"), bad.cast("bigint").alias("bad_records"),
        missing.cast("int").alias("missing_columns"), "has_bom",
        F.when(bad > 0, "REJECTED").otherwise("ACCEPTED").alias("status"))


def ingest_rows(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of accepted files bound by header name, rejected files with a reason).

    Records are exploded with their 1-based position; each manifest column takes the field
    at its header position (NULL when the header lacks it), and empty fields become NULL.
    """
    checks = file_checks(parsed).select("file_id", "status")
    accepted = parsed.filter(F.coalesce(_bad_records() == 0, F.lit(True)))
    exploded = accepted.select("file_id", "header", F.posexplode("records").alias("_pos", "_rec"))
    cols = []
    for c in MANIFEST_COLUMNS:
        idx = F.array_position("header", c)
        cols.append(F.when(idx > 0, F.nullif(F.element_at("_rec", idx.cast("int")), F.lit(""))).alias(c))
    rows = exploded.select("file_id", (F.col("_pos") + 1).cast("bigint").alias("record_no"), *cols)
    rejected = checks.filter(F.col("status") == "REJECTED").select("file_id", F.lit(BAD_FIELD_COUNT).alias("reason"))
    return rows, rejected
