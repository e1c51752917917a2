"""Read-only jobs over the gateway ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from buildledger.functions.manifest import utc_day
from buildledger.functions.requests import parse_body


def ledger_size(ledger: DataFrame) -> DataFrame:
    """One row: the number of publications (0 for an empty ledger)."""
    return ledger.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def ledger_daily_growth(ledger: DataFrame) -> DataFrame:
    """Publications per UTC day and the running ledger size.

    The running sum is a window over one row per calendar day, so its single partition is
    bounded by the number of days, not by the number of publications.
    """
    daily = (ledger.groupBy(utc_day(F.col("committed_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("publications")))
    running = F.sum("publications").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("day", "publications", running.cast("bigint").alias("cumulative"))


def ledger_integrity(ledger: DataFrame) -> DataFrame:
    """(publication_id, problem) for every broken ledger rule; no rows for a clean ledger."""
    repeated = (ledger.groupBy("request_token").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select("request_token"))
    repeated_rows = ledger.join(repeated, "request_token", "left_semi").select(
        "publication_id", F.lit("REPEATED_TOKEN").alias("problem"))
    checks = F.array(
        F.when(~F.coalesce(F.col("publication_id").rlike(r"^pub_[0-9a-f]{24}\z"), F.lit(False)), F.lit("BAD_ID")),
        F.when(~F.coalesce(F.col("status") == "PUBLISHED", F.lit(False)), F.lit("BAD_STATUS")),
        F.when(parse_body(F.col("descriptor")).isNull(), F.lit("DESCRIPTOR_NOT_JSON")))
    row_rules = ledger.select("publication_id", F.explode(F.array_compact(checks)).alias("problem"))
    return repeated_rows.unionByName(row_rules).distinct()


def descriptor_fingerprints(ledger: DataFrame) -> DataFrame:
    """SHA-256 (hex) of each stored descriptor's exact UTF-8 bytes."""
    return ledger.select("publication_id",
                         F.sha2(F.encode(F.col("descriptor"), "UTF-8"), 256).alias("sha256"))
