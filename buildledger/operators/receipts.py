"""Stored receipts against current bundle totals: pending, reused, stale and audited."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildledger.functions.descriptors import release_descriptor, request_token_for
from buildledger.functions.requests import field, integral_number, json_kind, parse_body, string_value


def pending_bundles(bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """Bundles with no stored receipt (exact match; a NULL bundle id matches nothing)."""
    return bundles.join(receipts.select("bundle_id"), "bundle_id", "left_anti")


def reuse_receipts(bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """Already-published bundles with their stored receipt, unchanged."""
    return bundles.join(receipts, "bundle_id").select(
        "bundle_id", "artifact_count", "total_bytes", "request_token", "publication_id", "status",
        "key_id", "descriptor")


def release_descriptors(bundles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Canonical descriptor text and request token for each bundle with an id, with any
    further bundle columns named in ``keep``."""
    named = bundles.filter(F.col("bundle_id").isNotNull())
    return named.select(
        "bundle_id", *(keep or []),
        release_descriptor(F.col("bundle_id"), F.col("artifact_count"), F.col("total_bytes")).alias("descriptor"),
        request_token_for(F.col("bundle_id")).alias("request_token"))


def _descriptor_fields(descriptor: F.Column) -> dict[str, F.Column]:
    doc = parse_body(descriptor)
    is_object = json_kind(doc) == "object"
    return {
        "is_object": F.coalesce(is_object, F.lit(False)),
        "artifact_count": F.when(is_object, integral_number(field(doc, "artifact_count"))),
        "total_bytes": F.when(is_object, integral_number(field(doc, "total_bytes"))),
        "bundle_id": F.when(is_object, string_value(field(doc, "bundle_id"))),
    }


def stale_receipts(bundles: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts whose stored descriptor disagrees with the bundle's current totals."""
    d = _descriptor_fields(F.col("descriptor"))
    joined = receipts.join(bundles, "bundle_id").select(
        "bundle_id", "publication_id", "key_id",
        d["artifact_count"].alias("receipt_artifact_count"),
        d["total_bytes"].alias("receipt_total_bytes"),
        "artifact_count", "total_bytes")
    differs = (~F.col("receipt_artifact_count").eqNullSafe(F.col("artifact_count"))
               | ~F.col("receipt_total_bytes").eqNullSafe(F.coalesce("total_bytes", F.lit(0).cast("bigint"))))
    return joined.filter(differs)


def key_usage_summary(receipts: DataFrame, keys: DataFrame) -> DataFrame:
    """Receipts per signing key, with the key's status and whether it is current."""
    usage = receipts.groupBy("key_id").agg(F.count(F.lit(1)).alias("receipts"))
    status = keys.select("key_id", F.col("status").alias("key_status"))
    return (usage.join(status, "key_id", "left")
            .select("key_id", "receipts", "key_status",
                    F.coalesce(F.col("key_status") == "current", F.lit(False)).alias("is_current")))


def receipts_audit(bundles: DataFrame, receipts: DataFrame, current_key_id: str) -> DataFrame:
    """One finding per failed check of stored receipts against bundles and the current key."""
    b = bundles.filter(F.col("bundle_id").isNotNull()).select(
        "bundle_id", "artifact_count", "total_bytes", F.lit(True).alias("_bundle"))
    r = receipts.withColumn("_receipt", F.lit(True))
    j = b.join(r, "bundle_id", "full_outer")
    d = _descriptor_fields(F.col("descriptor"))
    both = F.col("_bundle") & F.col("_receipt")
    stale = ~(d["is_object"]
              & F.coalesce(d["bundle_id"] == F.col("bundle_id"), F.lit(False))
              & F.coalesce(d["artifact_count"] == F.col("artifact_count"), F.lit(False))
              & F.coalesce(d["total_bytes"] == F.coalesce("total_bytes", F.lit(0).cast("bigint")), F.lit(False)))
    reencoded = release_descriptor(d["bundle_id"], d["artifact_count"], d["total_bytes"])
    not_canonical = (d["bundle_id"].isNull() | d["artifact_count"].isNull() | d["total_bytes"].isNull()
                     | (reencoded != F.col("descriptor")))
    checks = F.array(
        F.when(F.col("_receipt").isNull(), F.lit("MISSING_RECEIPT")),
        F.when(F.col("_bundle").isNull(), F.lit("EXTRA_RECEIPT")),
        F.when(both & (F.col("request_token") != request_token_for(F.col("bundle_id"))), F.lit("WRONG_TOKEN")),
        F.when(both & (F.col("status") != "PUBLISHED"), F.lit("WRONG_STATUS")),
        F.when(both & (F.col("key_id") != F.lit(current_key_id)), F.lit("WRONG_KEY")),
        F.when(both & stale, F.lit("STALE_DESCRIPTOR")),
        F.when(both & not_canonical, F.lit("NOT_CANONICAL")))
    return j.select("bundle_id", F.explode(F.array_compact(checks)).alias("finding"))


def report_lines(published: DataFrame) -> DataFrame:
    """Two report lines per published bundle, numbered by bundle position and line.

    Input columns: bundle_pos, bundle_id, key_id, publication_id, request_token, status.
    """
    line1 = F.format_string("BUNDLE %s SIGNED KEY=%s", "bundle_id", "key_id")
    line2 = F.format_string("BUNDLE %s PUBLISHED RECEIPT=%s TOKEN=%s STATUS=%s", "bundle_id",
                            "publication_id", "request_token", "status")
    lines = F.array(F.struct(F.lit(1).alias("line_no"), line1.alias("line")),
                    F.struct(F.lit(2).alias("line_no"), line2.alias("line")))
    return (published.select("bundle_pos", "bundle_id", F.inline(lines))
            .select("bundle_pos", F.col("line_no").cast("int").alias("line_no"), "bundle_id", "line")
            .orderBy("bundle_pos", "line_no"))


def publication_report(ordered: DataFrame, receipts: DataFrame) -> DataFrame:
    """Report lines for ordered bundles that already hold a stored receipt."""
    published = ordered.filter(F.col("bundle_id").isNotNull()).join(receipts, "bundle_id")
    return report_lines(published)


def receipt_ledger_reconcile(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cross-check receipts and ledger rows by exact request token."""
    r = receipts.select("request_token", F.col("publication_id").alias("receipt_publication_id"),
                        F.col("descriptor").alias("_r_desc"), F.lit(True).alias("_r"))
    g = ledger.select("request_token", F.col("publication_id").alias("ledger_publication_id"),
                      F.col("descriptor").alias("_l_desc"), F.lit(True).alias("_l"))
    j = r.join(g, "request_token", "full_outer")
    both = F.col("_r") & F.col("_l")
    checks = F.array(
        F.when(F.col("_l").isNull(), F.lit("NO_LEDGER_ROW")),
        F.when(F.col("_r").isNull() & F.col("request_token").startswith("token-"), F.lit("NO_RECEIPT")),
        F.when(both & (F.col("receipt_publication_id") != F.col("ledger_publication_id")), F.lit("ID_MISMATCH")),
        F.when(both & (F.col("_r_desc") != F.col("_l_desc")), F.lit("DESCRIPTOR_MISMATCH")))
    return j.select("request_token", F.explode(F.array_compact(checks)).alias("finding"),
                    "receipt_publication_id", "ledger_publication_id")
