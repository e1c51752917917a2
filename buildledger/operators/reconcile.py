"""Manifest reconciliation: cast, de-duplicate, cancel withdrawn builds, total per bundle.

Every step is a built-in DataFrame operator, so Catalyst prunes columns and pushes the
record-type filters into the Parquet scan; the only shuffles are the de-duplication, the
anti-join on entry id and the per-bundle aggregate (with map-side partial aggregation, so a
bundle holding a large share of all rows does not land whole in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildledger.functions.manifest import BUILD, MANIFEST_COLUMNS, WITHDRAWAL, size_to_bigint
from buildledger.operators.positions import with_positions


def normalize_manifest(manifest: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eight manifest columns in order, with ``size_bytes`` cast to BIGINT (bad size -> NULL), then those named in ``keep``."""
    return manifest.select(*[size_to_bigint(F.col(c)).alias(c) if c == "size_bytes" else F.col(c)
                             for c in MANIFEST_COLUMNS], *(keep or []))


def dedup_manifest(typed: DataFrame) -> DataFrame:
    """One row per distinct combination of all eight typed columns (NULL equals NULL)."""
    return typed.distinct()


def withdrawn_ids(rows: DataFrame) -> DataFrame:
    """Distinct non-empty ``supersedes_id`` of WITHDRAWAL rows, as column ``entry_id``."""
    return (rows.filter((F.col("record_type") == WITHDRAWAL) & F.col("supersedes_id").isNotNull()
                        & (F.col("supersedes_id") != ""))
            .select(F.col("supersedes_id").alias("entry_id"))
            .distinct())


def surviving_builds(rows: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """BUILD rows whose entry id is ``NOT IN`` the withdrawn set (null-aware).

    A build without an entry id survives only when nothing is withdrawn, which the first
    withdrawal found settles.
    The others are anti-joined on the id, a join that scales with the withdrawn set, unlike
    Spark's null-aware broadcast.
    """
    nothing_withdrawn = withdrawn.limit(1).agg(F.count(F.lit(1)) == 0).scalar()
    return (rows.filter((F.col("record_type") == BUILD) & (F.col("entry_id").isNotNull() | nothing_withdrawn))
            .join(withdrawn, "entry_id", "left_anti")
            .select("entry_id", "bundle_id", "component_id", "version", "size_bytes", "recorded_at"))


def bundle_totals(builds: DataFrame) -> DataFrame:
    """COUNT(*) and SUM(size_bytes) per bundle; a total outside BIGINT fails, whatever the row order."""
    return builds.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("artifact_count"),
                                           F.sum(F.col("size_bytes").cast("decimal(38,0)")).cast("bigint").alias("total_bytes"))


def changed_totals(manifest: DataFrame, added: DataFrame) -> DataFrame:
    """Bundles whose count or total would change if the rows of ``added`` joined ``manifest``.

    Both states come from one pass.  Each distinct row and each withdrawn id carries whether only
    ``added`` holds it: a build counts before if the manifest holds it and doesn't withdraw it,
    and after if neither side withdraws it.
    """
    both = (normalize_manifest(manifest).withColumn("is_new", F.lit(False))
            .unionByName(normalize_manifest(added).withColumn("is_new", F.lit(True))))
    withdrawn = (both.filter((F.col("record_type") == WITHDRAWAL) & (F.col("supersedes_id") != ""))
                 .groupBy(F.col("supersedes_id").alias("entry_id")).agg(F.min("is_new").alias("newly_withdrawn")))
    held_before = withdrawn.agg(F.count_if(~F.col("newly_withdrawn")) > 0).scalar()
    held_after = withdrawn.agg(F.count(F.lit(1)) > 0).scalar()
    named = F.col("entry_id").isNotNull()
    builds = (both.filter((F.col("record_type") == BUILD) & (named | ~held_before))
              .groupBy(*MANIFEST_COLUMNS).agg(F.min("is_new").alias("is_new"))
              .join(withdrawn, "entry_id", "left"))
    size = F.col("size_bytes").cast("decimal(38,0)")
    before = ~F.col("is_new") & F.coalesce("newly_withdrawn", F.lit(True))
    after = F.col("newly_withdrawn").isNull() & (named | ~held_after)
    totals = builds.groupBy("bundle_id").agg(
        F.count_if(before).alias("artifact_count_before"),
        F.sum(F.when(before, size)).cast("bigint").alias("total_bytes_before"),
        F.count_if(after).alias("artifact_count_after"),
        F.sum(F.when(after, size)).cast("bigint").alias("total_bytes_after"))
    return totals.filter((F.col("artifact_count_before") != F.col("artifact_count_after"))
                         | ~F.col("total_bytes_before").eqNullSafe(F.col("total_bytes_after")))


def ordered_bundles(bundles: DataFrame, position: str = "bundle_pos") -> DataFrame:
    """Bundles numbered in ascending byte order of ``bundle_id``, NULL last."""
    out = with_positions(bundles, [F.col("bundle_id").asc_nulls_last()], position)
    return out.select(position, "bundle_id", "artifact_count", "total_bytes")


def reconcile(manifest: DataFrame) -> dict[str, DataFrame]:
    """All intermediate frames of reconciliation, keyed by name."""
    typed = normalize_manifest(manifest)
    distinct_rows = dedup_manifest(typed)
    withdrawn = withdrawn_ids(typed)
    builds = surviving_builds(distinct_rows, withdrawn)
    return {"typed": typed, "rows": distinct_rows, "withdrawn": withdrawn, "builds": builds,
            "bundles": bundle_totals(builds)}
