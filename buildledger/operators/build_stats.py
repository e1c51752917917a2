"""Analytics over surviving builds: per-component totals, roll-ups, top bundles, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from buildledger.functions.manifest import recorded_instant


def component_totals(builds: DataFrame) -> DataFrame:
    """Per component (NULL its own group): builds, distinct non-NULL bundles, bytes."""
    return builds.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("builds"),
        F.countDistinct("bundle_id").alias("bundles"),
        F.sum(F.col("size_bytes").cast("decimal(38,0)")).cast("bigint").alias("total_bytes"))


def bundle_component_rollup(builds: DataFrame) -> DataFrame:
    """Counts and bytes per (bundle, component), per bundle and overall, in one ROLLUP.

    ``grouping_id`` tells roll-up NULLs apart from NULL values in the data.
    """
    rolled = builds.rollup("bundle_id", "component_id").agg(
        F.count(F.lit(1)).alias("artifact_count"),
        F.sum(F.col("size_bytes").cast("decimal(38,0)")).cast("bigint").alias("total_bytes"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "bundle_component").when(F.col("_gid") == 1, "bundle")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "bundle_id", "component_id", "artifact_count",
                         "total_bytes")


def largest_bundles(bundles: DataFrame, k: int = 10) -> DataFrame:
    """The k bundles with the most bytes (ties by bundle id, NULL last), ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of k rows per
    partition; the rank is then numbered over those k rows only.
    """
    top = (bundles.filter(F.col("total_bytes").isNotNull())
           .orderBy(F.col("total_bytes").desc(), F.col("bundle_id").asc_nulls_last()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("total_bytes").desc(),
                                              F.col("bundle_id").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rank"), "bundle_id", "artifact_count", "total_bytes")


def component_version_history(builds: DataFrame) -> DataFrame:
    """Per component: distinct versions, first/last readable instant, latest version."""
    timed = (builds.filter(F.col("component_id").isNotNull())
             .withColumn("_at", recorded_instant(F.col("recorded_at"))))
    agg = timed.groupBy("component_id").agg(
        F.countDistinct("version").alias("versions"),
        F.min("_at").alias("first_at"),
        F.max("_at").alias("last_at"),
        F.max_by("version", F.struct(F.col("_at"), F.col("version"))).alias("_latest"))
    return agg.select("component_id", "versions", "first_at", "last_at",
                      F.when(F.col("last_at").isNotNull(), F.col("_latest")).alias("latest_version"))


def approx_bundle_size_quantiles(builds: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th/90th/99th percentile build size per bundle, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so a very large bundle is
    summarised map-side instead of being gathered into one task.
    """
    sized = builds.filter(F.col("size_bytes").isNotNull())
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    agg = sized.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("bundle_id", "n", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"),
                      F.col("_q")[2].cast("double").alias("p99"))


def build_size_anomalies(builds: DataFrame, threshold: float = 3.5, min_builds: int = 5,
                         accuracy: int = 10_000) -> DataFrame:
    """Surviving builds whose size is far from their component's usual size.

    The usual size is the component's median and its spread the median absolute deviation
    (MAD), both learnt with mergeable quantile sketches.  A build is flagged when its robust
    z-score ``0.6745 * (size - median) / MAD`` exceeds ``threshold`` in magnitude.  Where a
    component has fewer than ``min_builds`` sized builds or a MAD of 0, the spread usual for all
    components, as a share of the median, takes the MAD's place.
    """
    sized = builds.filter(F.col("size_bytes").isNotNull() & F.col("component_id").isNotNull())
    centre = (sized.groupBy("component_id")
              .agg(F.count(F.lit(1)).alias("component_builds"),
                   F.percentile_approx("size_bytes", 0.5, accuracy).cast("double").alias("median_size")))
    away = F.abs(F.col("size_bytes") - F.col("median_size"))
    with_centre = sized.join(centre, "component_id")
    scale = F.greatest(F.abs("median_size"), F.lit(1.0))
    pooled = with_centre.filter(away > 0).agg(F.percentile_approx(away / scale, 0.5, accuracy)).first()[0] or 1.0
    spread = (with_centre.groupBy("component_id")
              .agg(F.percentile_approx(away, 0.5, accuracy).cast("double").alias("own_mad")))
    own = (F.col("component_builds") >= min_builds) & (F.col("own_mad") > 0)
    scored = (with_centre.join(spread, "component_id")
              .withColumn("mad", F.when(own, F.col("own_mad")).otherwise(scale * pooled))
              .withColumn("robust_z", F.lit(0.6745) * (F.col("size_bytes") - F.col("median_size")) / F.col("mad")))
    return (scored.filter(F.abs("robust_z") > threshold)
            .select("component_id", "entry_id", "bundle_id", "version", "size_bytes", "median_size", "mad",
                    "robust_z", F.when(F.col("robust_z") > 0, "LARGE").otherwise("SMALL").alias("direction")))
