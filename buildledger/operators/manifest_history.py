"""The manifest over time: how bundle totals changed by day, and which published builds were withdrawn later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from buildledger.functions.manifest import BUILD, WITHDRAWAL, recorded_instant, utc_day


def totals_by_step(rows: DataFrame) -> DataFrame:
    """``bundle_id``, ``step``, ``artifact_count`` and ``total_bytes`` of each bundle after every step that touched its builds.

    ``rows`` are the distinct typed manifest rows, with the ``step`` (never NULL, any type that has an order) from which each is known.  A
    build counts from its own step until its withdrawal is known; one without an entry id, until the first withdrawal of
    all.  Builds become one change for each bundle and step before any bundle's steps are put in order, so a bundle
    with most of the rows costs no more than others.
    """
    withdrawn = (rows.filter((F.col("record_type") == WITHDRAWAL) & (F.col("supersedes_id") != ""))
                 .groupBy(F.col("supersedes_id").alias("entry_id")).agg(F.min("step").alias("end")))
    first = withdrawn.agg(F.min("end")).scalar()
    builds = (rows.filter(F.col("record_type") == BUILD).select("bundle_id", "entry_id", "size_bytes", F.col("step").alias("start"))
              .join(withdrawn, "entry_id", "left")
              .withColumn("end", F.when(F.col("entry_id").isNull(), first).otherwise(F.col("end")))
              .filter(F.col("end").isNull() | (F.col("start") < F.col("end"))))
    changes = builds.select("bundle_id", "size_bytes", F.inline(F.array(
        F.struct(F.col("start").alias("step"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("step"), F.lit(-1).alias("sign"))))
    ).filter(F.col("step").isNotNull())
    each = changes.groupBy("bundle_id", "step").agg(
        F.sum("sign").alias("builds"), F.sum(F.when(F.col("size_bytes").isNotNull(), F.col("sign"))).alias("sized"),
        F.sum(F.col("size_bytes").cast("decimal(38,0)") * F.col("sign")).alias("bytes"))
    so_far = Window.partitionBy("bundle_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return each.select("bundle_id", "step", F.sum("builds").over(so_far).alias("artifact_count"), F.when(
        F.sum("sized").over(so_far) > 0, F.sum("bytes").over(so_far)).cast("bigint").alias("total_bytes"))


def bundle_totals_history(rows: DataFrame) -> DataFrame:
    """A bundle's count and total for each day on which they differ from before.

    A row is known from the UTC day it was recorded, or from before the first day (NULL) if that can't be read.
    """
    before_all = -(1 << 30)
    day = F.coalesce(F.unix_date(utc_day(recorded_instant(F.col("recorded_at")))), F.lit(before_all))
    by_day = Window.partitionBy("bundle_id").orderBy("step")
    steps = totals_by_step(rows.withColumn("step", day)).withColumns(
        {"count_before": F.lag("artifact_count", 1, 0).over(by_day), "bytes_before": F.lag("total_bytes").over(by_day)})
    return (steps.filter((F.col("artifact_count") != F.col("count_before")) | ~F.col("total_bytes").eqNullSafe(F.col("bytes_before")))
            .select("bundle_id", F.when(F.col("step") > before_all, F.date_from_unix_date("step")).alias("day"), "artifact_count", "total_bytes"))


def recall_published_builds(rows: DataFrame, receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Builds recorded by the time their bundle was published whose first withdrawal came after it.

    A receipt's time is that of its ledger row.  Rows whose time can't be read take no part.
    """
    timed = rows.withColumn("at", recorded_instant(F.col("recorded_at")))
    withdrawn = (timed.filter((F.col("record_type") == WITHDRAWAL) & (F.col("supersedes_id") != ""))
                 .groupBy(F.col("supersedes_id").alias("entry_id")).agg(F.min("at").alias("withdrawn_at")))
    published = receipts.join(ledger, "publication_id").select("bundle_id", "publication_id", F.col("committed_at").alias("published_at"))
    builds = timed.filter(F.col("record_type") == BUILD).join(withdrawn, "entry_id")
    return (builds.join(published, "bundle_id").filter((F.col("at") <= F.col("published_at")) & (F.col("withdrawn_at") > F.col("published_at")))
            .select("bundle_id", "publication_id", "entry_id", "component_id", "version", "size_bytes", "published_at", "withdrawn_at"))
