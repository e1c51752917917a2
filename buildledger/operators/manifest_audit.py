"""Data-quality jobs over the raw and de-duplicated manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildledger.functions.manifest import (BUILD, MANIFEST_COLUMNS, WITHDRAWAL, recorded_instant,
                                            size_to_bigint, utc_day)
from buildledger.session import checkpoint_root
from buildledger.sources.tables import path_exists

PROFILE_ROWS = 500_000


def manifest_profile(manifest: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, empty strings, distinct non-NULL values, longest value.

    The columns are unpivoted into (column_name, value) and counted per value first, so the
    distinct count is a plain two-level aggregation with map-side combining.  A task combines
    at most about ``PROFILE_ROWS`` rows, however large the files are, because most values of some
    columns are distinct and stay in its memory.
    """
    spark = manifest.sparkSession
    raw = manifest.select(*MANIFEST_COLUMNS)
    tasks = max(spark.sparkContext.defaultParallelism, -(-raw.count() // PROFILE_ROWS))
    stacked = raw.repartition(tasks).unpivot([], MANIFEST_COLUMNS, "column_name", "value")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empties"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length("value")).alias("max_chars"))
    names = spark.createDataFrame([(c,) for c in MANIFEST_COLUMNS], "column_name STRING")
    return (names.join(profile, "column_name", "left")
            .select("column_name",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                    F.coalesce("empties", F.lit(0)).cast("bigint").alias("empties"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.col("max_chars").cast("int").alias("max_chars")))


def quarantine_reason(df: DataFrame) -> F.Column:
    """The first manifest rule a raw row breaks, in checking order; NULL for a clean row."""
    rt = F.col("record_type")
    return (F.when(rt.isNull() | ~rt.isin(BUILD, WITHDRAWAL), F.lit("UNKNOWN_RECORD_TYPE"))
            .when(F.col("bundle_id").isNull(), F.lit("NULL_BUNDLE"))
            .when(F.col("entry_id").isNull(), F.lit("NULL_ENTRY_ID"))
            .when((rt == WITHDRAWAL) & (F.col("supersedes_id").isNull() | (F.col("supersedes_id") == "")),
                  F.lit("EMPTY_TARGET"))
            .when((rt == BUILD) & size_to_bigint(F.col("size_bytes")).isNull(), F.lit("BAD_SIZE")))


def split_manifest(manifest: DataFrame, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write every raw row once, into a quarantine lane (with reason) or a clean lane.

    One pass over the input writes both tables (``lane=quarantine`` and ``lane=clean``
    folders); returns (quarantined, clean) as read back.
    """
    spark = manifest.sparkSession
    tagged = manifest.select(*MANIFEST_COLUMNS).withColumn("reason", quarantine_reason(manifest))
    tagged = tagged.withColumn("lane", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    tagged.write.mode("errorifexists").partitionBy("lane").parquet(table_dir)
    lanes = {lane: f"{table_dir}/lane={lane}" for lane in ("quarantine", "clean")}
    quarantined = (spark.read.parquet(lanes["quarantine"]) if path_exists(spark, lanes["quarantine"])
                   else spark.createDataFrame([], tagged.drop("lane").schema))
    clean = (spark.read.parquet(lanes["clean"]).drop("reason") if path_exists(spark, lanes["clean"])
             else spark.createDataFrame([], manifest.select(*MANIFEST_COLUMNS).schema))
    return quarantined.select(*MANIFEST_COLUMNS, "reason"), clean.select(*MANIFEST_COLUMNS)


def duplicate_row_report(manifest: DataFrame) -> DataFrame:
    """Raw rows (exact text, NULL equal to NULL) that occur more than once, with copies."""
    return (manifest.groupBy(*MANIFEST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def entry_id_collisions(rows: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Entry ids carried by more than one distinct BUILD row."""
    builds = rows.filter((F.col("record_type") == BUILD) & F.col("entry_id").isNotNull())
    grouped = (builds.groupBy("entry_id")
               .agg(F.count(F.lit(1)).alias("build_rows"),
                    F.countDistinct("bundle_id").alias("bundles"),
                    F.countDistinct("version").alias("versions"))
               .filter(F.col("build_rows") > 1))
    flagged = withdrawn.select("entry_id", F.lit(True).alias("withdrawn"))
    return (grouped.join(flagged, "entry_id", "left")
            .select("entry_id", "build_rows", "bundles", "versions",
                    F.coalesce("withdrawn", F.lit(False)).alias("withdrawn")))


def dangling_withdrawals(rows: DataFrame) -> DataFrame:
    """Withdrawals that cancel no build, with the reason: EMPTY, TARGETS_WITHDRAWAL or UNKNOWN."""
    withdrawals = rows.filter(F.col("record_type") == WITHDRAWAL)
    build_ids = rows.filter(F.col("record_type") == BUILD).select(
        F.col("entry_id").alias("supersedes_id")).distinct()
    withdrawal_ids = withdrawals.select(F.col("entry_id").alias("supersedes_id"),
                                        F.lit(True).alias("_names_withdrawal")).distinct()
    empty = F.col("supersedes_id").isNull() | (F.col("supersedes_id") == "")
    empties = withdrawals.filter(empty).withColumn("reason", F.lit("EMPTY"))
    targeted = (withdrawals.filter(~empty).join(build_ids, "supersedes_id", "left_anti")
                .join(withdrawal_ids, "supersedes_id", "left")
                .withColumn("reason", F.when(F.col("_names_withdrawal"), "TARGETS_WITHDRAWAL")
                            .otherwise("UNKNOWN")))
    cols = ["entry_id", "bundle_id", "supersedes_id", "recorded_at", "reason"]
    return empties.select(*cols).unionByName(targeted.select(*cols))


def late_withdrawals(rows: DataFrame) -> DataFrame:
    """Withdrawal/build pairs where the withdrawal is recorded strictly before its build."""
    w = (rows.filter(F.col("record_type") == WITHDRAWAL)
         .select(F.col("entry_id").alias("withdrawal_id"), F.col("supersedes_id").alias("build_id"),
                 recorded_instant(F.col("recorded_at")).alias("withdrawal_at"))
         .filter(F.col("withdrawal_at").isNotNull() & F.col("build_id").isNotNull()))
    b = (rows.filter(F.col("record_type") == BUILD)
         .select(F.col("entry_id").alias("build_id"), F.col("bundle_id").alias("build_bundle_id"),
                 recorded_instant(F.col("recorded_at")).alias("build_at"))
         .filter(F.col("build_at").isNotNull() & F.col("build_id").isNotNull()))
    pairs = w.join(b, "build_id").filter(F.col("withdrawal_at") < F.col("build_at"))
    return pairs.select("withdrawal_id", "build_id", "build_bundle_id", "withdrawal_at", "build_at",
                        (F.unix_seconds("build_at") - F.unix_seconds("withdrawal_at")).alias("lead_seconds"))


def withdrawn_bundles(rows: DataFrame, builds: DataFrame, receipts: DataFrame) -> DataFrame:
    """Bundles (NULL included) with distinct BUILD rows but no surviving build.

    ``rows`` are distinct; the surviving ``builds`` may hold repeats.
    """
    all_builds = (rows.filter(F.col("record_type") == BUILD).groupBy("bundle_id")
                  .agg(F.count(F.lit(1)).alias("builds")))
    alive = builds.select("bundle_id").distinct()
    gone = all_builds.join(alive, all_builds["bundle_id"].eqNullSafe(alive["bundle_id"]), "left_anti")
    stored = receipts.select("bundle_id", F.lit(True).alias("has_receipt")).distinct()
    return (gone.join(stored, "bundle_id", "left")
            .select("bundle_id", "builds", F.coalesce("has_receipt", F.lit(False)).alias("has_receipt")))


def daily_manifest_activity(rows: DataFrame) -> DataFrame:
    """Distinct rows per UTC day of recording: builds, withdrawals and other record types."""
    rt = F.col("record_type")
    return (rows.withColumn("day", utc_day(recorded_instant(F.col("recorded_at"))))
            .groupBy("day")
            .agg(F.count(F.when(rt == BUILD, 1)).alias("builds"),
                 F.count(F.when(rt == WITHDRAWAL, 1)).alias("withdrawals"),
                 F.count(F.when(rt.isNull() | ~rt.isin(BUILD, WITHDRAWAL), 1)).alias("other")))


def withdrawal_chains(rows: DataFrame) -> DataFrame:
    """Transitive withdrawal-of-withdrawal links per withdrawal id.

    Reachable pairs (source, id) grow one edge per round by a join of the newest pairs with
    the edge list; each round's pairs are checkpointed to cut lineage, and the loop ends when
    a round adds nothing (the driver only reads one count per round).
    """
    checkpoint_root(rows.sparkSession)
    edges = (rows.filter((F.col("record_type") == WITHDRAWAL) & F.col("entry_id").isNotNull()
                         & F.col("supersedes_id").isNotNull() & (F.col("supersedes_id") != ""))
             .select(F.col("entry_id").alias("src"), F.col("supersedes_id").alias("dst"))
             .distinct().checkpoint(eager=True))
    hops = edges.select(F.col("src").alias("_mid"), F.col("dst").alias("_next"))
    reach = edges
    frontier = edges
    while True:
        step = (frontier.select("src", F.col("dst").alias("_mid")).join(hops, "_mid")
                .select("src", F.col("_next").alias("dst")).distinct())
        fresh = step.join(reach, ["src", "dst"], "left_anti").checkpoint(eager=True)
        if fresh.isEmpty():
            break
        reach = reach.unionByName(fresh).checkpoint(eager=True)
        frontier = fresh
    build_ids = rows.filter(F.col("record_type") == BUILD).select(
        F.col("entry_id").alias("dst"), F.lit(True).alias("_is_build")).distinct()
    return (reach.join(build_ids, "dst", "left")
            .groupBy(F.col("src").alias("entry_id"))
            .agg(F.count_if(F.col("src") != F.col("dst")).cast("int").alias("depth"),
                 F.max(F.col("src") == F.col("dst")).alias("in_cycle"),
                 F.max(F.coalesce("_is_build", F.lit(False))).alias("reaches_build")))


def bundle_withdrawal_rates(rows: DataFrame, builds: DataFrame) -> DataFrame:
    """Per bundle with distinct BUILD rows (NULL its own group): how many of them survive and
    which share the withdrawals removed."""
    distinct_builds = (rows.filter(F.col("record_type") == BUILD).groupBy("bundle_id")
                       .agg(F.count(F.lit(1)).alias("builds")))
    alive = builds.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("surviving"))
    joined = distinct_builds.join(alive, distinct_builds["bundle_id"].eqNullSafe(alive["bundle_id"]), "left") \
        .select(distinct_builds["bundle_id"], "builds", F.coalesce("surviving", F.lit(0)).alias("surviving"))
    return joined.select("bundle_id", "builds", "surviving",
                         (F.col("builds") - F.col("surviving")).alias("withdrawn"),
                         ((F.col("builds") - F.col("surviving")) / F.col("builds")).alias("withdrawn_share"))
