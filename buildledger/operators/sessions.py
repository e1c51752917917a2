"""Gap-based sessions per key that stay parallel when one key holds a large share of rows.

A session window grouped by key sends every row of a key to one task.  Instead:

1. rows are range-partitioned on (key, time, seq), so a very frequent key is spread over
   many partitions, each sorted, and the partitioning is fixed by a checkpoint;
2. within each (partition, key) group a row starts a session when it comes more than
   ``gap`` after the previous row (a window over that group, bounded by partition size);
3. a summary with one row per (partition, key) — first and last time, local starts —
   links each group to the previous partition holding the same key (a window over the
   summary, which has at most one row per partition for any key), giving whether the
   group's first row starts a session and the session number the group begins from;
4. sessions are then aggregated by (key, session number) with map-side partial
   aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from buildledger.session import checkpoint_root


def gap_sessions(df: DataFrame, key: str, ts: str, seq: str, gap_micros: int) -> DataFrame:
    """Add ``session_no`` (1-based within ``key``): a new session starts when a row comes
    more than ``gap_micros`` after the previous row of the same key (ordered by ts, seq)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = (df.repartitionByRange(parts, F.col(key), F.col(ts), F.col(seq))
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_us", F.unix_micros(F.col(ts)))
              .checkpoint(eager=True))
    local = Window.partitionBy("_part", key).orderBy("_us", seq)
    prev = F.lag("_us").over(local)
    rows = (tagged.withColumn("_first", prev.isNull())
            .withColumn("_start", F.coalesce((F.col("_us") - prev) > gap_micros, F.lit(False))))
    summary = rows.groupBy("_part", key).agg(
        F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us"),
        F.count(F.when(F.col("_start"), 1)).alias("_local_starts"))
    across = Window.partitionBy(key).orderBy("_part")
    prev_last = F.lag("_last_us").over(across)
    summary = summary.withColumn(
        "_first_starts", prev_last.isNull() | ((F.col("_first_us") - prev_last) > gap_micros))
    summary = summary.withColumn(
        "_base", F.coalesce(F.sum(F.col("_local_starts") + F.col("_first_starts").cast("long"))
                            .over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = rows.join(summary.select("_part", key, "_first_starts", "_base"), ["_part", key])
    starts = F.when(F.col("_first"), F.col("_first_starts")).otherwise(F.col("_start")).cast("long")
    numbered = joined.withColumn(
        "session_no", F.col("_base") + F.sum(starts).over(local.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.drop("_part", "_us", "_first", "_start", "_first_starts", "_base")
