"""Consecutive 1-based positions in a global sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  Instead the
rows are range-partitioned and sorted, each row takes its index inside its partition from
``monotonically_increasing_id`` (which encodes partition and offset), the frame is
checkpointed so those indices are fixed, and per-partition offsets (one row per partition,
so a bounded broadcast) are added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from buildledger.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: positions 1..n in ``order`` (which must be a total order over rows).

    The result is physically ordered by position: partitions in range order, rows sorted
    within each.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged.withColumn("_part", F.shiftright("_row_tag", 33))
              .withColumn("_local", F.col("_row_tag").bitwiseAND(F.lit(_LOW_BITS))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    # The broadcast join streams each range partition in its sorted order, so sorting within
    # partitions keeps the global order without another range shuffle.
    out = (tagged.join(F.broadcast(offsets), "_part")
           .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
           .drop("_row_tag", "_part", "_local", "_offset"))
    return out.sortWithinPartitions(name)
