"""Shared pieces of the streaming jobs: idempotent per-batch writes and batch numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildledger.sources.tables import path_exists, read_marker, write_marker


def write_batch(df: DataFrame, path: str, batch_id: int, column: str = "stream_batch",
                leading: list[str] | None = None) -> None:
    """Write ``df`` as the partition ``column=batch_id`` of the table at ``path``,
    replacing that partition if the batch runs again.  ``leading`` names partition columns
    already in ``df`` that come before the batch column (for pruning by key)."""
    (df.withColumn(column, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*(leading or []), column).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str, column: str = "stream_batch") -> DataFrame:
    """All batch partitions of a per-batch table (empty when nothing was written yet).
    ``schema`` lists the data columns and any leading partition columns."""
    full = f"{schema}, {column} BIGINT"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def stable_origin(spark: SparkSession, marker_path: str, compute) -> int:
    """A number fixed at the first start of a query and read back on every restart."""
    if path_exists(spark, marker_path):
        return int(read_marker(spark, marker_path))
    origin = int(compute())
    write_marker(spark, marker_path, str(origin))
    return origin
