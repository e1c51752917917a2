"""Windowed request counts maintained while the request log streams in.

Both jobs run a stateful windowed aggregation in update mode: every micro-batch emits the
current counts of the windows it touched, and ``foreachBatch`` writes them to that batch's
partition of a changes table.  The result is the latest emitted row per window, so it is
complete even for windows the watermark has not closed yet, and a re-run batch only
replaces its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from buildledger.functions import requests as rq
from buildledger.operators.requests import parse_requests
from buildledger.streaming.common import write_batch

HOURLY_COLUMNS = ["window_start", "requests", "valid", "malformed", "missing_token", "missing_signature",
                  "missing_descriptor"]


def _counts(parsed: DataFrame, time_col: str, delay: str) -> DataFrame:
    e = F.col("error")
    return (parsed.withWatermark(time_col, delay)
            .groupBy(F.window(time_col, "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(e.isNull(), 1)).alias("valid"),
                 F.count(F.when(e == rq.MALFORMED_BODY, 1)).alias("malformed"),
                 F.count(F.when(e == rq.MISSING_REQUEST_TOKEN, 1)).alias("missing_token"),
                 F.count(F.when(e == rq.MISSING_SIGNATURE, 1)).alias("missing_signature"),
                 F.count(F.when(e == rq.MISSING_DESCRIPTOR, 1)).alias("missing_descriptor"))
            .select(F.col("w.start").alias("window_start"), *HOURLY_COLUMNS[1:]))


def _start(counts: DataFrame, changes_path: str, checkpoint_location: str, trigger: dict | None) -> StreamingQuery:
    def run(batch: DataFrame, stream_batch: int) -> None:
        write_batch(batch, changes_path, stream_batch)

    return (counts.writeStream.outputMode("update").foreachBatch(run)
            .option("checkpointLocation", checkpoint_location)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_hourly_counts(requests: DataFrame, changes_path: str, checkpoint_location: str,
                        trigger: dict | None = None, delay: str = "1 hour") -> StreamingQuery:
    """Requests and validation failures per UTC hour of arrival (``received_at``).

    Arrival time rises with the log, so nothing is late; the watermark only lets Spark drop
    the state of hours that are over.
    """
    return _start(_counts(parse_requests(requests), "received_at", delay), changes_path,
                  checkpoint_location, trigger)


def start_send_time_counts(requests: DataFrame, changes_path: str, checkpoint_location: str,
                           trigger: dict | None = None, delay: str = "6 hours") -> StreamingQuery:
    """Requests per UTC hour of the client's send time (``sent_at``), counting late arrivals
    while they are within ``delay`` of the newest send time seen and dropping later ones.
    Rows without a send time are not counted."""
    parsed = parse_requests(requests).filter(F.col("sent_at").isNotNull())
    return _start(_counts(parsed, "sent_at", delay), changes_path, checkpoint_location, trigger)


def read_latest_counts(spark, changes_path: str) -> DataFrame:
    """The newest emitted counts per window: the maintained result table."""
    changes = spark.read.parquet(changes_path)
    newest = F.row_number().over(Window.partitionBy("window_start").orderBy(F.col("stream_batch").desc()))
    return (changes.withColumn("_n", newest).filter(F.col("_n") == 1).select(*HOURLY_COLUMNS))
