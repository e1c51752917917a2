"""Copies of growing tables in buckets by a key, so that lookups by it don't shuffle what is stored.

A lookup sends its few keys to the buckets.  Rows appended after the copy was made are looked up in the appends
themselves, so a copy never has to be up to date to give right answers; making a new one only keeps that rest small.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from buildledger.sources.append_log import committed, create_once, read_appended
from buildledger.sources.tables import list_names, read_marker

BUCKETS = 64


def _bucketed(spark: SparkSession, folder: str, schema: str, key: str, buckets: int) -> str:
    """The name of a catalog entry for the bucketed files in ``folder``, which Spark needs to know of their buckets."""
    name = "by_key_" + hashlib.sha256(folder.encode("utf-8")).hexdigest()[:24]
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def index_by_key(spark: SparkSession, path: str, schema: str, key: str, buckets: int = BUCKETS) -> int:
    """Copy the appended table at ``path`` into ``buckets`` buckets by ``key``; returns how many appends it covers.

    Choose ``buckets`` so that one of them suits one task; ``key`` should be all but unique.  If another writer
    finishes a copy of the same appends first, that one is used.
    """
    path = path.rstrip("/")
    appends = len(committed(spark, path))
    folder = f"_{uuid.uuid4().hex}"
    rows = read_appended(spark, path, schema, until=appends)
    rows.repartition(buckets, key).write.insertInto(_bucketed(spark, f"{path}/_by_{key}/{folder}", schema, key, buckets))
    create_once(spark, f"{path}/_by_{key}/{appends:012}", json.dumps({"folder": folder, "buckets": buckets}))
    return appends


def is_indexed(spark: SparkSession, path: str, key: str) -> bool:
    return any(n.isdigit() for n in list_names(spark, f"{path.rstrip('/')}/_by_{key}"))


def rows_of_keys(keys: DataFrame, path: str, schema: str, key: str) -> DataFrame:
    """The rows of the appended table at ``path`` whose ``key`` is among those of ``keys`` (repeats and NULLs don't matter).

    Without a copy by that key the whole table is searched.
    """
    spark, path = keys.sparkSession, path.rstrip("/")
    wanted = keys.select(key).distinct()
    copies = [n for n in list_names(spark, f"{path}/_by_{key}") if n.isdigit()]
    if not copies:
        return read_appended(spark, path, schema).join(wanted, key, "left_semi")
    latest = max(copies)
    copy = json.loads(read_marker(spark, f"{path}/_by_{key}/{latest}"))
    stored = spark.table(_bucketed(spark, f"{path}/_by_{key}/{copy['folder']}", schema, key, copy["buckets"]))
    since = read_appended(spark, path, schema, since=int(latest))
    return (stored.join(wanted.repartition(copy["buckets"], key), key, "left_semi")
            .unionByName(since.join(wanted, key, "left_semi")))
