"""Manifest tables that tests build from a few rows."""

MANIFEST_SCHEMA = ("entry_id STRING, bundle_id STRING, component_id STRING, version STRING, size_bytes STRING, "
                   "record_type STRING, supersedes_id STRING, recorded_at STRING")


def manifest_rows(spark, rows):
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
