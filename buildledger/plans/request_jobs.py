"""Jobs over the request log ``publish_requests`` (and the ledger where tokens are checked)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildledger.operators import requests as rq
from buildledger.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.parse_requests(read_table(spark, tables_dir, "publish_requests"))


def validate_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.validate_requests(_parsed(spark, tables_dir))


def canonical_descriptors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.canonical_descriptors(_parsed(spark, tables_dir))


def descriptor_conformance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.descriptor_conformance(_parsed(spark, tables_dir))


def token_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.token_replay(_parsed(spark, tables_dir), read_table(spark, tables_dir, "gateway_ledger"))


def token_attempts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.token_attempts(_parsed(spark, tables_dir), read_table(spark, tables_dir, "gateway_ledger"))


def retry_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.retry_sessions(_parsed(spark, tables_dir))


def approx_distinct_tokens_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.approx_distinct_tokens_daily(_parsed(spark, tables_dir))


def approx_arrival_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.approx_arrival_delay_quantiles(_parsed(spark, tables_dir))


def token_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.token_conflicts(_parsed(spark, tables_dir))


def hourly_request_counts_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly counts over the whole log at once (the streaming job's expected result)."""
    return rq.hourly_request_counts(_parsed(spark, tables_dir))


def signer_key_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.signer_key_activity(_parsed(spark, tables_dir), read_table(spark, tables_dir, "signing_keys"))
