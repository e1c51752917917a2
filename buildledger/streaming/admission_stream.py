"""Continuous gateway admission over a request stream.

Each micro-batch is admitted against the ledger as it stands before that batch, its
accepted rows are appended to the ledger once (tagged with the admission batch id), and its
outcomes are written to the outcome table's partition for that batch.  Tokens never expire:
the ledger is the state, so a token accepted in any earlier batch is replayed forever,
across restarts.  A batch that runs again ignores its own earlier ledger rows, reproduces
its outcomes and appends nothing.  No watermark is used, because tokens never expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from buildledger.operators import admission
from buildledger.plans.gateway_jobs import prepare_requests
from buildledger.sources.ledger import ledger_commit, ledger_scan
from buildledger.streaming.common import stable_origin, write_batch


def admit_batch(batch: DataFrame, stream_batch: int, ledger_path: str, outcomes_path: str,
                certificate: str, salt: str, batch_origin: int,
                prepare: Callable[[DataFrame], DataFrame] = prepare_requests) -> None:
    """Admit one micro-batch; safe to call again with the same ``stream_batch``."""
    spark = batch.sparkSession
    ledger_batch = batch_origin + stream_batch
    ledger_all = ledger_scan(spark, ledger_path)
    prepared = (prepare(batch).select("seq", "request_token", "error", "canonical", "signature")
                .checkpoint(eager=True))
    # Only ledger rows of this batch's tokens matter: a semi-join against the batch's distinct
    # tokens (small, so the planner can broadcast it) reads the ledger once without shuffling it.
    prior = (ledger_all.filter(F.col("batch_id") != ledger_batch)
             .join(prepared.select("request_token").distinct(), "request_token", "left_semi"))
    outcomes = admission.admit_requests(prepared, prior, certificate, salt).checkpoint(eager=True)
    if ledger_all.filter(F.col("batch_id") == ledger_batch).isEmpty():
        accepted = admission.accepted_rows(outcomes)
        if not accepted.isEmpty():
            ledger_commit(accepted, ledger_path, ledger_batch)
    write_batch(outcomes.select(*admission.OUTCOME_COLUMNS), outcomes_path, stream_batch)


def start_admission_stream(requests: DataFrame, ledger_path: str, outcomes_path: str, certificate: str,
                           salt: str, checkpoint_location: str, trigger: dict | None = None,
                           prepare: Callable[[DataFrame], DataFrame] = prepare_requests) -> StreamingQuery:
    """Start admitting a streaming request log (raw request columns).

    Ledger batch ids continue after the highest id in the ledger when the query first
    started; that origin is kept beside the checkpoint so restarts number batches the same.
    """
    spark = requests.sparkSession
    origin = stable_origin(
        spark, f"{checkpoint_location.rstrip('/')}_origin",
        lambda: (ledger_scan(spark, ledger_path).agg(F.max("batch_id")).first()[0] or 0) + 1)

    def run(batch: DataFrame, stream_batch: int) -> None:
        admit_batch(batch, stream_batch, ledger_path, outcomes_path, certificate, salt, origin, prepare)

    writer = requests.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_location)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_outcomes(spark, outcomes_path: str) -> DataFrame:
    return spark.read.parquet(outcomes_path).select(*admission.OUTCOME_COLUMNS)
