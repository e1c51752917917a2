"""The gateway's admission job: admit a request log and commit accepted rows to the ledger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildledger.operators import admission
from buildledger.operators.requests import parse_requests, token_replay, with_descriptor_bytes
from buildledger.operators.signing import verify_signatures
from buildledger.session import checkpoint_root
from buildledger.sources.append_log import committed
from buildledger.sources.keys import current_certificate
from buildledger.sources.key_index import is_indexed
from buildledger.sources.ledger import LedgerConflict, ledger_commit, ledger_of_tokens, ledger_scan
from buildledger.sources.tables import read_table


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Raw request log (seq, received_at, sent_at, body, signer_key_id) to parsed rows with
    the exact descriptor bytes each signature covers."""
    return with_descriptor_bytes(parse_requests(requests))


def admit_and_commit(prepared: DataFrame, ledger_path: str, certificate: str, salt: str,
                     batch_id: int, partitions: int | None = None,
                     before_commit: Callable[[], None] | None = None) -> tuple[DataFrame, DataFrame]:
    """Admit ``prepared`` requests against the ledger table at ``ledger_path`` and append the
    accepted ones in one write tagged ``batch_id``.

    Outcomes are checkpointed before the append, because they are computed from the ledger
    that the append changes.  If another run commits one of the tokens first, the requests are
    admitted again and get its receipt.  ``before_commit`` is called once, between reading the
    ledger and writing to it.  Returns (outcomes, appended ledger rows).
    """
    spark = prepared.sparkSession
    checkpoint_root(spark)
    while True:
        versions = len(committed(spark, ledger_path))
        indexed = is_indexed(spark, ledger_path, "request_token")
        ledger = ledger_of_tokens(prepared, ledger_path) if indexed else ledger_scan(spark, ledger_path)
        outcomes = admission.admit_requests(prepared, ledger, certificate, salt, partitions).checkpoint(eager=True)
        if before_commit:
            before_commit()
            before_commit = None
        try:
            appended = ledger_commit(admission.accepted_rows(outcomes), ledger_path, batch_id)
            return outcomes.select(*admission.OUTCOME_COLUMNS), appended
        except LedgerConflict:
            if len(committed(spark, ledger_path)) == versions:
                raise


def replay_from_ledger(requests: DataFrame, ledger_path: str) -> DataFrame:
    """``token_replay`` of a raw request log, which looks its tokens up in the ledger table at ``ledger_path``.

    With an index by token (``index_ledger``) the cost depends on the requests rather than on the size of the ledger.
    """
    checkpoint_root(requests.sparkSession)
    valid = parse_requests(requests).filter(F.col("error").isNull()).select("seq", "request_token", "error").checkpoint(eager=True)
    return token_replay(valid, ledger_of_tokens(valid, ledger_path))


def signature_rejections(requests: DataFrame, certificate: str) -> DataFrame:
    """Valid requests whose signature is not trusted, with the reason and the verifier's message.

    OTHER_SIGNER points to clients on old or unknown keys, DOES_NOT_VERIFY to bytes altered
    after signing, MALFORMED_SIGNATURE to damaged or missing signatures.
    """
    valid = prepare_requests(requests).filter(F.col("error").isNull()).select("seq", "request_token", "canonical", "signature")
    return verify_signatures(valid, certificate).filter(~F.col("trusted")).select("seq", "request_token", "reason", "detail")


def signature_rejections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``signature_rejections`` of the ``signed_requests`` log, judged by the current key's certificate."""
    certificate = current_certificate(read_table(spark, tables_dir, "signing_keys"),
                                      read_table(spark, tables_dir, "key_certificates"))
    return signature_rejections(read_table(spark, tables_dir, "signed_requests"), certificate)


def copy_ledger(ledger: DataFrame, ledger_path: str) -> None:
    """Start a ledger table at ``ledger_path`` from existing ledger rows."""
    ledger.select("publication_id", "request_token", "status", "descriptor",
                  F.col("batch_id").cast("bigint"), "committed_at").write.mode("errorifexists").parquet(ledger_path)
