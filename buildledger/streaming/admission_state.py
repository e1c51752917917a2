"""Continuous gateway admission with the token index in Spark's state store.

Each micro-batch takes two steps.  First the signatures of its valid requests are verified, by token and part of a
token, which leaves one row for each: the first trusted request, if any.  Then a streaming aggregate brings these rows
to the token's state: since when it is published, and with which id.  The state is seeded from the ledger when the query
first starts, kept for ever (tokens never expire), and restored with the query checkpoint after a restart or for a re-run
batch.  A token that makes up much of a batch is thus verified by many tasks, and only a few small rows of it reach the
task that holds its state.  A batch costs in proportion to its own requests: the ledger is read once, for the first batch.

What the state decides is joined back to the batch's requests, with the outcomes of ``operators.admission``.
Accepted rows are appended to the ledger once per batch, tagged with the batch id; a re-run batch finds its own
rows there and appends nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from buildledger.functions.descriptors import publication_id
from buildledger.operators import admission
from buildledger.operators.signing import verify_bytes
from buildledger.plans.gateway_jobs import prepare_requests
from buildledger.sources.ledger import ledger_commit, ledger_scan
from buildledger.sources.tables import path_exists, read_marker, write_marker
from buildledger.streaming.common import stable_origin, write_batch

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FIRST_SCHEMA = "request_token STRING, seq BIGINT, trusted BOOLEAN"
KNOWN_SCHEMA = "request_token STRING, publication_id STRING"


def first_trusted_requests(valid: DataFrame, certificate: str) -> DataFrame:
    """The first trusted request of each token, in parts: a row for each token in each chunk of rows that a task reads.

    ``valid``: seq, request_token, canonical, signature.  A chunk without a trusted request of the token gives one of
    its others, with ``trusted`` false.  In a chunk, no signature is verified after the token's first trusted one.
    """
    def find(chunks):
        for chunk in chunks:
            first: dict[str, tuple[int, bool]] = {}
            rows = chunk.sort_values("seq")
            for token, seq, canonical, signature in zip(rows["request_token"], rows["seq"], rows["canonical"], rows["signature"]):
                if not first.get(token, (seq, False))[1]:
                    complete = isinstance(signature, str) and isinstance(canonical, str)
                    first[token] = seq, complete and bool(verify_bytes(canonical.encode("utf-8"), signature, certificate)[0])
            yield pd.DataFrame([(token, *found) for token, found in first.items()], columns=["request_token", "seq", "trusted"])

    # A set number of tasks, as verifying takes far longer than the size of the rows suggests.
    tasks = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = valid.repartition(tasks, "request_token", admission.token_part())
    return spread.select("request_token", "seq", "canonical", "signature").mapInPandas(find, FIRST_SCHEMA)


def known_tokens(ledger: DataFrame, path: str) -> DataFrame:
    """The tokens and publication ids that ``ledger`` holds when this is first called for ``path``, as a stream of one batch."""
    spark = ledger.sparkSession
    if not path_exists(spark, path):
        folder = f"{path}_{uuid.uuid4().hex}"
        ledger.select("request_token", "publication_id").write.parquet(folder)
        write_marker(spark, path, folder)
    return spark.readStream.schema(KNOWN_SCHEMA).parquet(read_marker(spark, path))


def decide_tokens(found: DataFrame, known: DataFrame, salt: str) -> DataFrame:
    """What each token of a batch had before (``held_id``), or else its first trusted request (``first_trusted``).

    ``found``: rows of ``first_trusted_requests``.  ``known``: those of ``known_tokens``.  A token's state is when it was
    published first and last, by the times of batches, its first id and its lowest trusted ``seq``.  A batch keeps its time
    when it runs again.  If no other time than the batch's own is found, the token is new, and so is all of its state.
    """
    now = F.current_timestamp()
    minted = F.struct(now.alias("since"), publication_id(salt, F.col("request_token")).alias("id"))
    stored = F.struct(F.timestamp_seconds(F.lit(0)).alias("since"), F.col("publication_id").alias("id"))
    published = (found.select("request_token", F.when(F.col("trusted"), F.col("seq")).alias("seq"),
                              F.when(F.col("trusted"), minted).alias("publication"))
                 .unionByName(known.select("request_token", stored.alias("publication")), allowMissingColumns=True))
    tokens = published.groupBy("request_token").agg(
        F.min("publication").alias("first"), F.max("publication.since").alias("last"), F.min("seq").alias("first_trusted"))
    held = (F.col("first.since") != now) | (F.col("last") != now)
    return tokens.select("request_token", F.when(held, F.col("first.id")).alias("held_id"),
                         F.when(held, None).otherwise(F.col("first_trusted")).alias("first_trusted"))


def start_stateful_admission(requests: DataFrame, ledger_path: str, outcomes_path: str, certificate: str,
                             salt: str, checkpoint_location: str, trigger: dict | None = None,
                             prepare: Callable[[DataFrame], DataFrame] = prepare_requests) -> StreamingQuery:
    """Start admitting a streaming request log with the token index in the state store."""
    spark = requests.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ledger = ledger_scan(spark, ledger_path)
    origin = stable_origin(spark, f"{checkpoint_location.rstrip('/')}_origin",
                           lambda: (ledger.agg(F.max("batch_id")).first()[0] or 0) + 1)
    prepared = prepare(requests).select("seq", "request_token", "error", "canonical", "signature")
    known = known_tokens(ledger.filter(F.col("batch_id").isNull() | (F.col("batch_id") < origin)),
                         f"{checkpoint_location.rstrip('/')}_known")
    decisions = decide_tokens(first_trusted_requests(prepared.filter(F.col("error").isNull()), certificate), known, salt)
    # Both travel in one stream; decisions are the rows without a seq.
    together = prepared.drop("signature").unionByName(decisions, allowMissingColumns=True)

    def run(batch: DataFrame, stream_batch: int) -> None:
        ledger_batch = origin + stream_batch
        rows = batch.checkpoint(eager=True)
        decided = rows.filter(F.col("seq").isNull()).select("request_token", "held_id", "first_trusted")
        received = rows.filter(F.col("seq").isNotNull()).select("seq", "request_token", "error", "canonical")
        done = admission.outcomes_by_first_trusted(admission.join_by_token(received, decided), salt).checkpoint(eager=True)
        mine = ledger_scan(spark, ledger_path).filter(F.col("batch_id") == ledger_batch)
        # A run that was stopped may have appended some of the batch's rows already.
        accepted = admission.accepted_rows(done).join(mine.select("request_token"), "request_token", "left_anti")
        if not accepted.isEmpty():
            ledger_commit(accepted, ledger_path, ledger_batch, check_stored=False)
        write_batch(done.select(*admission.OUTCOME_COLUMNS), outcomes_path, stream_batch)

    writer = together.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint_location)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
