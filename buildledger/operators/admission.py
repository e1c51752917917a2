"""Gateway admission over a request log: validate, replay, verify, accept each token once.

The one-at-a-time rule (validate, then replay a known token, then verify, then commit) is
expressed over the whole log: for valid requests whose token is not in the ledger, let
``w`` be the lowest ``seq`` among the trusted ones; ``seq = w`` is ACCEPTED, later valid
requests with that token are REPLAYED, and the rest are UNTRUSTED_SIGNATURE.  ``w`` comes
from a grouped ``min`` (map-side combined) and is joined back on the token and a salt, so a
token sent very often is never gathered into one task.  The ledger is looked up once, and
signatures are verified only for requests that it does not already answer, up to each
token's first trusted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildledger.functions.descriptors import publication_id
from buildledger.operators.signing import verify_up_to_trusted

ACCEPTED = "ACCEPTED"
REPLAYED = "REPLAYED"
UNTRUSTED_SIGNATURE = "UNTRUSTED_SIGNATURE"
TOKEN_PARTS = 16  # tasks over which one token's requests are spread
OUTCOME_COLUMNS = ["seq", "request_token", "outcome", "publication_id", "status"]


class RepeatedSequence(RuntimeError):
    """Two requests share a ``seq``, so arrival order is undefined."""


def require_unique_seq(requests: DataFrame) -> None:
    if not requests.groupBy("seq").count().filter(F.col("count") > 1).isEmpty():
        raise RepeatedSequence("request seq values must be unique")


def with_held_ids(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``held_id``: the publication id that the ledger holds for the request's token."""
    held = ledger.select("request_token", F.col("publication_id").alias("held_id"))
    return requests.join(held, "request_token", "left")


def unanswered_valid(requests: DataFrame) -> DataFrame:
    """Valid requests whose token the ledger does not hold: the only ones to verify."""
    return requests.filter(F.col("error").isNull() & F.col("held_id").isNull())


def token_part() -> F.Column:
    """One of ``TOKEN_PARTS`` numbers, by ``seq``: spreads a token's requests over so many tasks."""
    return F.pmod(F.xxhash64("seq"), F.lit(TOKEN_PARTS)).cast("int")


def join_by_token(requests: DataFrame, per_token: DataFrame) -> DataFrame:
    """Add the columns of ``per_token`` (one row a token), without gathering a frequent token's requests in one task."""
    copies = per_token.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(TOKEN_PARTS - 1))))
    return requests.withColumn("_part", token_part()).join(copies, ["request_token", "_part"], "left")


def outcomes_by_first_trusted(requests: DataFrame, salt: str) -> DataFrame:
    """The outcome of each request, given what is known of its token.

    ``requests``: seq, request_token, error, canonical, ``held_id`` (the id that was stored before) and
    ``first_trusted`` (the lowest ``seq`` among its trusted requests).  Output: the outcome columns plus
    ``descriptor`` (the bytes to store for an accepted request).
    """
    valid = F.col("error").isNull()
    outcome = (F.when(~valid, F.col("error"))
               .when(F.col("held_id").isNotNull() | (F.col("seq") > F.col("first_trusted")), F.lit(REPLAYED))
               .when(F.col("seq") == F.col("first_trusted"), F.lit(ACCEPTED))
               .otherwise(F.lit(UNTRUSTED_SIGNATURE)))
    minted = F.when(F.col("seq") >= F.col("first_trusted"), publication_id(salt, F.col("request_token")))
    return requests.select(
        "seq", "request_token", outcome.alias("outcome"),
        F.when(valid, F.coalesce("held_id", minted)).alias("publication_id"),
        F.when(outcome.isin(ACCEPTED, REPLAYED), F.lit("PUBLISHED")).alias("status"),
        F.when(valid, F.col("canonical")).alias("descriptor"))


def admission_outcomes(requests: DataFrame, checked: DataFrame, salt: str) -> DataFrame:
    """Outcomes given whether each unanswered valid request is ``trusted``.

    ``requests``: seq, request_token, error, canonical, held_id.  ``checked``: seq, request_token
    and trusted of the requests of ``unanswered_valid``; those behind a token's first trusted one may be missing.
    For the output see ``outcomes_by_first_trusted``.
    """
    first_trusted = checked.filter("trusted").groupBy("request_token").agg(F.min("seq").alias("first_trusted"))
    return outcomes_by_first_trusted(join_by_token(requests, first_trusted), salt)


def admit_requests(requests: DataFrame, ledger: DataFrame, certificate: str, salt: str,
                   partitions: int | None = None) -> DataFrame:
    """One outcome per request; see the module docstring for the rule.

    ``requests`` needs seq, request_token, error, canonical and signature (the columns of
    ``parse_requests`` with ``with_descriptor_bytes``).
    """
    # Parsed and looked up once: every later step reads these columns from the checkpoint.
    requests = with_held_ids(requests.select("seq", "request_token", "error", "canonical", "signature"),
                             ledger).checkpoint(eager=True)
    require_unique_seq(requests)
    checked = verify_up_to_trusted(unanswered_valid(requests), certificate, partitions)
    return admission_outcomes(requests, checked, salt)


def accepted_rows(outcomes: DataFrame) -> DataFrame:
    """The publications to append to the ledger: one per ACCEPTED request."""
    return outcomes.filter(F.col("outcome") == ACCEPTED).select("publication_id", "request_token", "descriptor")


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Requests and distinct non-NULL tokens per outcome."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"),
                                           F.countDistinct("request_token").alias("tokens"))
