"""Jobs over the gateway's request log: validation, replay, attempts and descriptors.

Bodies are parsed into Variants in the JVM, which also writes the canonical text of common
descriptors; the others go through Python, as their distinct texts within an Arrow batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from buildledger.functions import requests as rq
from buildledger.functions.canonical import canonical_variant_json, is_canonical_json
from buildledger.functions.manifest import utc_day
from buildledger.operators.sessions import gap_sessions
from buildledger.session import ensure_conf

RETRY_GAP_MICROS = 10 * 60 * 1_000_000  # a gap of more than 10 minutes starts a new session


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request with its typed fields, validation error and descriptor bytes.

    Columns: seq, those of received_at, sent_at and signer_key_id that the log has, request_token, signature, error,
    descriptor_kind, descriptor_text (a string descriptor's value) and descriptor_json
    (any other descriptor, as JSON text for canonicalisation).
    """
    ensure_conf(requests.sparkSession)
    body = rq.parse_body(F.col("body"))
    logged = ["seq"] + [c for c in ("received_at", "sent_at", "signer_key_id") if c in requests.columns]
    parsed = requests.select(*logged, body.alias("_v"))
    # Fields of a non-object body (an array, a number) are absent; try_variant_get gives
    # SQL NULL for them.
    token = rq.field(F.col("_v"), "request_token")
    signature = rq.field(F.col("_v"), "signature")
    descriptor = rq.field(F.col("_v"), "descriptor")
    fields = parsed.select(
        *logged, "_v",
        rq.string_value(token).alias("request_token"),
        rq.string_value(signature).alias("signature"),
        descriptor.alias("_d"))
    error = rq.validation_error(F.col("_v"), F.col("request_token"), F.col("signature"), F.col("_d"))
    # As the only item of a list: Spark moves filters before plain columns and would parse a body again for
    # each mention of a field in them, but it leaves them behind ``inline``.
    checked = fields.select(*logged, F.inline(F.array(F.struct("request_token", "signature", error.alias("error"), "_d"))))
    kind = rq.json_kind(F.col("_d"))
    return checked.select(
        *logged, "request_token", "signature", "error",
        kind.alias("descriptor_kind"),
        F.when(kind == "string", rq.string_value(F.col("_d"))).alias("descriptor_text"),
        F.when(kind.isNotNull() & (kind != "string") & (kind != "null"), F.to_json(F.col("_d"))).alias("descriptor_json"))


def with_descriptor_bytes(parsed: DataFrame) -> DataFrame:
    """Add ``canonical``: the exact text a signature covers (string verbatim, else canonical)."""
    return parsed.withColumn(
        "canonical", F.coalesce(F.col("descriptor_text"), canonical_variant_json(F.col("descriptor_json"))))


def validate_requests(parsed: DataFrame) -> DataFrame:
    return parsed.select("seq", "request_token", "error")


def canonical_descriptors(parsed: DataFrame) -> DataFrame:
    """Signed bytes for every object body with a non-null descriptor."""
    present = parsed.filter(F.col("descriptor_kind").isNotNull() & (F.col("descriptor_kind") != "null"))
    return with_descriptor_bytes(present).select("seq", "canonical")


def descriptor_conformance(parsed: DataFrame) -> DataFrame:
    """Kind, parse status, canonical form and required fields of each valid descriptor."""
    valid = parsed.filter(F.col("error").isNull())
    examined = F.when(F.col("descriptor_kind") == "string", rq.parse_body(F.col("descriptor_text"))) \
        .otherwise(rq.parse_body(F.col("descriptor_json")))
    checked = valid.withColumn("_x", examined)
    x = F.col("_x")
    has_fields = (F.coalesce(rq.json_kind(x) == "object", F.lit(False))
                  & rq.string_value(rq.field(x, "bundle_id")).isNotNull()
                  & _integral_or_big(rq.field(x, "artifact_count"))
                  & _integral_or_big(rq.field(x, "total_bytes")))
    return checked.select(
        "seq", F.col("descriptor_kind").alias("kind"),
        F.when(F.col("descriptor_kind") == "string", x.isNotNull()).otherwise(F.lit(True)).alias("parses"),
        F.when(F.col("descriptor_kind") == "string", is_canonical_json(F.col("descriptor_text"))).alias("canonical"),
        F.coalesce(has_fields, F.lit(False)).alias("has_fields"))


def _integral_or_big(value):
    """True for a JSON number with no fractional part (any magnitude)."""
    as_double = F.try_variant_get(value, "$", "double")
    return F.coalesce((rq.json_kind(value) == "number") & (as_double == F.rint(as_double)), F.lit(False))


def token_replay(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Valid requests whose token the ledger holds, with the original receipt."""
    valid = parsed.filter(F.col("error").isNull()).select("seq", "request_token")
    held = ledger.select("request_token", "publication_id", "status")
    return valid.join(held, "request_token").select("seq", "request_token", "publication_id", "status")


def _tokened(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("request_token").isNotNull() & (F.col("request_token") != ""))


def token_attempts(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per token: attempts, valid attempts, seq and arrival range, and ledger presence.

    A plain aggregate with map-side combining, so a token sent very often is summed in
    parallel rather than gathered into one task.
    """
    per_token = _tokened(parsed).groupBy("request_token").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("error").isNull(), 1)).alias("valid_attempts"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    held = ledger.select("request_token", F.lit(True).alias("in_ledger")).distinct()
    return (per_token.join(held, "request_token", "left")
            .withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False))))


def retry_sessions(parsed: DataFrame, gap_micros: int = RETRY_GAP_MICROS) -> DataFrame:
    """Each token's submissions split into sessions by quiet gaps of more than 10 minutes.

    Sessions are numbered by ``gap_sessions``, which keeps a very frequent token spread over
    many tasks, then aggregated per (token, session).
    """
    attempts = _tokened(parsed).select("request_token", "received_at", "seq")
    numbered = gap_sessions(attempts, "request_token", "received_at", "seq", gap_micros)
    sessions = numbered.groupBy("request_token", "session_no").agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
        F.count(F.lit(1)).alias("attempts"), F.min("seq").alias("first_seq"))
    return sessions.select("request_token", "session_start", "session_end", "attempts", "first_seq")


def approx_distinct_tokens_daily(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per UTC day of arrival."""
    return (_tokened(parsed).groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.approx_count_distinct("request_token", rsd).cast("double").alias("distinct_tokens")))


def approx_arrival_delay_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of arrival: exact count and approximate median / 99th percentile delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    timed = parsed.filter(F.col("sent_at").isNotNull()).select(
        utc_day(F.col("received_at")).alias("day"), delay.alias("delay"))
    agg = timed.groupBy("day").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("delay", [0.5, 0.99], accuracy).alias("_q"))
    return agg.select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def token_conflicts(parsed: DataFrame) -> DataFrame:
    """Tokens whose valid requests carry more than one distinct descriptor text."""
    valid = with_descriptor_bytes(parsed.filter(F.col("error").isNull()))
    return (valid.groupBy("request_token")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("canonical").alias("descriptors"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .filter(F.col("descriptors") > 1))


def hourly_request_counts(parsed: DataFrame) -> DataFrame:
    """Requests and validation failures per UTC clock hour of arrival."""
    e = F.col("error")
    return (parsed.groupBy(F.window("received_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(e.isNull(), 1)).alias("valid"),
                 F.count(F.when(e == rq.MALFORMED_BODY, 1)).alias("malformed"),
                 F.count(F.when(e == rq.MISSING_REQUEST_TOKEN, 1)).alias("missing_token"),
                 F.count(F.when(e == rq.MISSING_SIGNATURE, 1)).alias("missing_signature"),
                 F.count(F.when(e == rq.MISSING_DESCRIPTOR, 1)).alias("missing_descriptor"))
            .select(F.col("w.start").alias("window_start"), "requests", "valid", "malformed",
                    "missing_token", "missing_signature", "missing_descriptor"))


def signer_key_activity(parsed: DataFrame, keys: DataFrame) -> DataFrame:
    """Per signing key named by clients: requests, valid requests, first and last arrival,
    and the key's status, so that clients still signing with revoked or unknown keys show."""
    per_key = (parsed.filter(F.col("signer_key_id").isNotNull()).groupBy("signer_key_id")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count(F.when(F.col("error").isNull(), 1)).alias("valid_requests"),
                    F.min("received_at").alias("first_received_at"),
                    F.max("received_at").alias("last_received_at")))
    status = keys.select(F.col("key_id").alias("signer_key_id"), F.col("status").alias("key_status"))
    return (per_key.join(status, "signer_key_id", "left")
            .withColumn("is_current", F.coalesce(F.col("key_status") == "current", F.lit(False))))
