"""Delivery of signed descriptors to a gateway from the executors, and response checks.

``deliver`` is a partition-parallel sink: each task builds one client from the supplied
factory and submits its rows in order.  It is at-least-once (a retried task submits again),
which is safe because the gateway replays a known request token.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from buildledger.functions.requests import parse_body
from buildledger.session import ensure_conf


class Transport(Protocol):
    def submit(self, descriptor: str, signature: str, request_token: str) -> tuple[int, str]:
        """Send one request; return (HTTP status code, response body text)."""


class HttpTransport:
    """POSTs ``{descriptor, signature, request_token}`` as JSON to a gateway URL."""

    def __init__(self, url: str, timeout: float = 30.0):
        self.url, self.timeout = url, timeout

    def submit(self, descriptor, signature, request_token):
        import urllib.error
        import urllib.request
        body = json.dumps({"descriptor": descriptor, "signature": signature,
                           "request_token": request_token}).encode("utf-8")
        req = urllib.request.Request(self.url, data=body, headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


RESPONSE_FIELDS = [T.StructField("http_status", T.IntegerType()),
                   T.StructField("response", T.StringType())]


def deliver(signed: DataFrame, transport_factory: Callable[[], Transport],
            partitions: int | None = None) -> DataFrame:
    """Submit each row's descriptor, signature and request_token; add the raw response."""
    ensure_conf(signed.sparkSession)
    schema = T.StructType(signed.schema.fields + RESPONSE_FIELDS)

    def submit_batches(batches):
        client = transport_factory()
        for pdf in batches:
            results = [client.submit(d, s, t) for d, s, t in
                       zip(pdf["descriptor"], pdf["signature"], pdf["request_token"])]
            pdf["http_status"] = pd.Series([r[0] for r in results], index=pdf.index, dtype="Int32")
            pdf["response"] = pd.Series([r[1] for r in results], index=pdf.index, dtype=object)
            yield pdf

    n = partitions or max(1, signed.sparkSession.sparkContext.defaultParallelism)
    return signed.repartition(n).mapInPandas(submit_batches, schema)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``valid`` and ``failure``: the call succeeded, the id is text, the token echoes
    the one sent and the status is PUBLISHED; otherwise the first failed check."""
    doc = parse_body(F.col("response"))

    def kind_of(path: str):
        return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))

    pid = F.when(kind_of("$.publication_id") == "STRING", F.variant_get(doc, "$.publication_id", "string"))
    token = F.when(kind_of("$.request_token") == "STRING", F.variant_get(doc, "$.request_token", "string"))
    status = F.when(kind_of("$.status") == "STRING", F.variant_get(doc, "$.status", "string"))
    out = responses.withColumns({"publication_id": pid, "receipt_token": token, "receipt_status": status})
    failure = (F.when(~F.coalesce(F.col("http_status").between(200, 299), F.lit(False)), F.lit("CALL_FAILED"))
               .when(F.col("publication_id").isNull(), F.lit("BAD_PUBLICATION_ID"))
               .when(~F.coalesce(F.col("receipt_token") == F.col("request_token"), F.lit(False)), F.lit("TOKEN_MISMATCH"))
               .when(~F.coalesce(F.col("receipt_status") == "PUBLISHED", F.lit(False)), F.lit("NOT_PUBLISHED")))
    return out.withColumn("failure", failure).withColumn("valid", F.col("failure").isNull())
