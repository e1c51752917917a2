"""Stored gateway responses are checked one by one."""

import json

from buildledger.plans.receipt_jobs import gateway_response_checks_job


def expected_failure(row):
    if row.http_status is None or not 200 <= row.http_status <= 299:
        return "CALL_FAILED"
    try:
        doc = json.loads(row.body)
    except (TypeError, ValueError):
        doc = None
    doc = doc if isinstance(doc, dict) else {}
    if not isinstance(doc.get("publication_id"), str):
        return "BAD_PUBLICATION_ID"
    if doc.get("request_token") != row.sent_token:
        return "TOKEN_MISMATCH"
    return None if doc.get("status") == "PUBLISHED" else "NOT_PUBLISHED"


def test_stored_responses_equal_a_plain_check(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/gateway_responses.parquet").collect()
    found = {r.response_id: (r.failure, r.valid) for r in gateway_response_checks_job(spark, f"{data_root}/sf0.01").collect()}
    assert found == {r.response_id: (expected_failure(r), expected_failure(r) is None) for r in rows}
    assert len({failure for failure, _ in found.values()}) > 3
