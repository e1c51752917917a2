"""Delivery from the executors through a transport, and the checks on gateway responses."""

import json
import sys

from pyspark import cloudpickle

from buildledger.operators.delivery import deliver, validate_responses

# The fake transport runs in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoGateway:
    """In-process transport made up for the test: answers every request with a receipt,
    except token 'refuse' (HTTP 400) and token 'liar' (echoes another token)."""

    def submit(self, descriptor, signature, request_token):
        if request_token == "refuse":
            return 400, json.dumps({"error": "UNTRUSTED_SIGNATURE", "message": "no"})
        token = "other" if request_token == "liar" else request_token
        return 200, json.dumps({"publication_id": "pub_" + request_token, "request_token": token,
                                "status": "PUBLISHED"})


def test_deliver_submits_each_row_once_and_checks_responses(spark):
    rows = [(f"B{i}", "{}", "sig", f"t{i}") for i in range(40)] + [("BX", "{}", "sig", "refuse"),
                                                                    ("BY", "{}", "sig", "liar")]
    signed = spark.createDataFrame(rows, "bundle_id STRING, descriptor STRING, signature STRING, request_token STRING")
    responses = deliver(signed, EchoGateway, partitions=4)
    got = {r["bundle_id"]: (r["valid"], r["failure"], r["publication_id"])
           for r in validate_responses(responses).collect()}
    assert len(got) == 42
    assert got["B7"] == (True, None, "pub_t7")
    assert got["BX"] == (False, "CALL_FAILED", None)
    assert got["BY"] == (False, "TOKEN_MISMATCH", "pub_liar")


def test_response_checks_in_order(spark):
    schema = "request_token STRING, http_status INT, response STRING"
    rows = [("t", 200, '{"publication_id":5,"request_token":"t","status":"PUBLISHED"}'),
            ("t", 200, '{"publication_id":"p","request_token":"t","status":"PENDING"}'),
            ("t", 200, "not json"),
            ("t", 500, '{"publication_id":"p","request_token":"t","status":"PUBLISHED"}'),
            ("t", 201, '{"status":"PUBLISHED","request_token":"t","publication_id":"p"}')]
    got = [r["failure"] for r in validate_responses(spark.createDataFrame(rows, schema)).collect()]
    assert got == ["BAD_PUBLICATION_ID", "NOT_PUBLISHED", "BAD_PUBLICATION_ID", "CALL_FAILED", None]
