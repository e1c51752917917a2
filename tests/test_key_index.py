"""Lookups in tables that are stored in buckets by key."""

import pytest

from buildledger.operators.signing import sign_descriptors
from buildledger.plans.gateway_jobs import admit_and_commit, replay_from_ledger
from buildledger.sources.ledger import index_ledger, ledger_commit

SCHEMA = "name STRING, n BIGINT"


@pytest.fixture()
def never_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _operators_above_scan(plan, folder):
    """The operators between the join and the scan of ``folder`` in an explained plan."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and folder in line)
    above, depth = [], len(lines[at]) - len(lines[at].lstrip(" :+-*"))
    for line in reversed(lines[:at]):
        indent = len(line) - len(line.lstrip(" :+-*"))
        if indent < depth:
            above.append(line.strip(" :+-*"))
            depth = indent
            if "Join" in line:
                break
    return above


def test_admission_and_replay_look_up_an_indexed_ledger(spark, key_pairs, tmp_dir):
    text = '{"artifact_count":1,"bundle_id":"B","total_bytes":1}'
    signature = sign_descriptors(spark.createDataFrame([(text,)], "descriptor STRING"), key_pairs["key-new"]).first()["signature"]
    path, ledger_schema = f"{tmp_dir}/ledger", "publication_id STRING, request_token STRING, descriptor STRING"
    ledger_commit(spark.createDataFrame([("pub_1", "old", text)], ledger_schema), path, 1)
    index_ledger(spark, path, buckets=2)
    ledger_commit(spark.createDataFrame([("pub_2", "newer", text)], ledger_schema), path, 2)
    # A request log made up for the test.
    log = [(n, token, None, text, signature) for n, token in enumerate(["old", "newer", "unseen", "unseen"])]
    requests = spark.createDataFrame(log, "seq BIGINT, request_token STRING, error STRING, canonical STRING, signature STRING")
    outcomes, _ = admit_and_commit(requests, path, key_pairs["key-new"].certificate, "s", 3)
    assert [r["outcome"] for r in outcomes.orderBy("seq").collect()] == ["REPLAYED", "REPLAYED", "ACCEPTED", "REPLAYED"]
    bodies = requests.selectExpr("seq", "now() AS received_at", "now() AS sent_at", "CAST(NULL AS STRING) AS signer_key_id",
                                 "to_json(struct(request_token, signature, canonical AS descriptor)) AS body")
    replayed = replay_from_ledger(bodies, path).orderBy("seq").collect()
    assert [(r["seq"], r["request_token"]) for r in replayed] == [(0, "old"), (1, "newer"), (2, "unseen"), (3, "unseen")]
