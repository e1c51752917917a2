"""Signing and verification with throwaway keys, and admission order."""

import json
import subprocess

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from buildledger.operators import admission
from buildledger.operators.signing import sign_descriptors, verify_bytes, verify_signatures, verify_up_to_trusted

DESC = '{"artifact_count":1,"bundle_id":"B-1","total_bytes":2}'


def test_current_signature_verifies_others_do_not(spark, key_pairs):
    df = spark.createDataFrame([(DESC,)], "descriptor STRING")
    new = sign_descriptors(df, key_pairs["key-new"]).first()
    old = sign_descriptors(df, key_pairs["key-old"]).first()
    assert new["key_id"] == "key-new" and new["signature"].startswith("-----BEGIN CMS-----")
    cert = key_pairs["key-new"].certificate
    assert verify_bytes(DESC.encode(), new["signature"], cert)[0]
    assert not verify_bytes(DESC.encode(), old["signature"], cert)[0]
    assert not verify_bytes((DESC + "\n").encode(), new["signature"], cert)[0]
    assert not verify_bytes(DESC.encode(), "-----BEGIN CMS-----\nAAAA\n-----END CMS-----\n", cert)[0]
    assert not verify_bytes(DESC.encode(), "not-a-signature", cert)[0]


def test_foreign_signer_is_not_trusted(spark, key_pairs):
    df = spark.createDataFrame([(DESC,)], "descriptor STRING")
    foreign = sign_descriptors(df, key_pairs["key-foreign"]).first()["signature"]
    assert not verify_bytes(DESC.encode(), foreign, key_pairs["key-new"].certificate)[0]


def _requests(spark, rows):
    return spark.createDataFrame(rows, "seq BIGINT, request_token STRING, error STRING, canonical STRING, signature STRING")


def test_revoked_current_revoked_is_rejected_accepted_replayed(spark, key_pairs):
    df = spark.createDataFrame([(DESC,)], "descriptor STRING")
    good = sign_descriptors(df, key_pairs["key-new"]).first()["signature"]
    bad = sign_descriptors(df, key_pairs["key-old"]).first()["signature"]
    reqs = _requests(spark, [(1, "t", None, DESC, bad), (2, "t", None, DESC, good), (3, "t", None, DESC, bad),
                             (4, None, "MISSING_REQUEST_TOKEN", None, None), (5, "known", None, DESC, "junk")])
    ledger = spark.createDataFrame([("pub_" + "a" * 24, "known", "PUBLISHED", DESC)],
                                   "publication_id STRING, request_token STRING, status STRING, descriptor STRING")
    out = {r["seq"]: (r["outcome"], r["publication_id"], r["status"]) for r in
           admission.admit_requests(reqs, ledger, key_pairs["key-new"].certificate, "s").collect()}
    minted = spark.range(1).select(F.concat(F.lit("pub_"), F.substring(F.sha2(F.lit("s:t"), 256), 1, 24))).first()[0]
    assert out[1] == ("UNTRUSTED_SIGNATURE", None, None)
    assert out[2] == ("ACCEPTED", minted, "PUBLISHED")
    assert out[3] == ("REPLAYED", minted, "PUBLISHED")
    assert out[4] == ("MISSING_REQUEST_TOKEN", None, None)
    assert out[5] == ("REPLAYED", "pub_" + "a" * 24, "PUBLISHED")


def test_requests_behind_a_trusted_one_are_not_verified(spark, key_pairs):
    df = spark.createDataFrame([(DESC,)], "descriptor STRING")
    good = sign_descriptors(df, key_pairs["key-new"]).first()["signature"]
    reqs = _requests(spark, [(1, "t", None, DESC, "junk"), (9, "t", None, DESC, good), (5, "t", None, DESC, good),
                             (7, "t", None, DESC, "junk"), (3, "u", None, DESC, "junk"), (4, "u", None, None, good)])
    got = verify_up_to_trusted(reqs, key_pairs["key-new"].certificate).collect()
    assert sorted(map(tuple, got)) == [(1, "t", False), (3, "u", False), (4, "u", False), (5, "t", True)]


def test_repeated_seq_fails(spark, key_pairs):
    import pytest
    reqs = _requests(spark, [(1, "t", None, DESC, "x"), (1, "u", None, DESC, "y")])
    ledger = spark.createDataFrame([], "publication_id STRING, request_token STRING, status STRING, descriptor STRING")
    with pytest.raises(admission.RepeatedSequence):
        admission.admit_requests(reqs, ledger, key_pairs["key-new"].certificate, "s")


def test_verify_signatures_joins_back_each_row(spark, key_pairs):
    df = spark.createDataFrame([(DESC,)], "descriptor STRING")
    good = sign_descriptors(df, key_pairs["key-new"]).first()["signature"]
    rows = spark.createDataFrame([(1, DESC, good), (2, DESC, good), (3, DESC + " ", good)],
                                 "seq BIGINT, canonical STRING, signature STRING")
    got = {r["seq"]: r["trusted"] for r in verify_signatures(rows, key_pairs["key-new"].certificate).collect()}
    assert got == {1: True, 2: True, 3: False}


def _sequential_gateway(requests, ledger_tokens, salt):
    """The gateway handling requests one at a time in seq order (a model for the test)."""
    import hashlib
    held = dict(ledger_tokens)
    out = {}
    for seq, token, error, trusted in sorted(requests):
        if error is not None:
            out[seq] = (error, None)
        elif token in held:
            out[seq] = ("REPLAYED", held[token])
        elif trusted:
            held[token] = "pub_" + hashlib.sha256(f"{salt}:{token}".encode()).hexdigest()[:24]
            out[seq] = ("ACCEPTED", held[token])
        else:
            out[seq] = ("UNTRUSTED_SIGNATURE", None)
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "known"]),
                          st.sampled_from([None, None, None, "MISSING_SIGNATURE"]), st.booleans()),
                min_size=1, max_size=25))
def test_set_based_admission_equals_one_at_a_time(spark, log):
    requests = [(i + 1, tok, err, trusted) for i, (tok, err, trusted) in enumerate(log)]
    reqs = spark.createDataFrame([(s, t, e, DESC) for s, t, e, _ in requests],
                                 "seq BIGINT, request_token STRING, error STRING, canonical STRING")
    checked = spark.createDataFrame([(s, t, tr) for s, t, e, tr in requests if e is None and t != "known"],
                                    "seq BIGINT, request_token STRING, trusted BOOLEAN")
    ledger = spark.createDataFrame([("pub_" + "0" * 24, "known", "PUBLISHED", DESC)],
                                   "publication_id STRING, request_token STRING, status STRING, descriptor STRING")
    got = {r["seq"]: (r["outcome"], r["publication_id"]) for r in
           admission.admission_outcomes(admission.with_held_ids(reqs, ledger), checked, "salt").collect()}
    assert got == _sequential_gateway(requests, {"known": "pub_" + "0" * 24}, "salt")


def test_rows_without_a_text_are_malformed_and_keep_their_other_columns(spark, key_pairs):
    rows = spark.createDataFrame([(2**60 + 1, None, "x"), (None, DESC, None)], "seq BIGINT, canonical STRING, signature STRING")
    got = verify_signatures(rows, key_pairs["key-new"].certificate)
    assert sorted(map(tuple, got.collect()), key=str) == [(2**60 + 1, None, "x", False, "MALFORMED_SIGNATURE", None),
                                                          (None, DESC, None, False, "MALFORMED_SIGNATURE", None)]
