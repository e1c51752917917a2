"""Appends of several writers at once, and what readers see of them."""

import os
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from buildledger.sources.ledger import ledger_scan
from buildledger.sources.receipts import receipts_scan
from test_publish import keys, manifest, state

SCHEMA = "k BIGINT, writer BIGINT"


def new_keys(rows, stored):
    known = stored.select("k").join(rows.select("k"), "k", "left_semi").checkpoint()
    return rows if known.isEmpty() else rows.join(known, "k", "left_anti").select("k", "writer").checkpoint()


def test_two_publishing_runs_at_once_publish_each_bundle_once(spark, key_pairs, tmp_dir):
    from buildledger.plans.publish import publish_releases
    shared, together = state(tmp_dir), Barrier(2)

    def run(salt):
        return [tuple(r) for r in publish_releases(manifest(spark), keys(spark), key_pairs["key-new"], shared, salt,
                                                   before_commit=lambda: together.wait(120)).collect()]

    with ThreadPoolExecutor(2) as pool:
        one, other = pool.map(run, ["x", "y"])  # with different salts, so that ids tell the runs apart
    assert one == other and len(one) == 4
    receipts, ledger = receipts_scan(spark, shared.receipts_path).collect(), ledger_scan(spark, shared.ledger_path).collect()
    assert len(receipts) == len(ledger) == 2
    assert {(r.request_token, r.publication_id) for r in receipts} == {(r.request_token, r.publication_id) for r in ledger}
