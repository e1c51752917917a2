"""The publishing run end to end on a small manifest, with throwaway keys."""

import pytest
from pyspark.sql import functions as F

from buildledger.plans.publish import PublisherState, publish_releases, publish_uploads
from buildledger.sources.keys import SigningKeyError
from buildledger.sources.ledger import ledger_scan
from buildledger.sources.receipts import receipts_scan
from buildledger.sources.snapshot import read_snapshot
from buildledger.sources.tables import path_exists
from manifest_builder import manifest_rows

T = "2026-06-02T09:31:00Z"
KEYS_SCHEMA = "key_id STRING, algorithm STRING, certificate_ref STRING, status STRING"


def manifest(spark):
    return manifest_rows(spark, [
        ("E1", "B-9", "C", "1", "5", "BUILD", None, T), ("E2", "B-10", "C", "1", "7", "BUILD", None, T),
        ("E3", "B-10", "C", "1", "n/a", "BUILD", None, T), ("E4", None, "C", "1", "1", "BUILD", None, T),
        ("E5", "B-11", "C", "1", "3", "BUILD", None, T), ("W5", "B-11", "C", "1", "3", "WITHDRAWAL", "E5", T)])


def keys(spark):
    return spark.createDataFrame([("key-new", "sha256WithRSAEncryption", "/k/new", "current"),
                                  ("key-old", "sha256WithRSAEncryption", "/k/old", "revoked")], KEYS_SCHEMA)


def state(tmp_dir):
    return PublisherState(f"{tmp_dir}/receipts", f"{tmp_dir}/ledger", f"{tmp_dir}/reports")


def test_first_run_then_rerun_is_identical(spark, key_pairs, tmp_dir):
    s = state(tmp_dir)
    first = [tuple(r) for r in publish_releases(manifest(spark), keys(spark), key_pairs["key-new"], s, "x").collect()]
    assert [r[3].split(" RECEIPT=")[0] for r in first] == [
        "BUNDLE B-10 SIGNED KEY=key-new", "BUNDLE B-10 PUBLISHED", "BUNDLE B-9 SIGNED KEY=key-new", "BUNDLE B-9 PUBLISHED"]
    assert [(r[0], r[1]) for r in first] == [(1, 1), (1, 2), (2, 1), (2, 2)]
    receipts = receipts_scan(spark, s.receipts_path)
    assert receipts.count() == 2 and ledger_scan(spark, s.ledger_path).count() == 2
    assert receipts.filter(F.col("bundle_id") == "B-10").first()["descriptor"] == \
        '{"artifact_count":2,"bundle_id":"B-10","total_bytes":7}'
    second = [tuple(r) for r in publish_releases(manifest(spark), keys(spark), key_pairs["key-new"], s, "x").collect()]
    assert second == first
    assert receipts_scan(spark, s.receipts_path).count() == 2 and ledger_scan(spark, s.ledger_path).count() == 2
    failures = spark.read.parquet(f"{s.report_path}/*/failures").collect()
    assert {r["failure"] for r in failures} == {"NULL_BUNDLE_ID"}


def test_crash_after_admission_heals_by_replay(spark, key_pairs, tmp_dir):
    s = state(tmp_dir)
    lines = {r["line"] for r in publish_releases(manifest(spark), keys(spark), key_pairs["key-new"], s, "x").collect()}
    # Simulate a stop between admission and storing receipts: the ledger keeps its rows,
    # the receipts are gone.
    healed = PublisherState(f"{tmp_dir}/receipts-after-crash", s.ledger_path, f"{tmp_dir}/reports2")
    again = {r["line"] for r in publish_releases(manifest(spark), keys(spark), key_pairs["key-new"], healed,
                                                 "other-salt").collect()}
    assert again == lines
    assert ledger_scan(spark, s.ledger_path).count() == 2


def test_signing_key_must_be_the_current_one(spark, key_pairs, tmp_dir):
    with pytest.raises(SigningKeyError):
        publish_releases(manifest(spark), keys(spark), key_pairs["key-old"], state(tmp_dir), "x")
    no_current = keys(spark).filter(F.col("status") != "current")
    with pytest.raises(SigningKeyError):
        publish_releases(manifest(spark), no_current, key_pairs["key-new"], state(tmp_dir), "x")


def test_changed_manifest_keeps_old_receipt_and_audit_flags_it(spark, key_pairs, tmp_dir):
    from buildledger.operators import receipts as rcpt
    from buildledger.operators import reconcile as rc
    s = state(tmp_dir)
    first = {r["line"] for r in publish_releases(manifest(spark), keys(spark), key_pairs["key-new"], s, "x").collect()}
    grown = manifest(spark).unionByName(manifest_rows(spark, [("E9", "B-9", "C", "1", "100", "BUILD", None, T)]))
    again = {r["line"] for r in publish_releases(grown, keys(spark), key_pairs["key-new"], s, "x").collect()}
    assert again == first
    bundles = rc.reconcile(grown)["bundles"]
    findings = {(r["bundle_id"], r["finding"]) for r in
                rcpt.receipts_audit(bundles, receipts_scan(spark, s.receipts_path), "key-new").collect()}
    assert findings == {("B-9", "STALE_DESCRIPTOR")}


def test_snapshot_replaces_rows_and_keeps_nulls_and_repeats(spark, tmp_dir):
    from buildledger.sources.snapshot import manifest_snapshot
    rows = [("E1", None, "C", "1", None, "BUILD", None, T)] * 2 + [("E2", "B", "C", "1", "5", "BUILD", None, T)]
    manifest_snapshot(manifest_rows(spark, rows[2:]), tmp_dir + "/snap")
    out = manifest_snapshot(manifest_rows(spark, rows), tmp_dir + "/snap")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows, key=str)
    out = manifest_snapshot(manifest_rows(spark, rows), tmp_dir + "/snap")
    assert out.count() == 3


def test_uploads_are_published_as_one_manifest(spark, key_pairs, tmp_dir):
    header = "entry_id,bundle_id,size_bytes,record_type,supersedes_id\n"
    built = header + "E1,B-1,5,BUILD,\n\nE2,B-2,7,BUILD,\n"
    files = spark.createDataFrame(
        [(1, built), (2, built), (3, header + "W1,B-1,,WITHDRAWAL,E1\n"), (4, header + "E3,B-3\n"), (5, "")],
        "file_id BIGINT, csv_text STRING")
    s, snapshot, quarantine = state(tmp_dir), f"{tmp_dir}/snapshot", f"{tmp_dir}/quarantine"

    def run(key):
        return [tuple(r) for r in publish_uploads(files, keys(spark), key_pairs[key], s, "x", snapshot, quarantine).collect()]

    with pytest.raises(SigningKeyError):
        run("key-old")
    assert not path_exists(spark, snapshot) and not path_exists(spark, quarantine)
    first = run("key-new")
    assert [r[2] for r in first] == ["B-2", "B-2"]
    assert run("key-new") == first
    assert [tuple(r) for r in spark.read.parquet(quarantine).collect()] == [(4, "BAD_FIELD_COUNT")]
    assert read_snapshot(spark, snapshot).count() == 5
    assert receipts_scan(spark, s.receipts_path).first()["descriptor"] == '{"artifact_count":1,"bundle_id":"B-2","total_bytes":7}'
    assert ledger_scan(spark, s.ledger_path).count() == 1
