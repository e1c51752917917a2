"""Receipts, ledger and audit jobs on small tables built by each test."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from buildledger.operators import audits, receipts as rcpt
from buildledger.sources.ledger import LedgerConflict, ledger_commit, ledger_import, ledger_scan
from buildledger.sources.receipts import ReceiptConflict, receipts_append, receipts_scan
from buildledger.sources.tables import RECEIPTS_SCHEMA

BUNDLES = "bundle_id STRING, artifact_count BIGINT, total_bytes BIGINT"


def test_receipts_audit_finds_planted_faults(spark):
    bundles = spark.createDataFrame([("B1", 2, 10), ("B2", 1, None), ("B3", 1, 1), ("B4", 1, 1)], BUNDLES)
    receipts = spark.createDataFrame([
        ("B1", "token-B1", "pub_1", "PUBLISHED", "k", '{"artifact_count":2,"bundle_id":"B1","total_bytes":10}'),
        ("B2", "token-B2", "pub_2", "PUBLISHED", "old", '{"artifact_count":1, "bundle_id":"B2","total_bytes":0}'),
        ("B3", "tok", "pub_3", "FAILED", "k", '{"artifact_count":9,"bundle_id":"B3","total_bytes":1}'),
        ("B9", "token-B9", "pub_9", "PUBLISHED", "k", "not json")], RECEIPTS_SCHEMA)
    got = {(r["bundle_id"], r["finding"]) for r in rcpt.receipts_audit(bundles, receipts, "k").collect()}
    assert got == {("B2", "WRONG_KEY"), ("B2", "NOT_CANONICAL"), ("B3", "WRONG_TOKEN"), ("B3", "WRONG_STATUS"),
                   ("B3", "STALE_DESCRIPTOR"), ("B4", "MISSING_RECEIPT"), ("B9", "EXTRA_RECEIPT")}


def test_stale_receipts(spark):
    bundles = spark.createDataFrame([("B1", 2, None), ("B2", 1, 5)], BUNDLES)
    receipts = spark.createDataFrame([
        ("B1", "t", "p1", "PUBLISHED", "k", '{"total_bytes":0, "artifact_count":2.0,"bundle_id":"B1"}'),
        ("B2", "t", "p2", "PUBLISHED", "k", '[1]')], RECEIPTS_SCHEMA)
    got = [tuple(r) for r in rcpt.stale_receipts(bundles, receipts).collect()]
    assert got == [("B2", "p2", "k", None, None, 1, 5)]


def test_receipts_append_rejects_conflicts(spark, tmp_dir):
    path = tmp_dir + "/receipts"
    row = ("B1", "token-B1", "pub_1", "PUBLISHED", "k", "{}")
    receipts_append(spark.createDataFrame([row], RECEIPTS_SCHEMA), path)
    for bad in ([row], [("B2",) + row[1:], ("B2",) + row[1:]], [("B3", None) + row[2:]]):
        with pytest.raises(ReceiptConflict):
            receipts_append(spark.createDataFrame(bad, RECEIPTS_SCHEMA), path)
    assert receipts_scan(spark, path).count() == 1


def test_ledger_commit_rejects_repeats_and_import_reads_document(spark, tmp_dir):
    path = tmp_dir + "/ledger"
    rows = spark.createDataFrame([("pub_1", "t1", "{}")], "publication_id STRING, request_token STRING, descriptor STRING")
    ledger_commit(rows, path, 1)
    with pytest.raises(LedgerConflict):
        ledger_commit(spark.createDataFrame([("pub_2", "t1", "{}")], rows.schema), path, 2)
    assert ledger_scan(spark, path).count() == 1
    assert ledger_scan(spark, tmp_dir + "/absent").count() == 0
    doc = tmp_dir + "/doc.json"
    with open(doc, "w") as fh:
        fh.write('{"publications":{"pub_1":{"publication_id":"pub_1","request_token":"t1","status":"PUBLISHED",'
                 '"descriptor":"{}"}},"tokenIndex":{"t1":"pub_1","t2":"pub_x"}}')
    assert [tuple(r) for r in ledger_import(spark, doc).collect()] == [("pub_1", "t1", "PUBLISHED", "{}")]
    assert ledger_import(spark, tmp_dir + "/missing.json").count() == 0
    broken = tmp_dir + "/broken.json"
    with open(broken, "w") as fh:
        fh.write('{"publications": {')
    with pytest.raises(Exception):
        ledger_import(spark, broken).collect()


def test_indented_ledger_documents_are_read_entry_by_entry(spark, tmp_dir):
    # Texts that look like the layout itself, made up for the test.
    odd = ['{"a":1}', "", 'x\n    "y": {', "},\n", "\\", "é😀\u2028", '"', "a" * 5000]
    held = {f"pub_{i}": {"publication_id": f"pub_{i}", "request_token": f"t{i}" + odd[i % 8], "status": "PUBLISHED", "descriptor": odd[i * 3 % 8]}
            for i in range(400)}
    text = json.dumps({"publications": held, "tokenIndex": {p["request_token"]: p["publication_id"] for p in held.values()}}, indent=2, ensure_ascii=False)
    want = sorted(tuple(p.values()) for p in held.values())

    def imported(*parts):
        folder = tempfile.mkdtemp(dir=tmp_dir)
        for n, part in enumerate(parts):
            with open(f"{folder}/part-{n}", "w", encoding="utf-8", newline="") as fh:
                fh.write(part)
        return ledger_import(spark, f"{folder}/part-0" if len(parts) == 1 else folder)

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "1001b", "777b"):  # the smaller ones cut the file inside of entries and between them
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1b" if size != before else "4194304b")
            rows = imported(text)
            assert sorted(map(tuple, rows.collect())) == want
            assert size == before or rows.rdd.getNumPartitions() > 100
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.set("spark.sql.files.openCostInBytes", "4194304b")
    cut = text.index('    "pub_200": {')
    assert sorted(map(tuple, imported(text[:cut], text[cut:] + "\n").collect())) == want
    assert imported('{\n  "publications": {},\n  "tokenIndex": {}\n}').count() == 0
    for broken in (text[:-2], text[:len(text) // 3], text.replace('"status": "PUBLISHED"', '"status": PUBLISHED', 1), text.replace("    },", "    }", 1)):
        with pytest.raises(Exception):
            imported(broken).collect()


def test_report_diff_masks_receipts(spark):
    schema = "bundle_pos BIGINT, line_no INT, bundle_id STRING, line STRING"
    a = spark.createDataFrame([(1, 1, "B", "BUNDLE B SIGNED KEY=k"), (1, 2, "B", "BUNDLE B PUBLISHED RECEIPT=pub_1 TOKEN=t")], schema)
    b = spark.createDataFrame([(3, 1, "B", "BUNDLE B SIGNED KEY=k"), (3, 2, "B", "BUNDLE B PUBLISHED RECEIPT=pub_2 TOKEN=t"),
                               (4, 1, "C", "BUNDLE C SIGNED KEY=k")], schema)
    assert [tuple(r) for r in audits.report_diff(a, b).collect()] == [(3, None, "BUNDLE C SIGNED KEY=k")]


def test_rerun_audit_reports_added_and_count_mismatch(spark):
    before = spark.createDataFrame([("B1", "t", "p1", "PUBLISHED", "k", "{}")], RECEIPTS_SCHEMA)
    after = before.unionByName(spark.createDataFrame([("B1", "t", "p2", "PUBLISHED", "k", "{}")], RECEIPTS_SCHEMA))
    ledger = spark.createDataFrame([("p1", "t", "PUBLISHED", "{}")], "publication_id STRING, request_token STRING, status STRING, descriptor STRING")
    bundles = spark.createDataFrame([("B1", 1, 1)], BUNDLES)
    got = sorted(tuple(r) for r in audits.rerun_audit(before, after, ledger, ledger, bundles).collect())
    assert got == [("receipts", "ADDED", "p2"), ("receipts", "COUNT_MISMATCH", None)]
    assert audits.rerun_audit(before, before, ledger, ledger, bundles).count() == 0


def test_table_changes_find_single_rows_and_shuffle_only_their_groups(spark):
    before = spark.range(5000).selectExpr("CAST(id % 4990 AS STRING) AS publication_id", "'t' AS request_token", "CAST(NULL AS STRING) AS status")
    assert audits.changed_groups(before, before.orderBy(F.desc("publication_id")), 64) == []
    assert audits.table_changes(before, before, "ledger").count() == 0
    # One repeat of row 3 goes, row 7 is in the table twice more, and a value of row 4000 moves to the column beside it.
    one_less = before.filter("publication_id <> '3'").unionByName(before.filter("publication_id = '3'").limit(1))
    after = (one_less.filter("publication_id <> '4000'").unionByName(before.filter("publication_id = '7'"))
             .unionByName(before.filter("publication_id = '4000'").selectExpr("publication_id", "status AS request_token", "request_token AS status")))
    want = sorted([("ledger", "REMOVED", "3"), ("ledger", "ADDED", "7"), ("ledger", "ADDED", "7"), ("ledger", "ADDED", "4000"), ("ledger", "REMOVED", "4000")])
    for groups in (1, 64, 4096):
        assert len(audits.changed_groups(before, after, groups)) <= 4
        assert sorted(map(tuple, audits.table_changes(before, after, "ledger", groups).collect())) == want


def test_report_changes_show_a_new_bundle_as_its_two_lines(spark):
    def report(bundles, receipt):
        lines = [(pos, n, b, line) for pos, (b, key) in enumerate(bundles, 1) for n, line in
                 [(1, f"BUNDLE {b} SIGNED KEY={key}"), (2, f"BUNDLE {b} PUBLISHED RECEIPT={receipt} TOKEN=token-{b}")]]
        return spark.createDataFrame(lines, "bundle_pos BIGINT, line_no INT, bundle_id STRING, line STRING")

    before = report([("A", "k"), ("C", "k"), ("D", "k"), ("E", "k")], "pub_1")
    after = report([("A", "k"), ("B", "k"), ("C", "k"), ("E", "new")], "pub_2")
    assert sorted(map(tuple, audits.report_changes(before, after).collect())) == [
        ("ADDED", 3, "BUNDLE B SIGNED KEY=k"), ("ADDED", 4, "BUNDLE B PUBLISHED RECEIPT=<id> TOKEN=token-B"), ("ADDED", 7, "BUNDLE E SIGNED KEY=new"),
        ("REMOVED", 5, "BUNDLE D SIGNED KEY=k"), ("REMOVED", 6, "BUNDLE D PUBLISHED RECEIPT=<id> TOKEN=token-D"), ("REMOVED", 7, "BUNDLE E SIGNED KEY=k")]
    assert audits.report_changes(before, before).count() == 0
