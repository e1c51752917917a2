"""Manifest-quality jobs on small manifests built by each test."""

from buildledger.operators import manifest_audit as ma
from buildledger.operators import reconcile as rc
from manifest_builder import manifest_rows

T = "2026-06-02T09:31:00Z"


def test_quarantine_reasons_in_order_and_clean_rows(spark, tmp_dir):
    rows = [("E1", "B", "C", "1", "5", "BUILD", None, T), ("E2", "B", "C", "1", "5", "REBUILD", None, T),
            (None, None, "C", "1", "5", "BUILD", None, T), (None, "B", "C", "1", "5", "BUILD", None, T),
            ("W1", "B", "C", "1", "5", "WITHDRAWAL", "", T), ("E3", "B", "C", "1", "0x10", "BUILD", None, T),
            ("E1", "B", "C", "1", "5", "BUILD", None, T)]
    q, clean = ma.split_manifest(manifest_rows(spark, rows), tmp_dir + "/lanes")
    assert sorted(r["reason"] for r in q.collect()) == sorted(
        ["UNKNOWN_RECORD_TYPE", "NULL_BUNDLE", "NULL_ENTRY_ID", "EMPTY_TARGET", "BAD_SIZE"])
    assert clean.count() == 2 and q.count() + clean.count() == len(rows)


def test_dangling_and_late_withdrawals(spark):
    rows = [("E1", "B", "C", "1", "5", "BUILD", None, "2026-06-02 10:00:00"),
            ("W1", "B", "C", "1", "5", "WITHDRAWAL", "E1", "2026-06-02T09:00:00+00:00"),
            ("W2", "B", "C", "1", "5", "WITHDRAWAL", "W1", T), ("W3", "B", "C", "1", "5", "WITHDRAWAL", "nope", T),
            ("W4", "B", "C", "1", "5", "WITHDRAWAL", None, T), ("W5", "B", "C", "1", "5", "WITHDRAWAL", "E1", "junk")]
    r = rc.reconcile(manifest_rows(spark, rows))
    dangling = {r["entry_id"]: r["reason"] for r in ma.dangling_withdrawals(r["rows"]).collect()}
    assert dangling == {"W2": "TARGETS_WITHDRAWAL", "W3": "UNKNOWN", "W4": "EMPTY"}
    late = [tuple(x) for x in ma.late_withdrawals(r["rows"]).select("withdrawal_id", "build_id", "lead_seconds").collect()]
    assert late == [("W1", "E1", 3600)]


def test_withdrawal_chains_with_cycle(spark):
    rows = [("E1", "B", "C", "1", "5", "BUILD", None, T),
            ("W1", "B", "C", "1", "5", "WITHDRAWAL", "E1", T), ("W2", "B", "C", "1", "5", "WITHDRAWAL", "W1", T),
            ("W3", "B", "C", "1", "5", "WITHDRAWAL", "W4", T), ("W4", "B", "C", "1", "5", "WITHDRAWAL", "W3", T)]
    r = rc.reconcile(manifest_rows(spark, rows))
    got = {x["entry_id"]: tuple(x)[1:] for x in ma.withdrawal_chains(r["rows"]).collect()}
    assert got == {"W1": (1, False, True), "W2": (2, False, True), "W3": (1, True, False), "W4": (1, True, False)}


def test_profile_counts(spark):
    rows = [("E1", "", "C", "1", "5", "BUILD", None, T), ("E1", "B-é", "C", "1", "5", "BUILD", None, T)]
    prof = {r["column_name"]: tuple(r)[1:] for r in ma.manifest_profile(manifest_rows(spark, rows)).collect()}
    assert prof["bundle_id"] == (2, 0, 1, 2, 3)
    assert prof["supersedes_id"] == (2, 2, 0, 0, None)
    assert len(prof) == 8


def test_withdrawn_bundles_include_null_bundle(spark):
    rows = [("E1", None, "C", "1", "5", "BUILD", None, T), ("W1", "B", "C", "1", "5", "WITHDRAWAL", "E1", T),
            ("E2", "B-2", "C", "1", "5", "BUILD", None, T), ("E3", "B-3", "C", "1", "5", "BUILD", None, T),
            ("W3", "B", "C", "1", "5", "WITHDRAWAL", "E3", T)]
    r = rc.reconcile(manifest_rows(spark, rows))
    receipts = spark.createDataFrame([("B-3",)], "bundle_id STRING")
    got = {x["bundle_id"]: (x["builds"], x["has_receipt"]) for x in
           ma.withdrawn_bundles(r["rows"], r["builds"], receipts).collect()}
    assert got == {None: (1, False), "B-3": (1, True)}


def test_chains_in_a_cycle_leave_their_own_id_out(spark):
    rows = [("W1", "B", "C", "1", "5", "WITHDRAWAL", "W2", T), ("W2", "B", "C", "1", "5", "WITHDRAWAL", "W1", T),
            ("W3", "B", "C", "1", "5", "WITHDRAWAL", "W3", T), ("W4", "B", "C", "1", "5", "WITHDRAWAL", "W1", T)]
    found = ma.withdrawal_chains(rc.reconcile(manifest_rows(spark, rows))["rows"]).collect()
    assert sorted(map(tuple, found)) == [("W1", 1, True, False), ("W2", 1, True, False), ("W3", 0, True, False), ("W4", 2, False, False)]


def test_totals_change_on_the_days_that_builds_and_withdrawals_are_known(spark):
    import datetime
    from buildledger.operators.manifest_history import bundle_totals_history
    day = lambda n: f"2026-06-{n:02}T23:30:00-01:00"  # half past midnight on the next day in UTC
    rows = [("E1", "B", "C", "1", "5", "BUILD", None, day(1)), ("E2", "B", "C", "1", "n/a", "BUILD", None, "unreadable"),
            ("W1", "B", "C", "1", "", "WITHDRAWAL", "E1", day(3)), ("E3", "B", "C", "1", "0", "BUILD", None, day(5)),
            ("E4", "B", "C", "1", "9", "BUILD", None, day(6)), ("W4", "X", "C", "1", "", "WITHDRAWAL", "E4", day(2)),
            (None, "N", "C", "1", "7", "BUILD", None, day(2)), (None, None, "C", "1", "7", "BUILD", None, day(4))]
    found = bundle_totals_history(rc.reconcile(manifest_rows(spark, rows + rows[:2]))["rows"]).collect()
    date = lambda n: datetime.date(2026, 6, n)
    assert sorted(map(tuple, found), key=str) == sorted([
        ("B", None, 1, None), ("B", date(2), 2, 5), ("B", date(4), 1, None), ("B", date(6), 2, 0)], key=str)


def test_withdrawn_bundles_remove_repeats_only_once(spark, tmp_dir):
    from buildledger.plans.manifest_jobs import withdrawn_bundles_job
    t = "2026-01-01T00:00:00Z"
    rows = [("E1", "gone", "c", "1", "5", "BUILD", None, t)] * 3 + [("E2", "gone", "c", "1", "5", "BUILD", None, t)] + \
        [("E3", "kept", "c", "1", "5", "BUILD", None, t)] * 2 + [("E4", "kept", "c", "1", "5", "BUILD", None, t)] + \
        [(f"W{i}", "gone", "c", "1", None, "WITHDRAWAL", f"E{i}", t) for i in (1, 2, 4)]
    manifest_rows(spark, rows).write.parquet(tmp_dir + "/build_manifest.parquet")
    spark.createDataFrame([("gone",)], "bundle_id STRING").write.parquet(tmp_dir + "/publish_receipts.parquet")
    got = withdrawn_bundles_job(spark, tmp_dir)
    assert [tuple(r) for r in got.collect()] == [("gone", 2, True)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Aggregate [entry_id" in line and "recorded_at" in line for line in plan.splitlines()) == 1


def test_profile_spreads_the_rows_of_a_large_file(spark, monkeypatch):
    monkeypatch.setattr(ma, "PROFILE_ROWS", 20)
    rows = [(f"E{i % 150}", "B", "C", "1", str(i), "BUILD", None, T) for i in range(200)]
    profile = ma.manifest_profile(manifest_rows(spark, rows).coalesce(1))
    assert {r["column_name"]: r["distinct_values"] for r in profile.collect()} == {
        "entry_id": 150, "bundle_id": 1, "component_id": 1, "version": 1, "size_bytes": 200, "record_type": 1,
        "supersedes_id": 0, "recorded_at": 1}
    assert "RoundRobinPartitioning(10)" in profile._jdf.queryExecution().executedPlan().toString()
