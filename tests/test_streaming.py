"""Streaming jobs against their batch equivalents, across a restart and a repeated batch."""

import datetime

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from buildledger.operators import admission, reconcile as rc
from buildledger.operators.requests import hourly_request_counts, parse_requests
from buildledger.operators.signing import sign_descriptors
from buildledger.sources.ledger import ledger_scan
from buildledger.streaming import admission_state, admission_stream, manifest_totals, request_counts
from manifest_builder import MANIFEST_SCHEMA, manifest_rows

T = "2026-06-02T09:31:00Z"
ROWS = [("E1", "B-1", "C", "1", "5", "BUILD", None, T), ("E2", "B-1", "C", "1", "n/a", "BUILD", None, T),
        ("W2", "B-1", "C", "1", "1", "WITHDRAWAL", "E2", T), ("E3", "B-2", "C", "1", "4", "BUILD", None, T),
        ("E3", "B-2", "C", "1", "4", "BUILD", None, T), (None, "B-3", "C", "1", "2", "BUILD", None, T),
        ("E4", "B-4", "C", "1", "9", "BUILD", None, T), ("W4", "B-9", "C", "1", "1", "WITHDRAWAL", "E4", T),
        ("E5", None, "C", "1", "1", "BUILD", None, T)]


def _stage(spark, rows, folder):
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, state, ckpt):
    src = spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    manifest_totals.start_manifest_totals(src, state, ckpt).awaitTermination()


def test_stream_totals_equal_batch_in_any_order_with_restart(spark, tmp_dir):
    expected = {tuple(r) for r in rc.reconcile(manifest_rows(spark, ROWS))["bundles"].collect()}
    for order in (ROWS, list(reversed(ROWS)), ROWS[3:] + ROWS[:3]):
        root = tmp_dir + f"/run{hash(tuple(map(str, order))) & 0xffff}"
        _stage(spark, order[:2], root + "/in")
        _stage(spark, order[2:5], root + "/in")
        _run(spark, root + "/in", root + "/state", root + "/ckpt")
        _stage(spark, order[5:], root + "/in")
        _run(spark, root + "/in", root + "/state", root + "/ckpt")
        assert {tuple(r) for r in manifest_totals.read_totals(spark, root + "/state").collect()} == expected


def test_repeated_totals_batch_changes_nothing(spark, tmp_dir):
    batch = manifest_rows(spark, ROWS)
    manifest_totals.update_totals(batch, 0, tmp_dir)
    first = {tuple(r) for r in manifest_totals.read_totals(spark, tmp_dir).collect()}
    manifest_totals.update_totals(batch, 0, tmp_dir)
    manifest_totals.update_totals(manifest_rows(spark, ROWS[:4]), 1, tmp_dir)
    assert {tuple(r) for r in manifest_totals.read_totals(spark, tmp_dir).collect()} == first


REQ_SCHEMA = "seq BIGINT, received_at TIMESTAMP, sent_at TIMESTAMP, body STRING, signer_key_id STRING"


def test_admission_stream_equals_batch_and_repeat_appends_nothing(spark, key_pairs, tmp_dir):
    desc = '{"artifact_count":1,"bundle_id":"B","total_bytes":1}'
    good = sign_descriptors(spark.createDataFrame([(desc,)], "descriptor STRING"), key_pairs["key-new"]).first()["signature"]
    import json
    t = datetime.datetime(2026, 1, 1)
    bodies = [json.dumps({"request_token": tok, "signature": good, "descriptor": desc}) for tok in ["a", "b", "a", "c", "b"]]
    rows = [(i + 1, t + datetime.timedelta(minutes=i), t, b, "key-new") for i, b in enumerate(bodies)]
    folder, ledger, outcomes = tmp_dir + "/in", tmp_dir + "/ledger", tmp_dir + "/outcomes"
    for chunk in (rows[:2], rows[2:4], rows[4:]):
        spark.createDataFrame(chunk, REQ_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    src = spark.readStream.schema(REQ_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    cert = key_pairs["key-new"].certificate
    admission_stream.start_admission_stream(src, ledger, outcomes, cert, "s", tmp_dir + "/ckpt").awaitTermination()
    got = {r["seq"]: r["outcome"] for r in admission_stream.read_outcomes(spark, outcomes).collect()}
    assert got == {1: "ACCEPTED", 2: "ACCEPTED", 3: "REPLAYED", 4: "ACCEPTED", 5: "REPLAYED"}
    before = ledger_scan(spark, ledger).count()
    admission_stream.admit_batch(spark.createDataFrame(rows[2:4], REQ_SCHEMA), 1, ledger, outcomes, cert, "s", 1)
    assert ledger_scan(spark, ledger).count() == before == 3
    again = {r["seq"]: r["outcome"] for r in admission_stream.read_outcomes(spark, outcomes).collect()}
    assert again == got


def test_hourly_counts_stream_equals_batch(spark, tmp_dir):
    t = datetime.datetime(2026, 1, 1, 10, 59)
    rows = [(i, t + datetime.timedelta(minutes=i), t, b, None)
            for i, b in enumerate(['{"request_token":"x","signature":"s","descriptor":1}', "{}", "[", "{}"])]
    folder = tmp_dir + "/in"
    for chunk in (rows[:1], rows[1:3], rows[3:]):
        spark.createDataFrame(chunk, REQ_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    src = spark.readStream.schema(REQ_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    request_counts.start_hourly_counts(src, tmp_dir + "/changes", tmp_dir + "/ckpt").awaitTermination()
    got = {tuple(r) for r in request_counts.read_latest_counts(spark, tmp_dir + "/changes").collect()}
    want = {tuple(r) for r in hourly_request_counts(parse_requests(spark.createDataFrame(rows, REQ_SCHEMA))).collect()}
    assert got == want and len(got) == 2


def test_gap_sessions_match_a_sequential_scan(spark):
    import random
    from buildledger.operators.sessions import gap_sessions
    rnd = random.Random(7)
    t0 = datetime.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(20)}"
        rows.append((key, t0 + datetime.timedelta(seconds=rnd.randrange(0, 86400)), i))
    rows.append(("hot", rows[0][1] + datetime.timedelta(minutes=10), 5000))  # exactly the gap: same session
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP, seq BIGINT")
    got = {r["seq"]: r["session_no"] for r in gap_sessions(df, "k", "t", "seq", 600_000_000).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        n, prev = 0, None
        for _k, t, seq in mine:
            if prev is None or (t - prev) > datetime.timedelta(minutes=10):
                n += 1
            expected[seq] = n
            prev = t
    assert got == expected


def test_stateful_admission_remembers_tokens_across_restart(spark, key_pairs, tmp_dir):
    import json
    from buildledger.sources.ledger import ledger_commit
    desc = '{"artifact_count":1,"bundle_id":"B","total_bytes":1}'
    good = sign_descriptors(spark.createDataFrame([(desc,)], "descriptor STRING"), key_pairs["key-new"]).first()["signature"]
    bad = sign_descriptors(spark.createDataFrame([(desc,)], "descriptor STRING"), key_pairs["key-old"]).first()["signature"]
    t = datetime.datetime(2026, 1, 1)
    # Request bodies made up for the test: token, signature.
    log = [("a", bad), ("a", good), ("known", bad), ("b", good), ("a", bad), ("b", bad), ("", good)]
    rows = [(i + 1, t, t, json.dumps({"request_token": tok, "signature": sig, "descriptor": desc}), None)
            for i, (tok, sig) in enumerate(log)]
    ledger = tmp_dir + "/ledger"
    ledger_commit(spark.createDataFrame([("pub_" + "1" * 24, "known", desc)],
                                        "publication_id STRING, request_token STRING, descriptor STRING"), ledger, 7)
    folder, outcomes, ckpt = tmp_dir + "/in", tmp_dir + "/outcomes", tmp_dir + "/ckpt"
    cert = key_pairs["key-new"].certificate
    for chunks in ((rows[:2], rows[2:4]), (rows[4:],)):
        for chunk in chunks:
            spark.createDataFrame(chunk, REQ_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        src = spark.readStream.schema(REQ_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        admission_state.start_stateful_admission(src, ledger, outcomes, cert, "s", ckpt).awaitTermination()
    got = {r["seq"]: (r["outcome"], r["publication_id"]) for r in admission_stream.read_outcomes(spark, outcomes).collect()}
    minted = {tok: "pub_" + __import__("hashlib").sha256(f"s:{tok}".encode()).hexdigest()[:24] for tok in "ab"}
    assert got == {1: ("UNTRUSTED_SIGNATURE", None), 2: ("ACCEPTED", minted["a"]), 3: ("REPLAYED", "pub_" + "1" * 24),
                   4: ("ACCEPTED", minted["b"]), 5: ("REPLAYED", minted["a"]), 6: ("REPLAYED", minted["b"]),
                   7: ("MISSING_REQUEST_TOKEN", None)}
    stored = {r["request_token"]: r["batch_id"] for r in ledger_scan(spark, ledger).collect()}
    assert set(stored) == {"known", "a", "b"} and stored["a"] == stored["known"] + 1


def test_a_frequent_token_is_verified_by_several_tasks(spark, key_pairs, tmp_dir):
    desc = '{"artifact_count":1,"bundle_id":"B","total_bytes":1}'
    signed = {key: sign_descriptors(spark.createDataFrame([(desc,)], "descriptor STRING"), key_pairs[key]).first()["signature"]
              for key in ("key-new", "key-old")}
    # A request log made up for the test: every other request has the token "hot", whose first 40 aren't trusted.
    log = [(i, "hot" if i % 2 else f"t{i % 30}", desc, signed["key-old" if i < 80 or i % 7 == 0 else "key-new"]) for i in range(600)]
    valid = spark.createDataFrame(log, "seq BIGINT, request_token STRING, canonical STRING, signature STRING").coalesce(1)
    cert = key_pairs["key-new"].certificate
    parts = (admission_state.first_trusted_requests(valid, cert).withColumn("task", F.spark_partition_id())
             .filter("request_token = 'hot'").collect())
    assert len({r["task"] for r in parts}) > 3 and len(parts) <= admission.TOKEN_PARTS
    assert min(r["seq"] for r in parts if r["trusted"]) == 81

    prepared = valid.withColumn("error", F.lit(None).cast("string"))
    expected = admission.admit_requests(prepared, ledger_scan(spark, tmp_dir + "/none"), cert, "s")
    for n in (0, 1):  # two arrivals of several files each, taken by one trigger each
        prepared.filter((F.col("seq") >= 300) == bool(n)).repartition(3).write.mode("append").parquet(tmp_dir + "/in")
        source = spark.readStream.schema(prepared.schema).parquet(tmp_dir + "/in")
        admission_state.start_stateful_admission(source, tmp_dir + "/ledger", tmp_dir + "/outcomes", cert, "s", tmp_dir + "/ckpt",
                                                 prepare=lambda rows: rows).awaitTermination()
    got = admission_stream.read_outcomes(spark, tmp_dir + "/outcomes")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))


def test_tokens_are_decided_without_a_python_call_for_each(spark):
    """Tokens and ids are made up for the test."""
    found = spark.createDataFrame([("new", 7, True), ("new", 5, True), ("new", 2, False), ("held", 3, True), ("asked", 4, False),
                                   ("bad", 6, False)], admission_state.FIRST_SCHEMA)
    known = spark.createDataFrame([("held", "pub_h"), ("asked", "pub_a")], admission_state.KNOWN_SCHEMA)
    decided = admission_state.decide_tokens(found, known, "s")
    assert sorted(map(tuple, decided.collect())) == [("asked", "pub_a", None), ("bad", None, None), ("held", "pub_h", None), ("new", None, 5)]
    plan = decided._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan


_ids = st.sampled_from(["E1", "E2", "E3", "W1", None])
_row = st.one_of(
    st.tuples(_ids, st.sampled_from(["B-1", "B-2", None]), st.just("C"), st.sampled_from(["1", "2"]),
              st.sampled_from(["1", "01", "n/a", "-4"]), st.just("BUILD"), st.none(), st.just(T)),
    st.tuples(st.sampled_from(["W1", "W2"]), st.just("B-1"), st.just("C"), st.just("1"), st.just("1"),
              st.just("WITHDRAWAL"), _ids, st.just(T)))


@settings(max_examples=6, deadline=None)
@given(st.lists(_row, min_size=1, max_size=10), st.lists(st.integers(0, 10), min_size=0, max_size=3))
def test_incremental_totals_equal_batch_for_any_split(spark, rows, cuts):
    import tempfile
    expected = {tuple(r) for r in rc.reconcile(manifest_rows(spark, rows))["bundles"].collect()}
    state = tempfile.mkdtemp(prefix="totals-")
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    for b, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        manifest_totals.update_totals(manifest_rows(spark, rows[lo:hi]), b, state)
    assert {tuple(r) for r in manifest_totals.read_totals(spark, state).collect()} == expected
