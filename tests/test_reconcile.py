"""Reconciliation rules on small manifests built by each test."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from buildledger.operators import reconcile as rc
from manifest_builder import manifest_rows

T0 = "2026-06-02T09:31:00Z"


def build(entry, bundle, size="10", component="C1", version="1.0", when=T0):
    return (entry, bundle, component, version, size, "BUILD", None, when)


def withdraw(entry, target, bundle="B-1", when=T0):
    return (entry, bundle, "C1", "1.0", "1", "WITHDRAWAL", target, when)


def totals(spark, rows):
    r = rc.reconcile(manifest_rows(spark, rows))
    return {row["bundle_id"]: (row["artifact_count"], row["total_bytes"]) for row in r["bundles"].collect()}


def test_size_cast(spark):
    values = ["012", " 12 ", "1234.5", "-1234.5", "5e3", "1.5E2", "0x10", "1_000", "n/a", "", None,
              "9007199254740993", "1e30", "-0.5"]
    df = spark.createDataFrame([(v,) for v in values], "size_bytes STRING")
    from buildledger.functions.manifest import size_to_bigint
    got = [r[0] for r in df.select(size_to_bigint(F.col("size_bytes"))).collect()]
    assert got == [12, 12, 1235, -1235, 5000, 150, None, None, None, None, None, 9007199254740993, None, -1]


def test_dedup_follows_the_cast(spark):
    assert totals(spark, [build("E1", "B-1", "012"), build("E1", "B-1", "12")]) == {"B-1": (1, 12)}


def test_entry_id_is_not_a_key(spark):
    rows = [build("E1", "B-1", version="1.0"), build("E1", "B-1", version="2.0")]
    assert totals(spark, rows) == {"B-1": (2, 20)}
    assert totals(spark, rows + [withdraw("W1", "E1")]) == {}


def test_withdrawals_are_global_and_ignore_time(spark):
    rows = [build("E1", "B-1", when="2026-06-02T10:00:00Z"), build("E2", "B-1"),
            withdraw("W1", "E1", bundle="B-9", when="2026-06-01T00:00:00Z")]
    assert totals(spark, rows) == {"B-1": (1, 10)}


def test_withdrawing_a_withdrawal_restores_nothing(spark):
    rows = [build("E1", "B-1"), build("E2", "B-1"), withdraw("W1", "E1"), withdraw("W2", "W1")]
    assert totals(spark, rows) == {"B-1": (1, 10)}


def test_null_entry_id_is_not_in_aware(spark):
    nameless = (None, "B-1", "C1", "1.0", "5", "BUILD", None, T0)
    assert totals(spark, [nameless, build("E2", "B-1")]) == {"B-1": (2, 15)}
    assert totals(spark, [nameless, build("E2", "B-1"), withdraw("W1", "E-missing")]) == {"B-1": (1, 10)}


def test_empty_and_null_targets_withdraw_nothing(spark):
    rows = [build("E1", "B-1"), withdraw("W1", ""), withdraw("W2", None), (None, "B-1", "C1", "1", "3", "BUILD", None, T0)]
    assert totals(spark, rows) == {"B-1": (2, 13)}


def test_bad_sizes_count_but_do_not_sum(spark):
    assert totals(spark, [build("E1", "B-1", "10"), build("E2", "B-1", "n/a")]) == {"B-1": (2, 10)}
    assert totals(spark, [build("E1", "B-2", "n/a")]) == {"B-2": (1, None)}


def test_record_types_are_case_sensitive(spark):
    rows = [build("E1", "B-1"), ("E2", "B-1", "C1", "1", "10", "build", None, T0),
            ("W1", "B-1", "C1", "1", "1", "withdrawal", "E1", T0)]
    assert totals(spark, rows) == {"B-1": (1, 10)}


def test_large_totals_keep_exact_digits_and_overflow_fails(spark):
    assert totals(spark, [build("E1", "B-1", "9007199254740993")]) == {"B-1": (1, 9007199254740993)}
    import pytest
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW|overflow"):
        totals(spark, [build("E1", "B-1", "9223372036854775807"), build("E2", "B-1", "1")])


def test_order_is_bytewise_with_null_last(spark):
    rows = [build("E1", "B-9"), build("E2", "B-10"), build("E3", None), build("E4", "b-1"), build("E5", "B-１")]
    ordered = rc.ordered_bundles(rc.reconcile(manifest_rows(spark, rows))["bundles"]).collect()
    assert [r["bundle_id"] for r in ordered] == ["B-10", "B-9", "B-１", "b-1", None]
    assert [r["bundle_pos"] for r in ordered] == [1, 2, 3, 4, 5]


def test_positions_are_consecutive_across_partitions(spark):
    from buildledger.operators.positions import with_positions
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    out = with_positions(df.repartition(7), [F.col("k").asc()], "pos").collect()
    assert [r["pos"] for r in out] == list(range(1, 5001))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)


ids = st.sampled_from(["E1", "E2", "E3", "W1", None])
row = st.one_of(
    st.tuples(ids, st.sampled_from(["B-1", "B-2", None]), st.just("C"), st.sampled_from(["1", "2"]),
              st.sampled_from(["1", "01", "n/a", "7"]), st.just("BUILD"), st.none(), st.just(T0)),
    st.tuples(st.sampled_from(["W1", "W2"]), st.just("B-1"), st.just("C"), st.just("1"), st.just("1"),
              st.just("WITHDRAWAL"), ids, st.just(T0)))


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=12), st.randoms())
def test_shuffling_or_repeating_rows_changes_nothing(spark, rows, rnd):
    base = totals(spark, rows)
    shuffled = rows + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    assert totals(spark, shuffled) == base


ids = st.sampled_from(["E1", "E2", "E3", "", None])
logs = st.lists(st.one_of(st.builds(build, ids, st.sampled_from(["B-1", "B-2", None]), st.sampled_from(["0", "7", "n/a"])),
                          st.builds(withdraw, ids, ids)), max_size=8)


@settings(max_examples=12, deadline=None)
@given(logs, logs)
def test_changed_totals_are_the_difference_of_two_reconciliations(spark, manifest, added):
    before, after = totals(spark, manifest), totals(spark, manifest + added)
    none = (0, None)
    expected = {b: before.get(b, none) + after.get(b, none) for b in before.keys() | after.keys()
                if before.get(b, none) != after.get(b, none)}
    changed = rc.changed_totals(manifest_rows(spark, manifest), manifest_rows(spark, added)).collect()
    assert {r["bundle_id"]: tuple(r)[1:] for r in changed} == expected and len(changed) == len(expected)
