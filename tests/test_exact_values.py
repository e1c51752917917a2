"""Values at the edges: JSON text with something behind it, deep nesting, large sums, line ends, constant sizes."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from buildledger.functions.canonical import canonical_text
from buildledger.functions.manifest import recorded_instant, size_to_bigint
from buildledger.functions.requests import parse_body
from buildledger.operators.build_stats import build_size_anomalies
from buildledger.operators.manifest_audit import withdrawal_chains
from buildledger.operators.reconcile import bundle_totals
from buildledger.plans import manifest_jobs
from manifest_builder import manifest_rows


def test_only_text_that_is_one_json_value_parses(spark):
    good = ['{"a":1}', ' {"a":[1,2]}\n', "[1]", "3", '"x"', "null", '{"a":1,"a":2}']
    bad = ['{"a":1} trailing', '{"a":1}{"x":2}', '{"a":1}]', '{"a":1},{"b":2}', '1],[2', "", "{", '{"a":1}}', '1,"b":2']
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string").select("text", parse_body(F.col("text")).isNotNull().alias("ok")).collect()
    assert [r.text for r in rows if r.ok] == good


def test_deep_values_have_a_canonical_form():
    text = '{"b":[' * 450 + "1.0" + "]}" * 450
    assert canonical_text(text) == text.replace("1.0", "1")
    assert canonical_text("1e400") is None and canonical_text("[1e0, {}, []]") == "[1,{},[]]"


def test_totals_do_not_depend_on_row_order(spark):
    sizes = [9223372036854775807, 5, -100]
    for order in (sizes, sizes[::-1], [sizes[1], sizes[0], sizes[2]]):
        builds = spark.createDataFrame([("B", s) for s in order], "bundle_id string, size_bytes long").coalesce(1)
        assert bundle_totals(builds).first().total_bytes == sum(sizes)


def test_a_line_end_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("12\n", "2026-06-02T09:31:00Z\n", "12", "2026-06-02T09:31:00Z")], "a string, b string, c string, d string").select(
        size_to_bigint(F.col("a")), recorded_instant(F.col("b")), size_to_bigint(F.col("c")), recorded_instant(F.col("d"))).first()
    assert row[0] is None and row[1] is None and row[2] == 12 and row[3] is not None


def test_an_outlier_among_equal_sizes_is_found(spark):
    rows = [(f"e{k}", "B", "even", "1", 1000) for k in range(9)] + [("huge", "B", "even", "1", 10**9)]
    rows += [(f"v{k}", "B", "varied", "1", 900 + 20 * k) for k in range(10)]
    found = build_size_anomalies(spark.createDataFrame(rows, "entry_id string, bundle_id string, component_id string, version string, size_bytes long"))
    assert [r.entry_id for r in found.collect()] == ["huge"]


def test_a_chain_of_withdrawals_is_followed_to_its_end(spark):
    rows = [(f"w{k}", "B", None, None, None, "WITHDRAWAL", f"w{k + 1}", None) for k in range(12)]
    depths = {r.entry_id: r.depth for r in withdrawal_chains(manifest_rows(spark, rows)).collect()}
    assert depths == {f"w{k}": 12 - k for k in range(12)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_bundle_totals_equal_a_plain_count(spark, data_root, scale):
    rows = {tuple(r) for r in manifest_jobs.normalize_manifest_job(spark, f"{data_root}/{scale}").select(
        "entry_id", "bundle_id", "component_id", "version", "size_bytes", "record_type", "supersedes_id", "recorded_at").collect()}
    cancelled = {r[6] for r in rows if r[5] == "WITHDRAWAL" and r[6]}
    alive = [r for r in rows if r[5] == "BUILD" and r[0] not in cancelled and (r[0] is not None or not cancelled)]
    sizes = defaultdict(list)
    for r in alive:
        sizes[r[1]] += [r[4]] if r[4] is not None else []
    expected = {b: (n, sum(sizes[b]) if sizes[b] else None) for b, n in Counter(r[1] for r in alive).items()}
    found = manifest_jobs.bundle_totals_job(spark, f"{data_root}/{scale}").collect()
    assert {r.bundle_id: (r.artifact_count, r.total_bytes) for r in found} == expected and len(found) == len(expected)
