"""Approximate jobs against exact answers computed by brute force in pandas."""

import math

import pandas as pd

from buildledger.plans import manifest_jobs, request_jobs
from buildledger.operators import build_stats
from buildledger.operators.requests import parse_requests
from buildledger.sources.tables import read_table


def exact_quantile(values, q):
    """Smallest v with at least q*n values at most v."""
    s = sorted(values)
    k = max(1, math.ceil(q * len(s)))
    return s[k - 1]


def within(est, exact, tol=0.05):
    return abs(est - exact) <= tol * max(abs(exact), 1e-9)


def test_bundle_size_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    builds = manifest_jobs.surviving_builds_job(spark, d).toPandas()
    builds = builds[builds["size_bytes"].notna()]
    got = manifest_jobs.approx_bundle_size_quantiles_job(spark, d).toPandas()
    for row in got.itertuples():
        sizes = builds[builds["bundle_id"].isna()]["size_bytes"] if row.bundle_id is None \
            else builds[builds["bundle_id"] == row.bundle_id]["size_bytes"]
        sizes = [int(x) for x in sizes]
        assert row.n == len(sizes)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert within(est, exact_quantile(sizes, q))


def test_arrival_delay_quantiles_and_distinct_tokens(spark, data_root):
    d = f"{data_root}/sf0.01"
    parsed = parse_requests(read_table(spark, d, "publish_requests")).toPandas()
    got = request_jobs.approx_arrival_delay_quantiles_job(spark, d).toPandas()
    timed = parsed[parsed["sent_at"].notna()].copy()
    timed["delay"] = (timed["received_at"] - timed["sent_at"]).dt.total_seconds()
    timed["day"] = timed["received_at"].dt.date
    for row in got.itertuples():
        delays = list(timed[timed["day"] == row.day]["delay"])
        assert row.n == len(delays)
        assert within(row.p50, exact_quantile(delays, 0.5)) and within(row.p99, exact_quantile(delays, 0.99))
    tokens = parsed[parsed["request_token"].notna() & (parsed["request_token"] != "")].copy()
    tokens["day"] = tokens["received_at"].dt.date
    exact = tokens.groupby("day")["request_token"].nunique()
    est = request_jobs.approx_distinct_tokens_daily_job(spark, d).toPandas().set_index("day")["distinct_tokens"]
    assert set(est.index) == set(exact.index)
    assert all(within(est[k], exact[k]) for k in exact.index)


def test_size_anomalies_match_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    builds = manifest_jobs.surviving_builds_job(spark, d)
    got = build_stats.build_size_anomalies(builds, accuracy=1_000_000).toPandas()
    # Collected as Python ints: a float64 column would round sizes above 2**53.
    pdf = pd.DataFrame([r.asDict() for r in builds.collect()], dtype=object)
    pdf = pdf[pdf["size_bytes"].notna() & pdf["component_id"].notna()]
    groups = {comp: [(r.entry_id, int(r.size_bytes)) for r in grp.itertuples()] for comp, grp in pdf.groupby("component_id")}
    medians = {comp: exact_quantile([size for _, size in own], 0.5) for comp, own in groups.items()}
    shares = [abs(size - medians[comp]) / max(abs(medians[comp]), 1) for comp, own in groups.items()
              for _, size in own if size != medians[comp]]
    pooled = exact_quantile(shares, 0.5)
    flagged = set()
    for comp, own in groups.items():
        med = medians[comp]
        mad = exact_quantile([abs(size - med) for _, size in own], 0.5)
        if len(own) < 5 or mad == 0:
            mad = max(abs(med), 1) * pooled
        flagged |= {(comp, entry, size) for entry, size in own if abs(0.6745 * (size - med) / mad) > 3.5}
    got_set = {(r.component_id, r.entry_id, int(r.size_bytes)) for r in got.itertuples()}
    assert got_set == flagged and len(flagged) > 0
