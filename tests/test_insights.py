"""Approximate summaries against exact answers, bands against brute force, model quality."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from loadlens.model import read_run
from loadlens.operators import relations as rel
from loadlens.plans import insights, rankings


def test_approx_percentiles_within_rank_error(spark, data_root):
    run = read_run(spark, f"{data_root}/sf0.01", ("step",))
    steps = rel.unique_steps(run.step)
    approx = {r.label: r for r in insights.approx_step_percentiles(steps).collect()}
    values = {}
    for r in steps.where("time_active is not null").select("label", "time_active").collect():
        values.setdefault(r.label, []).append(r.time_active)
    for label, vals in values.items():
        vals.sort()
        n = len(vals)
        got = approx[label]
        assert got.n == n
        for q, v in ((0.85, got.q85_s), (0.90, got.q90_s), (0.95, got.q95_s)):
            ranks = [i + 1 for i, x in enumerate(vals) if x / 1000 == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (label, q)


def test_distinct_paths_and_top_endpoints(spark, data_root):
    run = read_run(spark, f"{data_root}/sf0.01", ("step", "requests"))
    est = {r.label: r.n_paths for r in insights.approx_distinct_paths(run.step, run.requests).collect()}
    steps = rel.unique_steps(run.step.select("tx_id", "step_id", "label"))
    exact = run.requests.where("path is not null").join(steps, ["tx_id", "step_id"]).groupBy("label").agg(
        F.countDistinct("path").alias("n"))
    for r in exact.collect():
        assert abs(est[r.label] - r.n) <= 0.05 * r.n
    top = insights.top_endpoints(run.requests, 20).orderBy("rank").collect()
    counts = sorted((r["count"] for r in run.requests.where("path is not null").groupBy("path").count().collect()),
                    reverse=True)
    assert [r.rank for r in top] == list(range(1, 21))
    assert [r.est_count for r in top] == counts[:20]


def test_slowest_requests_keep_ties(spark):
    rows = [(1, 1, "/a", "u", v) for v in [50, 40, 40, 40, 30, None, 10]]
    df = spark.createDataFrame(rows, "tx_id bigint, step_id bigint, path string, url string, time_active bigint")
    got = sorted((r.rank, r.time_active) for r in rankings.slowest_requests_top(df, k=2).collect())
    assert got == [(1, 50), (2, 40), (2, 40), (2, 40)]


def test_latency_bands_are_optimal(spark, data_root):
    run = read_run(spark, f"{data_root}/sf0.001", ("tx", "step"))
    out = insights.latency_bands(run.step, run.tx).collect()
    means = sorted(r.mean_s for r in out)

    def sse(xs):
        m = sum(xs) / len(xs)
        return sum((x - m) ** 2 for x in xs)

    best = min(sse(means[:i]) + sse(means[i:j]) + sse(means[j:])
               for i, j in itertools.combinations(range(1, len(means)), 2))
    got_bands = {}
    for r in out:
        got_bands.setdefault(r.band, []).append(r.mean_s)
    got = sum(sse(v) for v in got_bands.values())
    assert sorted(got_bands) == [1, 2, 3]
    assert abs(got - best) <= 1e-9 * max(best, 1e-12)
    assert max(got_bands[1]) <= min(got_bands[2]) and max(got_bands[2]) <= min(got_bands[3])


def test_failure_model_auc(spark, data_root):
    run = read_run(spark, f"{data_root}/sf0.01", ("tx", "step", "requests"))
    scored = insights.tx_failure_model(run.step, run.requests, run.tx)
    truth = rel.unique_tx(run.tx.select("tx_id", "success")).where("success in (0, 1)")
    rows = scored.join(truth, "tx_id").collect()
    pos = [r.p_fail for r in rows if r.success == 0]
    neg = [r.p_fail for r in rows if r.success == 1]
    assert pos and neg
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.85
    assert all(0.0 <= r.p_fail <= 1.0 for r in rows)
