"""Failure points, load response, request coverage and change points on small made-up runs."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from loadlens.plans import diagnosis

T0 = datetime(2026, 3, 2, 10, 0, 0)


def at(ms):
    return T0 + timedelta(milliseconds=ms)


@pytest.fixture(scope="module")
def run(spark):
    tx = [(1, 7, 1, None, at(0)), (1, 7, 1, None, at(0)), (2, 7, 0, "timeout", at(500)), (3, 7, 0, "timeout", at(5000)), (4, None, 0, None, None)]
    step = [(1, 1, 1, "login", 1000, 0, at(0)), (1, 2, 2, "search", 1000, 0, at(1000)), (1, 2, 2, "search", 1000, 0, at(1000)),
            (2, 1, 1, "login", 1500, 0, at(500)), (3, 1, 1, "Login", None, 0, at(5000)), (3, 2, 2, "search", -1, 0, at(5000))]
    requests = [(1, 1, "/a", "", 400, 0, at(-100)), (1, 1, "/b", "", 400, 0, at(200)), (1, 1, "/b", "", 400, 0, at(200)), (1, 1, "/c", "", 900, 0, at(900)),
                (1, 1, "/d", "", 100, 0, at(3000)), (1, 2, "/e", "", None, 0, at(1000))]
    times = "time_active long, bytes long, start_ts timestamp"
    return (spark.createDataFrame(tx, "tx_id long, script_id long, success int, err_msg string, start_ts timestamp"),
            spark.createDataFrame(step, f"tx_id long, step_id long, step int, label string, {times}"),
            spark.createDataFrame(requests, f"tx_id long, step_id long, path string, url string, {times}"))


def test_failure_points(spark, run):
    tx, step, _ = run
    scripts = spark.createDataFrame([(7, "shop")], "script_id long, script_name string")
    rows = {(r.script_id, r.step): tuple(r)[2:] for r in diagnosis.failure_points(step, tx, scripts).collect()}
    assert rows == {(7, 1): ("shop", "login", 3, 1, "timeout"), (7, 2): ("shop", "search", 2, 1, "timeout"), (None, None): (None, None, 1, 1, None)}


def test_load_counts_both_ends_of_a_transaction(run):
    tx, step, _ = run
    rows = {(r.label, r["load"]): tuple(r)[2:5] for r in diagnosis.load_response_curve(step, tx).collect()}
    assert rows == {("login", 1): (1, 0, 1.0), ("login", 2): (1, 1, None), ("search", 2): (1, 0, 1.0), ("Login", 1): (1, 1, None), ("search", 1): (1, 1, None)}


def test_overlapping_requests_cover_once(run):
    tx, step, requests = run
    rows = {r.label: (r.n_steps, round(r.avg_covered_s, 6), round(r.covered_share, 6)) for r in diagnosis.step_request_coverage(step, tx, requests).collect()}
    assert rows == {"login": (1, 0.7, 0.7), "search": (1, 0.0, 0.0)}


def test_change_point_matches_brute_force(spark):
    r = random.Random(4)
    series = {f"s{k}": [r.choice([1.0, 1.5, 2.0, 4.0]) for _ in range(r.randint(1, 9))] for k in range(30)}
    series |= {None: [1.0, 3.0], "flat": [0.1] * 7, "tie": [0.0, 1.0, 0.0]}
    rows = [(label, f"{i:06d}", at(i // 2), v) for label, values in series.items() for i, v in enumerate(values)]
    found = {x.label: x for x in diagnosis.change_points(spark.createDataFrame(rows, "label string, run_name string, began timestamp, value double")).collect()}

    def deviation(values):
        return sum((v - sum(values) / len(values)) ** 2 for v in values)

    assert set(found) == {label for label, values in series.items() if len(values) > 1}
    for label, x in found.items():
        values = series[label]
        cut = min(range(1, len(values)), key=lambda k: (round(deviation(values[:k]) + deviation(values[k:]), 9), k))
        assert (x.n_runs, x.change_run) == (len(values), f"{cut:06d}")
        assert (x.avg_before_s, x.avg_after_s) == pytest.approx((sum(values[:cut]) / cut, sum(values[cut:]) / (len(values) - cut)))
        if max(values) == min(values):
            assert x.explained is None
        else:
            assert x.explained == pytest.approx(1 - (deviation(values[:cut]) + deviation(values[cut:])) / deviation(values))


@pytest.mark.parametrize("block_seconds", [1, 7, 1000])
def test_interference_matches_brute_force(spark, block_seconds):
    r = random.Random(6)
    tx, step = [], []
    for i in range(60):
        start = r.choice([None, *range(0, 30_000, 500)])
        tx.append((i, r.choice([None, 1, 2, 3]), r.choice([1, 1, 0]), start))
        step += [(i, k, r.choice([None, "a", "b"]), r.choice([None, -5, 500, 2000, 9000]), r.choice([None, *range(0, 30_000, 500)])) for k in range(3)]
    flights = {i: (s, max([s, *(b + max(ms or 0, 0) for t, _, _, ms, b in step if t == i and b is not None)])) for i, _, _, s in tx if s is not None}
    expected = {}
    for label in (None, "a", "b"):
        taken = [(t, ms, b) for t, _, x, ms, b in step if x == label and ms is not None and b is not None and tx[t][2] == 1]
        for script in (1, 2, 3):
            c = [sum(i != t and tx[i][1] == script and a <= b <= z for i, (a, z) in flights.items()) for t, _, b in taken]
            if any(c):
                y = [ms / 1000 for _, ms, _ in taken]
                expected[label, script] = (len(c), np.mean(c), np.polyfit(c, y, 1)[0], np.corrcoef(c, y)[0, 1])
    txs = [(i, s, ok, None if t is None else at(t)) for i, s, ok, t in tx]
    steps = [(i, k, x, ms, None if t is None else at(t)) for i, k, x, ms, t in step]
    found = diagnosis.script_interference(
        spark.createDataFrame(steps + steps[:9], "tx_id long, step_id long, label string, time_active long, start_ts timestamp"),
        spark.createDataFrame(txs + txs[:9], "tx_id long, script_id long, success int, start_ts timestamp"), block_seconds).collect()
    assert len(found) == len(expected)
    for x in found:
        assert tuple(x)[2:] == pytest.approx(expected[x.label, x.script_id], rel=1e-9)


def test_intervals_of_run_differences(spark):
    r = random.Random(2)
    values = {("r1", "a"): [100, 300], ("r2", "a"): [200], ("r3", "a"): [r.randint(0, 2000) for _ in range(400)], ("r4", "a"): [r.randint(500, 2500) for _ in range(300)],
              ("r1", None): [5], ("r3", None): [7, 7], ("r5", "a"): [1]}
    runs = sorted({run for run, _ in values})
    # The fifth run has no time and is left out; the fourth began before the third.
    began = {"r1": at(0), "r2": at(1), "r4": at(2), "r3": at(3), "r5": None}
    tx = spark.createDataFrame([(run, 1, 7, 1, began[run]) for run in runs], "run_name string, tx_id long, script_id long, success int, start_ts timestamp")
    rows = [(run, 1, i, label, v) for i, (run, label, v) in enumerate((run, label, v) for (run, label), vs in values.items() for v in vs)]
    step = spark.createDataFrame(rows + rows[:2], "run_name string, tx_id long, step_id long, label string, time_active long")
    differences = diagnosis.run_differences(step, tx)
    # The redraws are spread over a given number of tasks: their input is too small for its size to tell how long they take.
    assert "REPARTITION_BY_NUM" in differences._jdf.queryExecution().toString()
    found = {(x.label, x.run_name): x for x in differences.collect()}
    assert {k: x.prev_run for k, x in found.items()} == {("a", "r2"): "r1", ("a", "r4"): "r2", ("a", "r3"): "r4", (None, "r3"): "r1"}
    exact = sorted(0.2 - sum(p) / 2000 for p in itertools.product([100, 300], repeat=2))
    assert (found["a", "r2"].low_s, found["a", "r2"].high_s) == pytest.approx((exact[0], exact[-1]))
    assert tuple(found[None, "r3"])[3:] == pytest.approx((2, 1, 0.002, 0.002, 0.002))
    new, old = (np.array(values[run, "a"]) / 1000 for run in ("r3", "r4"))
    draw = np.random.default_rng(1)
    redrawn = [draw.choice(new, len(new)).mean() - draw.choice(old, len(old)).mean() for _ in range(20_000)]
    x = found["a", "r3"]
    assert x.diff_s == pytest.approx(new.mean() - old.mean())
    assert np.quantile(redrawn, 0.005) < x.low_s < np.quantile(redrawn, 0.05) and np.quantile(redrawn, 0.95) < x.high_s < np.quantile(redrawn, 0.995)
    assert x.high_s < 0
