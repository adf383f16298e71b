"""Analyses that look for patterns, against plain Python over all rows of a small run."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest

from loadlens.jobs import run_analyses
from loadlens.plans import endpoints, failures, timeline


@pytest.fixture(scope="module")
def run(spark, data_root):
    """The tables of the smallest run, as DataFrames and as rows without copies."""
    frames = {t: spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("tx", "step", "requests")}
    rows = {t: df.collect() for t, df in frames.items()}
    tx = {r.tx_id: r for r in rows["tx"]}
    step = {(r.tx_id, r.step_id): r for r in rows["step"]}
    return frames, tx, step, rows["requests"]


def same(found, expected):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in found}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert [v is None for v in found[key]] == [v is None for v in values], key
        assert [v or 0 for v in found[key]] == pytest.approx([v or 0 for v in values], rel=1e-9, abs=1e-9), key


@pytest.mark.parametrize("most", [50, 3])
def test_path_templates(run, most):
    frames, tx, step, requests = run
    taken = [(step[r.tx_id, r.step_id].label, r) for r in requests if r.path is not None and (r.tx_id, r.step_id) in step and tx[r.tx_id].success == 1]
    parts = {r.path: r.path.split("/") for _, r in taken}
    template = {p: [] for p in parts}
    for level in range(max(map(len, parts.values()))):
        nodes = defaultdict(Counter)
        for _, r in taken:
            if level < len(parts[r.path]):
                nodes[tuple(template[r.path])][parts[r.path][level]] += 1
        nodes = {node: (len(c) > most, c) for node, c in nodes.items()}
        for path, p in parts.items():
            if level < len(p):
                wide, c = nodes[tuple(template[path])]
                template[path] = [*template[path], "*" if wide and c[p[level]] * 100 < 2 * c.total() else p[level]]
    groups = defaultdict(list)
    for label, r in taken:
        groups[label, "/".join(template[r.path])].append(r)
    expected = {}
    for key, rows in groups.items():
        ms, size = [r.time_active for r in rows if r.time_active is not None], [r.bytes for r in rows if r.bytes is not None]
        expected[key] = (len({r.path for r in rows}), len(rows), fmean(ms) if ms else None, min(ms, default=None), max(ms, default=None),
                         pstdev(ms) if ms else None, fmean(size) if size else None)
    same(endpoints.path_templates(frames["step"], frames["tx"], frames["requests"], most_segments=most).collect(), expected)


def test_request_critical_path(run):
    frames, tx, step, requests = run
    calls, total, waited, chosen = defaultdict(set), Counter(), Counter(), Counter()

    def micros(t):
        return round(t.timestamp() * 1e6)

    for r in requests:
        if r.start_ts and (r.time_active or 0) > 0:
            calls[r.tx_id, r.step_id].add((micros(r.start_ts), micros(r.start_ts) + r.time_active * 1000, r.path))
    for key, s in step.items():
        if tx[s.tx_id].success != 1 or not s.start_ts or (s.time_active or 0) <= 0:
            continue
        total[s.label] += s.time_active
        begin = micros(s.start_ts)
        end = begin + s.time_active * 1000
        left, paths, limit = [(a, min(b, end), p) for a, b, p in calls[key] if begin <= a < end], set(), end
        while fit := [c for c in left if c[1] <= limit]:
            best = min(fit, key=lambda c: (-c[1], c[0] - c[1], c[2] is not None, c[2] or ""))
            waited[s.label, best[2]] += best[1] - best[0]
            paths.add(best[2])
            limit = best[0]
        chosen.update((s.label, p) for p in paths)
    expected = {k: (chosen[k], w / 1e6, w / 1000 / total[k[0]]) for k, w in waited.items()}
    same(endpoints.request_critical_path(frames["step"], frames["tx"], frames["requests"]).collect(), expected)


def form(message):
    text = re.sub("[0-9]+", "#", re.sub("[A-Z]", lambda m: m[0].lower(), message))
    lines = [re.sub("[ \t\r]+", " ", line).strip(" ") for line in text.split("\n")]
    return " ".join(dict.fromkeys(line for line in lines if line))


def test_error_templates(spark, run):
    # Made-up messages: users vary in one place, and a long trace repeats its lines.
    users = [(100_000 + i, i % 3, 0, f"User {name} not found\n  at line {i}\n  at line {i + 1}", None) for i, name in enumerate("ann bob cid dan eve fay gus hal ida jon kim".split())]
    users += [(200_000, 1, 0, "", None), (200_001, 1, 1, "User ann not found", None), (200_002, None, 0, "x " * 3000, None)]
    tx = run[0]["tx"].unionByName(spark.createDataFrame(users, "tx_id long, script_id long, success int, err_msg string, start_ts timestamp"))
    rows = [r for r in {r.tx_id: r for r in tx.collect()}.values() if r.err_msg is not None]
    places = defaultdict(set)
    for f in {form(r.err_msg) for r in rows}:
        words = f.split(" ")
        for i, w in enumerate(words if len(words) > 1 else []):
            places[i, *words[:i], None, *words[i + 1 :]].add(w)
    groups = defaultdict(list)
    for r in rows:
        words = form(r.err_msg).split(" ")
        groups[" ".join("*" if len(places[i, *words[:i], None, *words[i + 1 :]]) >= 10 else w for i, w in enumerate(words))].append(r)
    expected = {(t, len({r.err_msg for r in g}), len(g), len({r.script_id for r in g} - {None}), min((r.start_ts for r in g if r.start_ts), default=None),
                 max((r.start_ts for r in g if r.start_ts), default=None)) for t, g in groups.items()}
    assert "user * not found at line #" in groups
    assert {tuple(r) for r in failures.error_templates(tx).collect()} == expected


def test_failing_step_sequences(run):
    frames, tx, step, _ = run
    flows = defaultdict(list)
    for key in sorted(step):
        flows[key[0]].append(step[key].label or "")
    here, anywhere, failed = Counter(), Counter(), sum(t.success == 0 for t in tx.values())
    for i, t in tx.items():
        labels = flows[i]
        if t.success == 0:
            here.update({" > ".join(labels[k:]) for k in range(len(labels))})
        if t.success in (0, 1):
            anywhere.update({(t.success, " > ".join(labels[a:b])) for a in range(len(labels)) for b in range(a + 1, len(labels) + 1)})
    expected = {(s, n, anywhere[0, s], anywhere[1, s], n / (anywhere[0, s] + anywhere[1, s])) for s, n in here.items() if n * 100 >= failed}
    assert len(expected) > 3
    assert {tuple(r) for r in failures.failing_step_sequences(frames["step"], frames["tx"]).collect()} == expected


def test_slow_periods_for_any_block_length(run):
    frames, _, step, _ = run
    labels, expected = defaultdict(list), {}
    for s in step.values():
        labels[s.label].append(s)
    for label, steps in labels.items():
        ms = sorted(s.time_active for s in steps if s.time_active is not None)
        limit = next((v for v in ms if 100 * sum(x < v for x in ms) > 90 * len(steps)), None)
        if limit is None:
            continue
        instants = defaultdict(list)
        for s in steps:
            if s.start_ts and s.time_active is not None:
                instants[s.start_ts].append(s.time_active)
        at, best = sorted(instants), (0,)
        for i in range(len(at)):
            score = 0
            for j in range(i, len(at)):
                score += sum(4 if v >= limit else -1 for v in instants[at[j]])
                best = min(best, (-score, at[i], at[j])) if score > 0 else best
        if len(best) > 1:
            inside = [v for t in at if best[1] <= t <= best[2] for v in instants[t]]
            others = [v for t in at if not best[1] <= t <= best[2] for v in instants[t]]
            expected[label, best[1]] = (best[2], len(inside), sum(v >= limit for v in inside), fmean(inside) / 1000, fmean(others) / 1000 if others else None)
    for seconds in (60, 86_400, 1):
        found = {tuple(r)[:2]: tuple(r)[2:] for r in timeline.slow_periods(frames["step"], block_seconds=seconds).collect()}
        assert found.keys() == expected.keys()
        for key, (to, *numbers) in expected.items():
            assert found[key][0] == to and list(found[key][1:]) == pytest.approx(numbers)


def test_jobs_run_on_a_folder(spark, data_root):
    for job in (run_analyses.path_templates, run_analyses.request_critical_path, run_analyses.error_templates, run_analyses.failing_step_sequences,
                run_analyses.slow_periods):
        assert job(spark, f"{data_root}/sf0.001").count() > 0
