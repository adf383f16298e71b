"""The percentile rank rule: fixed vectors and a brute-force comparison."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadlens.operators import percentiles as pct

SCHEMA = "label string, time_active bigint"


def brute_force(values, x):
    """Smallest v with (rows strictly below v) * 100 > x * n, n counting NULLs; 0 if none."""
    n = len(values)
    present = [v for v in values if v is not None]
    hits = [v for v in sorted(set(present)) if sum(1 for w in present if w < v) * 100 > x * n]
    return hits[0] if hits else 0


VECTORS = [
    ("1..100", list(range(1, 101)), (87, 92, 97)),
    ("1..6", list(range(1, 7)), (0, 0, 0)),
    ("1..7", list(range(1, 8)), (7, 0, 0)),
    ("1..10", list(range(1, 11)), (10, 0, 0)),
    ("1..11", list(range(1, 12)), (11, 11, 0)),
    ("1..20", list(range(1, 21)), (19, 20, 0)),
    ("1..21", list(range(1, 22)), (19, 20, 21)),
    ("fifty 5s", [5] * 50, (0, 0, 0)),
    ("ninety 1s, nine 2s, one 3", [1] * 90 + [2] * 9 + [3], (2, 3, 3)),
    ("1..80 and twenty 500s", list(range(1, 81)) + [500] * 20, (0, 0, 0)),
    ("1..90 and ten NULLs", list(range(1, 91)) + [None] * 10, (87, 0, 0)),
    ("five NULLs", [None] * 5, (0, 0, 0)),
]


def test_fixed_vectors(spark):
    rows = [(name, v) for name, values, _ in VECTORS for v in values]
    out = pct.rank_rule_percentiles(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r.label: (r.p85, r.p90, r.p95) for r in out}
    for name, values, want in VECTORS:
        assert got[name] == want, name
        assert want == tuple(brute_force(values, x) for x in (85, 90, 95))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-3, 5000))), min_size=1, max_size=120),
       st.sampled_from([1, 3, 10]))
def test_matches_brute_force(spark, rows, bits):
    df = spark.createDataFrame(rows, SCHEMA)
    out = pct.rank_rule_percentiles(df, bucket_bits=bits).collect()
    groups = {}
    for label, v in rows:
        groups.setdefault(label, []).append(v)
    got = {r.label: (r.n, r.p85, r.p90, r.p95) for r in out}
    assert set(got) == set(groups)
    for label, values in groups.items():
        assert got[label] == (len(values), *[brute_force(values, x) for x in (85, 90, 95)])


def test_count_and_share_below(spark):
    rows = [("a", v) for v in [5, 5, 7, 9, None, 9, 12]] + [("b", 3), ("b", 3), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    below = {(r.label, r.time_active): r.below for r in pct.count_below(df).collect()}
    assert below == {("a", 7): 2, ("a", 9): 3, ("a", 12): 5, (None, 2): 1}
    share = {(r.label, r.time_active): (r.below, r.n, r.share) for r in pct.share_below(df).collect()}
    assert share[("a", 9)] == (3, 7, 3 / 7)
    cand = {(r.label, r.time_active) for r in pct.percentile_candidates(df, 50).collect()}
    assert cand == {("a", 12)}
    totals = {r.label: r.n for r in pct.group_totals(df).collect()}
    assert totals == {"a": 7, "b": 2, None: 2}


@pytest.mark.parametrize("bits", [0, 4, 20])
def test_bucket_width_does_not_change_result(spark, bits):
    rows = [("x", v) for v in list(range(0, 3000, 7)) + [-1, -1, 0, None]]
    df = spark.createDataFrame(rows, SCHEMA)
    base = pct.rank_rule_percentiles(df, bucket_bits=10).collect()
    other = pct.rank_rule_percentiles(df, bucket_bits=bits).collect()
    assert base == other
