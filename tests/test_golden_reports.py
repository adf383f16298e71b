"""The five reports on the golden run, in order."""

from __future__ import annotations

import pytest

from golden import golden_run
from loadlens.plans import reports


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("position").collect()]


@pytest.mark.parametrize("copies", [False, True])
def test_overall_report(spark, copies):
    out = reports.overall_report(golden_run(spark, copies))
    cols = ["label", "script_name", "n", "min_s", "max_s", "avg_s", "std_s", "avg_bytes", "p85_s", "p90_s", "p95_s"]
    assert rows(out, cols) == [
        ("login", "checkout", 3, 1.0, 1.6, 1.3, 0.2, 200.0, 9.0, 0.0, 0.0),
        ("query", "search", 1, 2.3, 2.3, 2.3, 0.0, 400.0, 0.0, 0.0, 0.0),
        ("user's cart", "checkout", 1, 0.5, 0.5, 0.5, 0.0, 50.0, 0.0, 0.0, 0.0),
    ]
    assert [r.position for r in out.orderBy("position").collect()] == [1, 2, 3]


def test_step_summary_report(spark):
    out = reports.step_summary_report(golden_run(spark))
    cols = ["label", "n", "min_s", "max_s", "avg_s", "p85_s", "p90_s", "p95_s", "std_s", "avg_bytes"]
    assert rows(out, cols) == [
        ("login", 4, 1.0, 1.6, 1.3, 9.0, 0.0, 0.0, 0.2, 175.0),
        ("query", 1, 2.3, 2.3, 2.3, 0.0, 0.0, 0.0, 0.0, 400.0),
        ("user's cart", 1, 0.5, 0.5, 0.5, 0.0, 0.0, 0.0, 0.0, 50.0),
    ]


def test_api_breakdown_report(spark):
    out = reports.api_breakdown_report(golden_run(spark))
    cols = ["label", "path", "avg_ms", "min_ms", "max_ms", "std_ms", "avg_bytes"]
    assert rows(out, cols) == [
        ("login", "/app/api/me", 500.0, 500.0, 500.0, 0.0, 40.0),
        ("login", "/app/api/auth", 300.0, 200.0, 400.0, 100.0, 20.0),
        ("query", "/APP/API/find", 700.0, 700.0, 700.0, 0.0, 70.0),
    ]


def test_error_summary_report(spark):
    out = reports.error_summary_report(golden_run(spark))
    assert rows(out, ["err_msg", "err_count", "script_id", "script_name"]) == [
        ("http 500", 1, 4, "broken"),
        (None, 0, 1, "search"),
        ("timeout", 2, 1, "search"),
    ]


def test_page_breakdown_report(spark):
    out = reports.page_breakdown_report(golden_run(spark, repeat_copies=True))
    assert rows(out, ["label", "path", "tx_id", "time_active", "script_id", "script_name"]) == [
        ("login", None, 20, None, 2, "checkout"),
        ("user's cart", "/app/api/cart", 20, 300, 2, "checkout"),
        ("login", "/app/api/auth", 10, 200, 1, "search"),
        ("login", "/static/a.css", 10, 50, 1, "search"),
        ("query", None, 10, None, 1, "search"),
    ]


def test_empty_run_keeps_schema(spark):
    run = golden_run(spark)
    empty = run.with_tables(tx=run.tx.limit(0))
    for report in (reports.overall_report, reports.error_summary_report, reports.page_breakdown_report):
        df = report(empty)
        assert "position" in df.columns
        df.collect()
