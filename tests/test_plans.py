"""Plan shape: no cartesian products, nested loops or Python in the reports; pushdown reaches the scan."""

from __future__ import annotations

import pytest

from loadlens.model import read_run
from loadlens.operators import relations as rel
from loadlens.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [reports.overall_report, reports.step_summary_report, reports.api_breakdown_report,
                                    reports.error_summary_report, reports.page_breakdown_report])
def test_reports_have_no_pairwise_joins_or_python(spark, data_root, report):
    text = plan_text(report(read_run(spark, f"{data_root}/sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_filters_reach_the_scan(spark, data_root):
    run = read_run(spark, f"{data_root}/sf0.001")
    tx_plan = plan_text(rel.successful_tx(run.tx))
    assert "PushedFilters: [IsNotNull(success), EqualTo(success,1)]" in tx_plan
    api_plan = plan_text(rel.path_prefix_filter(run.requests.select("path"), "/app/api"))
    assert "GreaterThanOrEqual(path,/APP/API)" in api_plan and "LessThan(path,/app/apj)" in api_plan
    assert "ReadSchema: struct<path:string>" in api_plan


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_overall_report_reads_and_shuffles_steps_once(spark, data_root):
    run = read_run(spark, f"{data_root}/sf0.001")
    text = final_plan(reports.overall_stats(run))
    assert text.count("step.parquet") == 1
    assert "ReusedExchange" in text
