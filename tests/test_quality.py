"""Integrity counts, anti joins and de-duplication."""

from __future__ import annotations

import pytest

from golden import golden_run
from loadlens.model import MissingColumnsError, Run
from loadlens.plans import quality


def test_integrity_counts(spark):
    run = golden_run(spark, repeat_copies=True)
    extra = spark.createDataFrame([(10, 1, "/x", "u", 1, 1, None), (999, 1, "/orphan", "u", 1, 1, None)],
                                  run.requests.schema)
    run = run.with_tables(requests=run.requests.unionByName(extra))
    got = {r.table_name: (r.rows, r.null_key, r.repeated, r.key_conflicts, r.orphans)
           for r in quality.run_integrity_check(run).collect()}
    assert got == {"scripts": (4, 0, 0, 0, 0), "tx": (14, 0, 7, 0, 2), "step": (20, 0, 10, 0, 0),
                   "requests": (9, 0, 0, 0, 1)}


def test_integrity_fails_on_missing_columns(spark):
    run = golden_run(spark)
    with pytest.raises(MissingColumnsError):
        quality.run_integrity_check(run.with_tables(step=run.step.drop("label")))


def test_orphans_and_steps_without_requests(spark):
    run = golden_run(spark)
    assert quality.orphan_requests(run.step, run.requests).count() == 0
    keys = {(r.tx_id, r.step_id) for r in quality.steps_without_requests(run.step, run.requests).collect()}
    assert keys == {(10, 2), (20, 1), (21, 1), (40, 1)}


def test_dedup_writes_one_row_per_key_and_fails_on_conflicts(spark, scratch):
    run = golden_run(spark, repeat_copies=True)
    out = quality.dedup_tables(spark, run.tx, run.step, f"{scratch}/clean")
    assert {r.table_name: (r.rows_in, r.rows_out) for r in out.collect()} == {"tx": (14, 7), "step": (20, 10)}
    bad_tx = run.tx.unionByName(spark.createDataFrame([(10, 1, 0, "changed", None)], run.tx.schema))
    with pytest.raises(Exception, match="conflicting copies"):
        quality.dedup_tables(spark, bad_tx, run.step, f"{scratch}/bad")
