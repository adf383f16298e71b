"""Approximate summaries, latency bands, failure model and tail-latency attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.model import read_run, read_table
from loadlens.operators import relations as rel
from loadlens.plans import insights


def approx_step_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    step = read_table(spark, folder, "step")
    return insights.approx_step_percentiles(rel.unique_steps(step.select("tx_id", "step_id", "label", "time_active")))


def approx_distinct_paths(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("step", "requests"))
    return insights.approx_distinct_paths(run.step, run.requests)


def approx_top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_endpoints(read_table(spark, folder, "requests"), k=20)


def latency_bands(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return insights.latency_bands(run.step, run.tx, k=3)


def tx_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    return insights.tx_failure_model(run.step, run.requests, run.tx)


def slow_step_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    return insights.slow_step_root_cause(run.step, run.requests, run.tx)
