"""Time-based analyses, rankings and data-quality jobs over one run's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.model import read_run, read_table
from loadlens.plans import diagnosis, endpoints, failures, quality, rankings, timeline
from loadlens.session import new_work_dir


def step_stats_hourly(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return timeline.step_stats_hourly(run.step, run.tx)


def throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.throughput_per_minute(read_table(spark, folder, "tx"))


def error_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.error_rate_hourly(read_table(spark, folder, "tx"))


def soak_drift(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return timeline.soak_drift(run.step, run.tx)


def slowest_requests_top(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.slowest_requests_top(read_table(spark, folder, "requests"), k=100)


def slowest_tx_per_script(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx", "step"))
    return rankings.slowest_tx_per_script(run.step, run.tx, run.scripts, k=5)


def tx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx", "step"))
    return rankings.tx_duration_percentiles(run.step, run.tx, run.scripts)


def orphan_requests(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("step", "requests"))
    return quality.orphan_requests(run.step, run.requests)


def steps_without_requests(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("step", "requests"))
    return quality.steps_without_requests(run.step, run.requests)


def run_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.run_integrity_check(read_run(spark, folder))


def dedup_run_tables(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return quality.dedup_tables(spark, run.tx, run.step, new_work_dir(spark, "dedup_run_tables"))


def failure_points(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx", "step"))
    return diagnosis.failure_points(run.step, run.tx, run.scripts)


def load_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return diagnosis.load_response_curve(run.step, run.tx)


def script_interference(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return diagnosis.script_interference(run.step, run.tx)


def step_request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    return diagnosis.step_request_coverage(run.step, run.tx, run.requests)


def path_templates(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    return endpoints.path_templates(run.step, run.tx, run.requests)


def request_critical_path(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    return endpoints.request_critical_path(run.step, run.tx, run.requests)


def error_templates(spark: SparkSession, folder: str) -> DataFrame:
    return failures.error_templates(read_table(spark, folder, "tx"))


def failing_step_sequences(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return failures.failing_step_sequences(run.step, run.tx)


def slow_periods(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.slow_periods(read_table(spark, folder, "step"))
