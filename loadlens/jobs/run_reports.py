"""Reports and building blocks over one run's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.model import read_run, read_table
from loadlens.operators import percentiles as pct
from loadlens.operators import relations as rel
from loadlens.operators import stats
from loadlens.plans import reports


# --- reports -------------------------------------------------------------------


def overall_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_report(read_run(spark, folder, ("scripts", "tx", "step")))


def step_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.step_summary_report(read_run(spark, folder, ("tx", "step")))


def api_breakdown_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.api_breakdown_report(read_run(spark, folder, ("tx", "step", "requests")))


def error_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.error_summary_report(read_run(spark, folder, ("scripts", "tx")))


def page_breakdown_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.page_breakdown_report(read_run(spark, folder))


def step_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.step_labels_report(read_run(spark, folder, ("tx", "step")))


# --- statistics ------------------------------------------------------------------


def step_stats(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return stats.step_stats(run.step, run.tx)


def step_stats_with_script(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx", "step"))
    return stats.step_stats_with_script(run.step, run.tx, run.scripts)


def script_step_stats(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx", "step"))
    return stats.script_step_stats(run.step, run.tx, run.scripts)


def step_stats_label_folded(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return stats.step_stats_label_folded(run.step, run.tx)


def step_stats_label_folded_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.step_percentiles_label_folded(read_table(spark, folder, "step"))


def api_stats(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    return stats.api_stats(rel.requests_with_step(run.requests, run.step, run.tx))


def error_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.error_counts(read_table(spark, folder, "tx"))


def error_counts_by_script(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx"))
    return stats.error_counts_by_script(run.tx, run.scripts)


def script_tx_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx"))
    return stats.script_tx_summary(run.tx, run.scripts)


# --- percentile rule, step by step ---------------------------------------------


def _all_steps(spark: SparkSession, folder: str) -> DataFrame:
    step = read_table(spark, folder, "step")
    return rel.unique_steps(step.select("tx_id", "step_id", "label", "time_active"))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return pct.latency_histogram(_all_steps(spark, folder))


def label_totals(spark: SparkSession, folder: str) -> DataFrame:
    return pct.group_totals(_all_steps(spark, folder))


def count_below(spark: SparkSession, folder: str) -> DataFrame:
    return pct.count_below(_all_steps(spark, folder))


def share_below(spark: SparkSession, folder: str) -> DataFrame:
    return pct.share_below(_all_steps(spark, folder))


def percentile_candidates(spark: SparkSession, folder: str, threshold: int = 85) -> DataFrame:
    return pct.percentile_candidates(_all_steps(spark, folder), threshold)


def step_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.all_step_percentiles(read_table(spark, folder, "step"))


def step_percentiles_successful(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    return reports.successful_step_percentiles(run.step, run.tx)


def api_percentiles(spark: SparkSession, folder: str, prefix: str = reports.API_PREFIX) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    api = rel.requests_with_step(rel.path_prefix_filter(run.requests, prefix), run.step, run.tx)
    raw = pct.rank_rule_percentiles(api, ["label", "path"], "time_active")
    return raw.select("label", "path", "n", F.col("p85").alias("p85_ms"), F.col("p90").alias("p90_ms"),
                      F.col("p95").alias("p95_ms"))


# --- filters and joins -------------------------------------------------------------


def successful_tx(spark: SparkSession, folder: str) -> DataFrame:
    return rel.unique_tx(rel.successful_tx(read_table(spark, folder, "tx")))


def step_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    return rel.unique_steps(rel.step_range_filter(read_table(spark, folder, "step")))


def api_requests(spark: SparkSession, folder: str, prefix: str = reports.API_PREFIX) -> DataFrame:
    return rel.path_prefix_filter(read_table(spark, folder, "requests"), prefix)


def label_lookup(spark: SparkSession, folder: str, label: str = "login") -> DataFrame:
    return rel.label_lookup(read_table(spark, folder, "step"), label)


def script_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return rel.script_catalog(read_table(spark, folder, "scripts"))


def steps_of_successful_tx(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    out = rel.steps_of_successful_tx(run.step, run.tx)
    return out.select("tx_id", "step_id", "step", "label", "time_active", "bytes", "script_id")


def steps_with_script(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx", "step"))
    out = rel.steps_with_script(run.step, run.tx, run.scripts)
    return out.select("tx_id", "step_id", "step", "label", "time_active", "bytes", "script_id", "script_name")


def requests_with_step(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    return rel.requests_with_step(run.requests, run.step, run.tx)


def tx_by_script(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx"))
    return rel.tx_by_script(run.tx, run.scripts)


def successful_tx_by_script(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx"))
    return rel.successful_tx_by_script(run.tx, run.scripts)


def sample_tx_per_script(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx"))
    return rel.sample_tx_per_script(run.tx, run.scripts)


def restrict_to_sampled_tx(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("scripts", "tx", "step"))
    sample = rel.sample_tx_per_script(run.tx, run.scripts)
    return rel.restrict_to_sampled_tx(run.step, sample)


def steps_with_requests(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder)
    out = rel.steps_with_requests(run.step, run.requests, run.tx, run.scripts)
    return out.select("label", "path", "url", "tx_id", "step_id", "time_active", "script_id", "script_name")


def script_step_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-rule percentiles per known script and label over successful transactions."""
    run = read_run(spark, folder, ("scripts", "tx", "step"))
    steps = rel.steps_with_script(run.step.select("tx_id", "step_id", "label", "time_active"), run.tx, run.scripts)
    raw = pct.rank_rule_percentiles(steps, ["script_id", "label"], "time_active")
    return raw.select("script_id", "label", "n",
                      *[(F.col(f"p{x}") / F.lit(1000.0)).alias(f"p{x}_s") for x in (85, 90, 95)])
