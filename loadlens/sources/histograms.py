"""Step durations of each stored run as a histogram, so that figures over all runs never read earlier runs again.

``histograms.parquet/run_name=<run>/`` in a run store counts the run's steps per label and duration. The list ``_histograms.parquet`` names the
complete ones and grows only after they are written, so an interrupted update is repeated and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import relations as rel
from loadlens.operators.percentiles import DEFAULT_PCTS, latency_histogram
from loadlens.sources.store import read_parquet_or_empty, read_store_table, stored_runs, write_runs
from loadlens.streaming.live import percentiles_from_histogram

SCHEMA = "label string, time_active bigint, r bigint, run_name string"


def _complete(spark: SparkSession, store: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{store}/_histograms.parquet", "run_name string").distinct()


def add_histograms(spark: SparkSession, store: str) -> None:
    """Write the histograms of the stored runs that have none yet; only those runs are read."""
    new = rel.checked_broadcast(stored_runs(spark, store).select("run_name").join(_complete(spark, store), "run_name", "left_anti"))
    steps = read_store_table(spark, store, "step").join(new, "run_name", "left_semi")
    steps = rel.unique_steps(steps.select("run_name", "tx_id", "step_id", "label", "time_active"), ("run_name",))
    write_runs(latency_histogram(steps, ("run_name", "label")), f"{store}/histograms.parquet")
    new.write.mode("append").parquet(f"{store}/_histograms.parquet")


def percentiles_over_runs(spark: SparkSession, store: str, pcts=DEFAULT_PCTS) -> DataFrame:
    """Per label over all runs with a histogram: ``n_runs``, ``n`` and the percentiles of step duration by the rank rule."""
    rows = read_parquet_or_empty(spark, f"{store}/histograms.parquet", SCHEMA).join(_complete(spark, store), "run_name", "left_semi")
    per_run = rows.groupBy("label", "run_name").agg(F.sum("r").alias("n"))
    totals = per_run.groupBy("label").agg(F.count(F.lit(1)).alias("n_runs"), F.sum("n").alias("n"))
    merged = rows.groupBy("label", "time_active").agg(F.sum("r").alias("r"))
    return rel.join_null_safe(totals, percentiles_from_histogram(merged, pcts=pcts), ["label"])
