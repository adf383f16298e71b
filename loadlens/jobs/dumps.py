"""Jobs over SQL dump files (table ``dump_lines``: ``file_name, line_no, text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.model import read_table
from loadlens.operators import relations as rel
from loadlens.operators.percentiles import step_percentiles
from loadlens.plans import diagnosis, failures, reports
from loadlens.session import new_work_dir
from loadlens.sources import dump, histograms, store


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines").select("file_name", "line_no", "text")


def dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed tables per file and a rejects table; return load counts read back."""
    out = new_work_dir(spark, "dump_ingest")
    parsed = dump.parse_dump(_lines(spark, folder), staging=f"{out}/_statements")
    for table in dump.DUMP_TABLES:
        parsed.rows(table).write.mode("overwrite").partitionBy("file_name").parquet(f"{out}/{table}.parquet")
    parsed.rejects.write.mode("overwrite").parquet(f"{out}/rejects.parquet")
    files = _lines(spark, folder).select("file_name").distinct()
    written = dump.ParsedDump(
        {t: spark.read.parquet(f"{out}/{t}.parquet") for t in dump.DUMP_TABLES},
        spark.read.parquet(f"{out}/rejects.parquet"), parsed.schemas, files)
    return written.load_counts()


def _rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return dump.parse_dump(_lines(spark, folder), tables=(table,)).rows(table)


def dump_tx_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder, "tx")


def dump_step_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder, "step")


def dump_object_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder, "object")


def dump_scripts_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder, "scripts")


def dump_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return dump.parse_dump(_lines(spark, folder)).rejects


def dump_table_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return dump.dump_table_schemas(_lines(spark, folder))


def run_names(spark: SparkSession, folder: str) -> DataFrame:
    return store.run_files(_lines(spark, folder))


def ingest_once(spark: SparkSession, folder: str) -> DataFrame:
    """Load each run once into a fresh store; return stored counts per run and table."""
    return store.ingest_once(spark, _lines(spark, folder), new_work_dir(spark, "run_store"))


def _stored(spark: SparkSession, folder: str):
    """Load every run of the dumps once into a fresh store; return the runs and the store folder."""
    target = new_work_dir(spark, "run_store")
    store.ingest_once(spark, _lines(spark, folder), target)
    return store.stored_run(spark, target), target


def dump_overall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overall report of every run in the dumps, one plan keyed by ``run_name``."""
    run, _ = _stored(spark, folder)
    return reports.overall_stats(run)


def _stored_archive(spark: SparkSession, folder: str) -> str:
    """Load every run of the archive once into a fresh store; return its folder."""
    target = new_work_dir(spark, "run_archive")
    store.ingest_once(spark, read_table(spark, folder, "dump_archive").select("file_name", "line_no", "text"), target)
    return target


def run_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load an archive of runs once, and find the run since which each step is slower or faster."""
    run = store.stored_run(spark, _stored_archive(spark, folder))
    return diagnosis.change_points(diagnosis.run_means(run.step, run.tx))


def run_difference_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Load an archive of runs once, and tell for each run and step whether its change since the run before is more than noise."""
    run = store.stored_run(spark, _stored_archive(spark, folder))
    return diagnosis.run_differences(run.step, run.tx)


def error_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load an archive of runs once, and find the runs that brought each error message in and saw it last."""
    return failures.error_history(store.read_store_table(spark, _stored_archive(spark, folder), "tx"))


def percentiles_over_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load an archive of runs once, add each run's histogram, and return the percentiles over all runs."""
    target = _stored_archive(spark, folder)
    histograms.add_histograms(spark, target)
    return histograms.percentiles_over_runs(spark, target)


def run_results_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every run's overall report into one results table, then merge the first run again.

    All runs go in one keyed merge (one write, however many runs); the second
    merge of one run shows the merge is idempotent: the table afterwards
    equals the report of every run, without duplicates.
    """
    run, target = _stored(spark, folder)
    overall = reports.overall_stats(run)
    table_dir = new_work_dir(spark, "run_results")
    runs = store.stored_runs(spark, target).select("run_name")
    store.merge_run_results(spark, table_dir, overall, runs)
    first = runs.orderBy("run_name").limit(1)
    again = overall.join(first, on="run_name", how="left_semi")
    return store.merge_run_results(spark, table_dir, again, first)


def run_comparison(spark: SparkSession, folder: str, baseline: str | None = None,
                   candidate: str | None = None) -> DataFrame:
    """Label-by-label comparison of two runs: counts, mean step time and p90.

    Without names, the first two runs in name order are compared.
    """
    run, _ = _stored(spark, folder)
    if baseline is None or candidate is None:
        names = [r[0] for r in store.chosen_files(_lines(spark, folder)).orderBy("run_name").limit(2).collect()]
        baseline, candidate = (names + names)[:2] if names else ("", "")
    by = ["run_name"]
    steps_ok = rel.steps_of_successful_tx(run.step, run.tx, by)
    means = steps_ok.groupBy("run_name", "label").agg(
        F.count("time_active").alias("n"), F.sum("time_active").alias("_sum"))
    means = means.select("run_name", "label", "n",
                         F.when(F.col("n") > 0, F.col("_sum") / F.col("n") / F.lit(1000.0)).alias("avg_s"))
    p90 = step_percentiles(rel.unique_steps(run.step, by), ["run_name", "label"], pcts=(90,))
    per_run = rel.join_null_safe(p90, means, ["run_name", "label"], how="full")

    def side(name: str, suffix: str) -> DataFrame:
        return per_run.where(F.col("run_name") == name).select(
            "label", F.col("n").alias(f"n_{suffix}"), F.col("avg_s").alias(f"avg_{suffix}_s"),
            F.col("p90_s").alias(f"p90_{suffix}_s"))

    both = rel.join_null_safe(side(baseline, "baseline"), side(candidate, "candidate"), ["label"], how="full")
    return both.select(
        "label",
        F.coalesce("n_baseline", F.lit(0)).cast("bigint").alias("n_baseline"),
        F.coalesce("n_candidate", F.lit(0)).cast("bigint").alias("n_candidate"),
        "avg_baseline_s", "avg_candidate_s", "p90_baseline_s", "p90_candidate_s",
        (F.col("avg_candidate_s") - F.col("avg_baseline_s")).alias("delta_avg_s"),
    )
