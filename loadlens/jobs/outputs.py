"""Jobs that store or export results; each writes under a fresh work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.model import Run, read_run
from loadlens.operators import stats
from loadlens.plans import reports
from loadlens.session import new_work_dir
from loadlens.sources import sinks


def write_live_report(spark: SparkSession, run: Run, out: str, fmt: str = "parquet") -> DataFrame:
    """The live report job: write the overall, error and breakdown sections; return the overall rows."""
    sections = {
        "overall": reports.overall_report(run),
        "errors": reports.error_summary_report(run),
        "breakdown": reports.page_breakdown_report(run),
    }
    sinks.report_export(spark, sections, out, fmt)
    return spark.read.format(fmt).schema(sections["overall"].schema).load(f"{out}/overall")


def write_legacy_summary(spark: SparkSession, run: Run, out: str) -> DataFrame:
    """The legacy job: store the summary with zero percentiles, fill them by a keyed
    update, export the stored table as text with display headers; return the stored table."""
    summary = reports.step_summary(run)
    zeroed = summary.select(*[F.lit(0.0).alias(c) if c in ("p85_s", "p90_s", "p95_s") else F.col(c)
                              for c in reports.SUMMARY_COLUMNS])
    sinks.summary_table_sink(spark, zeroed, f"{out}/summary_v1")
    percentiles = reports.all_step_percentiles(run.step)
    stored = sinks.percentile_update(spark, f"{out}/summary_v1", percentiles, f"{out}/summary_v2")
    sinks.summary_export(spark, f"{out}/summary_v2", f"{out}/summary_csv")
    return stored


def load_test_report(spark: SparkSession, folder: str) -> DataFrame:
    return write_live_report(spark, read_run(spark, folder), new_work_dir(spark, "load_test_report"))


def legacy_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_legacy_summary(spark, read_run(spark, folder, ("tx", "step")), new_work_dir(spark, "legacy_summary"))


def api_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    rows = reports.api_breakdown(run).select(*reports.API_COLUMNS)
    return sinks.api_table_sink(spark, rows, f"{new_work_dir(spark, 'api_breakdown')}/api_breakdown")


def summary_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step"))
    rows = reports.step_summary(run).select(*reports.SUMMARY_COLUMNS)
    return sinks.summary_table_sink(spark, rows, f"{new_work_dir(spark, 'summary_table')}/summary")


def api_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    run = read_run(spark, folder, ("tx", "step", "requests"))
    rows = reports.api_breakdown(run).select(*reports.API_COLUMNS)
    return sinks.api_table_sink(spark, rows, f"{new_work_dir(spark, 'api_table')}/api_breakdown")


def percentile_update(spark: SparkSession, folder: str) -> DataFrame:
    """Store step statistics with zero percentiles, then update them from the percentile rows."""
    run = read_run(spark, folder, ("tx", "step"))
    out = new_work_dir(spark, "percentile_update")
    base = stats.step_stats(run.step, run.tx).select(
        "label", "n", "min_s", "max_s", "avg_s", "std_s", "avg_bytes",
        *[F.lit(0.0).alias(c) for c in ("p85_s", "p90_s", "p95_s")])
    base.write.mode("overwrite").parquet(f"{out}/summary_v1")
    return sinks.percentile_update(spark, f"{out}/summary_v1", reports.all_step_percentiles(run.step),
                                   f"{out}/summary_v2")


def report_export(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    run = read_run(spark, folder)
    sections = {
        "overall": reports.overall_report(run),
        "errors": reports.error_summary_report(run),
        "breakdown": reports.page_breakdown_report(run),
    }
    return sinks.report_export(spark, sections, new_work_dir(spark, "report_export"), fmt)
