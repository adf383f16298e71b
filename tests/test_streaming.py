"""Streams stopped and restarted give the batch result; rows arrive out of order and late."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadlens.model import Run
from loadlens.operators import stats
from loadlens.plans import reports, timeline
from loadlens.streaming import dump_stream, live
from loadlens.sources import dump


def as_set(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files in a shuffled order: late rows and far-apart copies."""
    shuffled = df.withColumn("_part", F.pmod(F.hash(*df.columns), F.lit(parts)))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/p{p}")


def stage(src, dst, parts):
    """Move the first ``parts`` files into the streamed folder (files arrive over time)."""
    import glob
    import shutil

    for p in range(parts):
        for f in glob.glob(f"{src}/p{p}/*.parquet"):
            target = f"{dst}/p{p}-{f.rsplit('/', 1)[1]}"
            shutil.copyfile(f, target)


@pytest.fixture()
def run_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return spark.read.parquet(f"{folder}/tx.parquet"), spark.read.parquet(f"{folder}/step.parquet")


def test_step_stats_and_percentiles_survive_restart(spark, scratch, run_tables):
    import os

    tx, step = run_tables
    split_into_files(tx, f"{scratch}/tx_parts", 3)
    split_into_files(step, f"{scratch}/step_parts", 3)
    os.makedirs(f"{scratch}/tx_in")
    os.makedirs(f"{scratch}/step_in")
    dirs = live.StreamDirs(f"{scratch}/work")
    stage(f"{scratch}/tx_parts", f"{scratch}/tx_in", 1)
    stage(f"{scratch}/step_parts", f"{scratch}/step_in", 2)
    live.run_step_stats(spark, f"{scratch}/tx_in", f"{scratch}/step_in", dirs, max_files=1)
    live.run_step_percentiles(spark, f"{scratch}/step_in", dirs, max_files=1)
    live.run_error_counts(spark, f"{scratch}/tx_in", dirs, max_files=1)
    live.run_throughput(spark, f"{scratch}/tx_in", dirs, max_files=1)
    # Restart with the same folders after the rest of the files arrived.
    stage(f"{scratch}/tx_parts", f"{scratch}/tx_in", 3)
    stage(f"{scratch}/step_parts", f"{scratch}/step_in", 3)
    live.run_step_stats(spark, f"{scratch}/tx_in", f"{scratch}/step_in", dirs, max_files=1)
    live.run_step_percentiles(spark, f"{scratch}/step_in", dirs, max_files=1)
    live.run_error_counts(spark, f"{scratch}/tx_in", dirs, max_files=1)
    live.run_throughput(spark, f"{scratch}/tx_in", dirs, max_files=1)

    cols = ["label", "n", "min_s", "max_s", "avg_s", "std_s", "avg_bytes"]
    assert as_set(live.step_stats_result(spark, dirs), cols) == as_set(stats.step_stats(step, tx), cols)
    pcols = ["label", "p85_s", "p90_s", "p95_s"]
    assert as_set(live.step_percentiles_result(spark, dirs), pcols) == as_set(reports.all_step_percentiles(step), pcols)
    ecols = ["err_msg", "err_count", "n_tx"]
    assert as_set(live.error_counts_result(spark, dirs), ecols) == as_set(stats.error_counts(tx), ecols)
    tcols = ["minute", "script_id", "n_started", "n_success"]
    assert as_set(live.throughput_result(spark, dirs), tcols) == as_set(timeline.throughput_per_minute(tx), tcols)


def test_dump_stream_survives_restart(spark, scratch, data_root):
    import os

    lines = spark.read.parquet(f"{data_root}/sf0.001/dump_lines.parquet")
    # Lines of one file arrive in different batches.
    split_into_files(lines, f"{scratch}/parts", 4)
    os.makedirs(f"{scratch}/in")
    dirs = live.StreamDirs(f"{scratch}/work")
    stage(f"{scratch}/parts", f"{scratch}/in", 2)
    dump_stream.run_dump_stream(spark, f"{scratch}/in", dirs, max_files=1)
    stage(f"{scratch}/parts", f"{scratch}/in", 4)
    dump_stream.run_dump_stream(spark, f"{scratch}/in", dirs, max_files=1)
    got = dump_stream.dump_tx_result(spark, dirs)
    batch = dump.parse_dump(lines, tables=("tx",))
    want = batch.rows("tx").withColumn("run_name", F.lower(F.expr("substring(file_name, 1, length(file_name) - 4)")))
    chosen = want.groupBy("run_name").agg(F.min("file_name").alias("file_name"))
    want = want.join(chosen, ["run_name", "file_name"], "left_semi")
    cols = ["run_name", "tx_id", "script_id", "success", "err_msg", "start_ts"]
    assert as_set(got, cols) == as_set(want, cols)
    assert got.count() == got.select("run_name", "tx_id").distinct().count()
    rejects = dump_stream.dump_rejects_result(spark, dirs)
    assert as_set(rejects, ["file_name", "line_no", "reason"]) == as_set(
        batch.rejects, ["file_name", "line_no", "reason"])


def test_api_breakdown_counts_late_rows_and_survives_restart(spark, scratch, data_root):
    import os
    from pathlib import Path

    tables = {t: spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("tx", "step", "requests")}
    paths = {}
    for name, df in tables.items():
        split_into_files(df, f"{scratch}/{name}_parts", 3)
        paths[name] = f"{scratch}/{name}_in"
        os.makedirs(paths[name])
    dirs = live.StreamDirs(f"{scratch}/work")
    # Requests come first, their steps and transactions after the restart, and the other way round.
    for arrived in ({"tx": 1, "step": 2, "requests": 3}, {"tx": 3, "step": 3, "requests": 3}):
        for name, parts in arrived.items():
            stage(f"{scratch}/{name}_parts", paths[name], parts)
        live.run_api_breakdown(spark, paths["tx"], paths["step"], paths["requests"], dirs, max_files=1)
    run = Run(scripts=None, tx=tables["tx"], step=tables["step"], requests=tables["requests"])
    result = live.api_breakdown_result(spark, dirs)
    assert as_set(result, result.columns) == as_set(reports.api_breakdown(run), result.columns)
    # State kept on the heap would be saved as .delta files.
    assert not list(Path(dirs.checkpoint("api_requests")).rglob("*.delta"))
