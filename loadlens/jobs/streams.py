"""Streaming jobs run to completion over a run's tables read as streams.

Each call uses a fresh folder for checkpoints and results, processes every
file available (``availableNow``) and returns the final result. The
restartable entry points are in ``loadlens.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.model import table_path
from loadlens.session import new_work_dir
from loadlens.streaming import dump_stream, live


def stream_step_stats(spark: SparkSession, folder: str) -> DataFrame:
    dirs = live.StreamDirs(new_work_dir(spark, "stream_step_stats"))
    live.run_step_stats(spark, table_path(folder, "tx"), table_path(folder, "step"), dirs)
    return live.step_stats_result(spark, dirs)


def stream_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    dirs = live.StreamDirs(new_work_dir(spark, "stream_error_counts"))
    live.run_error_counts(spark, table_path(folder, "tx"), dirs)
    return live.error_counts_result(spark, dirs)


def stream_step_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    dirs = live.StreamDirs(new_work_dir(spark, "stream_step_percentiles"))
    live.run_step_percentiles(spark, table_path(folder, "step"), dirs)
    return live.step_percentiles_result(spark, dirs)


def stream_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    dirs = live.StreamDirs(new_work_dir(spark, "stream_throughput"))
    live.run_throughput(spark, table_path(folder, "tx"), dirs)
    return live.throughput_result(spark, dirs)


def stream_api_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    dirs = live.StreamDirs(new_work_dir(spark, "stream_api_breakdown"))
    live.run_api_breakdown(spark, table_path(folder, "tx"), table_path(folder, "step"), table_path(folder, "requests"), dirs)
    return live.api_breakdown_result(spark, dirs)


def stream_dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    dirs = live.StreamDirs(new_work_dir(spark, "stream_dump_ingest"))
    dump_stream.run_dump_stream(spark, table_path(folder, "dump_lines"), dirs)
    return dump_stream.dump_tx_result(spark, dirs)
