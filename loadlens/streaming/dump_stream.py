"""Dump files ingested as a stream of lines.

A statement can only be read once its file's ``CREATE TABLE`` lines are
known, and lines of a file may arrive over several micro-batches, so each
batch:

1. appends its lines to a raw table partitioned by file and batch id
   (``overwrite`` of exactly those partitions, so a replayed batch rewrites
   the same files);
2. re-reads every line so far of the files the batch touched (partition
   pruning on ``file_name``) and parses them;
3. overwrites those files' partitions of the typed ``tx`` table and of the
   rejects side output.

Each file's output is always the parse of all its lines seen so far, so the
final result after a stop and restart is the same, with no tuple lost or
doubled. A run delivered twice under names differing only in case is read
from one file (the smallest name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions import run_name
from loadlens.sources import dump
from loadlens.sources.store import read_parquet_or_empty
from loadlens.streaming.live import DUMP_LINES_SCHEMA, StreamDirs, stream_table

TX_ROWS_SCHEMA = ("file_name string, tx_id bigint, script_id bigint, success int, err_msg string, "
                  "start_ts timestamp")
REJECTS_SCHEMA = ("file_name string, line_no bigint, tuple_no bigint, table_name string, reason string, "
                  "tuple_text string")


def _dynamic_overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _with_markers(rows: DataFrame, markers: DataFrame) -> DataFrame:
    return rows.withColumn("_marker", F.lit(False)).unionByName(
        markers.withColumn("_marker", F.lit(True)), allowMissingColumns=True)


def dump_batch_writer(dirs: StreamDirs):
    """The ``foreachBatch`` function of the dump stream."""
    raw_path = dirs.table("raw_lines")
    tx_path = dirs.table("tx_rows")
    rejects_path = dirs.table("rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = [r[0] for r in batch.select("file_name").distinct().collect()]
        if not touched:
            return
        _dynamic_overwrite(batch.withColumn("batch_id", F.lit(int(batch_id))), raw_path, "file_name", "batch_id")
        lines = spark.read.parquet(raw_path).where(F.col("file_name").isin(touched))
        lines = lines.select("file_name", "line_no", "text").dropDuplicates(["file_name", "line_no"])
        parsed = dump.parse_dump(lines, tables=("tx",), staging=f"{dirs.table('staging')}/batch={int(batch_id)}")
        # One marker row per touched file, so that each touched file's
        # partition is replaced even when its current parse yields no row.
        markers = spark.createDataFrame([(f,) for f in touched], "file_name string")
        _dynamic_overwrite(_with_markers(parsed.rows("tx"), markers), tx_path, "file_name")
        _dynamic_overwrite(_with_markers(parsed.rejects, markers), rejects_path, "file_name")

    return write


def run_dump_stream(spark: SparkSession, lines_path: str, dirs: StreamDirs, max_files: int | None = None,
                    once: bool = True):
    """Start (or resume) the dump stream; with ``once`` it processes what is there and stops."""
    lines = stream_table(spark, lines_path, DUMP_LINES_SCHEMA, max_files)
    writer = (lines.writeStream.foreachBatch(dump_batch_writer(dirs))
              .option("checkpointLocation", dirs.checkpoint("dump_lines")))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def dump_tx_result(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """Typed tx rows of every run, one file per run, keyed by ``run_name``."""
    rows = read_parquet_or_empty(spark, dirs.table("tx_rows"), TX_ROWS_SCHEMA + ", _marker boolean")
    rows = rows.where(~F.col("_marker")).withColumn("run_name", run_name("file_name"))
    chosen = rows.select("run_name", "file_name").distinct().groupBy("run_name").agg(
        F.min("file_name").alias("file_name"))
    out = rows.join(chosen, on=["run_name", "file_name"], how="left_semi")
    return out.select("run_name", "tx_id", "script_id", "success", "err_msg", "start_ts")


def dump_rejects_result(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    rejects = read_parquet_or_empty(spark, dirs.table("rejects"), REJECTS_SCHEMA + ", _marker boolean")
    return rejects.where(~F.col("_marker")).select("file_name", "line_no", "tuple_no", "table_name", "reason",
                                                    "tuple_text")
