"""Structured Streaming versions of the run reports.

Rows arrive in any order: a step may come before or long after its
transaction, copies of a row may come far apart, and late rows are never
dropped (no watermark), so state grows with the number of distinct keys; a
RocksDB state store keeps it off the heap on a cluster.

* Copies are removed with ``dropDuplicates`` on the key (state: seen keys).
* Aggregates run in complete mode; each micro-batch's result is written as
  a new version of a result table (``v=<batch>``) and then logged, so a batch
  replayed after a failure rewrites the same version. Readers take the
  latest logged version.
* ``step_stats`` needs a stream-stream join followed by an aggregate, which
  one query cannot do; it runs as two chained queries: the de-duplicated
  join appends to a file sink (exactly once through the sink's log), and a
  second query aggregates that sink as a stream.
* Percentiles keep an exact histogram per label and duration as state and
  apply the rank rule to the latest histogram.

Every query keeps its progress in a checkpoint folder; restarted with the
same folders, it resumes where it stopped and the final result is the same.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadlens.functions import ratio_half_up
from loadlens.model import REQUESTS_SCHEMA, STEP_SCHEMA, TX_SCHEMA
from loadlens.operators import relations as rel
from loadlens.operators import stats
from loadlens.operators.percentiles import DEFAULT_PCTS, _prefix_counts
from loadlens.plans.timeline import truncate_utc
from loadlens.session import RECOMMENDED_CONF
from loadlens.sources.store import LOG_SCHEMA, read_parquet_or_empty

DUMP_LINES_SCHEMA = "file_name string, line_no bigint, text string"


def stream_table(spark: SparkSession, path: str, schema: StructType | str, max_files: int | None = None) -> DataFrame:
    """A parquet table read as a stream of its files.

    ``path`` is a folder of parquet files, or a single local file, which is
    then read from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamDirs:
    """Folders of one streaming job: checkpoints, intermediate sinks and results."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def versioned_writer(table_dir: str):
    """A ``foreachBatch`` function writing each batch's complete result as a new version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        version = int(batch_id) + 1
        batch.write.mode("overwrite").parquet(f"{table_dir}/v={version}")
        spark = batch.sparkSession
        spark.createDataFrame([(version,)], LOG_SCHEMA).write.mode("append").parquet(f"{table_dir}/_log.parquet")

    return write


def latest_version(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The latest logged version of a versioned result table (empty if none yet)."""
    log = read_parquet_or_empty(spark, f"{table_dir}/_log.parquet", LOG_SCHEMA)
    latest = log.agg(F.max("version")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table_dir}/v={int(latest)}")


def _run_complete(df: DataFrame, table_dir: str, checkpoint: str, once: bool = True):
    writer = (df.writeStream.outputMode("complete").foreachBatch(versioned_writer(table_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _finish(query) -> None:
    if query is not None:
        query.awaitTermination()


# --- error counts --------------------------------------------------------------------

ERROR_COUNTS_SCHEMA = "err_msg string, err_count bigint, n_tx bigint"


def error_counts_stream(tx: DataFrame) -> DataFrame:
    """Running count of transactions per exact error message (copies of a tx count once)."""
    unique = tx.select("tx_id", "err_msg").dropDuplicates(["tx_id"])
    return unique.groupBy("err_msg").agg(F.count("err_msg").alias("err_count"), F.count(F.lit(1)).alias("n_tx"))


def run_error_counts(spark: SparkSession, tx_path: str, dirs: StreamDirs, max_files: int | None = None,
                     once: bool = True):
    stream = error_counts_stream(stream_table(spark, tx_path, TX_SCHEMA, max_files))
    q = _run_complete(stream, dirs.table("error_counts"), dirs.checkpoint("error_counts"), once)
    if once:
        _finish(q)
    return q


def error_counts_result(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return latest_version(spark, dirs.table("error_counts"), ERROR_COUNTS_SCHEMA)


# --- throughput per minute ------------------------------------------------------------

THROUGHPUT_SCHEMA = "minute timestamp, script_id bigint, n_started bigint, n_success bigint"


def throughput_stream(tx: DataFrame) -> DataFrame:
    """Transactions started per UTC minute and script; a late row updates its own minute."""
    unique = tx.select("tx_id", "script_id", "success", "start_ts").dropDuplicates(["tx_id"])
    unique = unique.where(F.col("start_ts").isNotNull()).withColumn("minute", truncate_utc("start_ts", 60))
    return unique.groupBy("minute", "script_id").agg(
        F.count(F.lit(1)).alias("n_started"),
        F.count(F.when(F.col("success") == 1, F.lit(1))).alias("n_success"),
    )


def run_throughput(spark: SparkSession, tx_path: str, dirs: StreamDirs, max_files: int | None = None,
                   once: bool = True):
    stream = throughput_stream(stream_table(spark, tx_path, TX_SCHEMA, max_files))
    q = _run_complete(stream, dirs.table("throughput"), dirs.checkpoint("throughput"), once)
    if once:
        _finish(q)
    return q


def throughput_result(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return latest_version(spark, dirs.table("throughput"), THROUGHPUT_SCHEMA)


# --- step percentiles --------------------------------------------------------------------

HISTOGRAM_SCHEMA = "label string, time_active bigint, r bigint"


def histogram_stream(step: DataFrame) -> DataFrame:
    """Exact per-label duration histogram over distinct step rows (the percentile state)."""
    unique = step.select("tx_id", "step_id", "label", "time_active").dropDuplicates(["tx_id", "step_id"])
    return unique.groupBy("label", "time_active").agg(F.count(F.lit(1)).alias("r"))


def run_step_percentiles(spark: SparkSession, step_path: str, dirs: StreamDirs, max_files: int | None = None,
                         once: bool = True):
    stream = histogram_stream(stream_table(spark, step_path, STEP_SCHEMA, max_files))
    q = _run_complete(stream, dirs.table("histogram"), dirs.checkpoint("histogram"), once)
    if once:
        _finish(q)
    return q


def percentiles_from_histogram(hist: DataFrame, keys=("label",), value: str = "time_active",
                               pcts=DEFAULT_PCTS) -> DataFrame:
    """Rank-rule percentiles (seconds) from a histogram ``keys, value, r``."""
    p = _prefix_counts(hist, list(keys), value, 10)
    aggs = [
        (F.coalesce(F.min(F.when(F.col(value).isNotNull() & (F.col("below") * 100 > F.col("n") * F.lit(x)),
                                 F.col(value))), F.lit(0)) / F.lit(1000.0)).alias(f"p{x}_s")
        for x in pcts
    ]
    return p.groupBy(*keys).agg(*aggs)


def step_percentiles_result(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return percentiles_from_histogram(latest_version(spark, dirs.table("histogram"), HISTOGRAM_SCHEMA))


# --- step statistics ----------------------------------------------------------------------

STEP_STATS_STATE_SCHEMA = ("label string, n bigint, _min bigint, _max bigint, _sum bigint, _std double, "
                           "_bsum bigint, _bn bigint")


def successful_steps_stream(tx: DataFrame, step: DataFrame) -> DataFrame:
    """Distinct steps joined to distinct successful transactions, emitted once per step."""
    ok = tx.where(F.col("success") == 1).select("tx_id").dropDuplicates(["tx_id"])
    steps = step.select("tx_id", "step_id", "label", "time_active", "bytes").dropDuplicates(["tx_id", "step_id"])
    return steps.join(ok, on="tx_id", how="inner")


def run_step_stats(spark: SparkSession, tx_path: str, step_path: str, dirs: StreamDirs,
                   max_files: int | None = None, once: bool = True):
    """Two chained queries: successful steps to a file sink, then their statistics."""
    joined = successful_steps_stream(stream_table(spark, tx_path, TX_SCHEMA, max_files),
                                     stream_table(spark, step_path, STEP_SCHEMA, max_files))
    sink = dirs.table("successful_steps")
    first = (joined.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", dirs.checkpoint("successful_steps")))
    first = first.trigger(availableNow=True) if once else first.trigger(processingTime="10 seconds")
    q1 = first.start()
    if once:
        _finish(q1)
    schema = "tx_id bigint, step_id bigint, label string, time_active bigint, bytes bigint"
    second = spark.readStream.schema(schema).parquet(sink).groupBy("label").agg(
        F.count("time_active").alias("n"), F.min("time_active").alias("_min"), F.max("time_active").alias("_max"),
        F.sum("time_active").alias("_sum"), F.stddev_pop("time_active").alias("_std"),
        F.sum("bytes").alias("_bsum"), F.count("bytes").alias("_bn"))
    q2 = _run_complete(second, dirs.table("step_stats"), dirs.checkpoint("step_stats"), once)
    if once:
        _finish(q2)
    return q1, q2


def step_stats_result(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    s = latest_version(spark, dirs.table("step_stats"), STEP_STATS_STATE_SCHEMA)
    return s.select(
        "label", "n",
        ratio_half_up("_min", F.lit(1000), 1).alias("min_s"),
        ratio_half_up("_max", F.lit(1000), 1).alias("max_s"),
        ratio_half_up("_sum", F.col("n") * F.lit(1000), 1).alias("avg_s"),
        F.round(F.col("_std") / F.lit(1000.0), 1).alias("std_s"),
        ratio_half_up("_bsum", "_bn", 1).alias("avg_bytes"),
    )


# --- API breakdown --------------------------------------------------------------------------

API_REQUEST_SCHEMA = "label string, step int, path string, time_active bigint, bytes bigint"
API_SUMS_SCHEMA = ("label string, path string, first_step int, _sum bigint, _n bigint, _min bigint, _max bigint, _std double, "
                   "_bsum bigint, _bn bigint")


def api_requests_stream(tx: DataFrame, step: DataFrame, requests: DataFrame, prefix: str = "/app/api",
                        ordinals=(1, 2, 3, 4, 5)) -> DataFrame:
    """API requests of early steps of successful transactions, each emitted once its step and transaction are there.

    Only rows that can still count are kept as state: the filters come before the joins. Steps meet their transactions
    first, so that requests, of which there are most, are kept for one join only.
    """
    steps = rel.step_range_filter(step.select("tx_id", "step_id", "step", "label"), ordinals).dropDuplicates(["tx_id", "step_id"])
    ok = rel.successful_tx(tx).select("tx_id").dropDuplicates(["tx_id"])
    calls = rel.path_prefix_filter(requests.select("tx_id", "step_id", "path", "time_active", "bytes"), prefix)
    return calls.join(steps.join(ok, "tx_id"), ["tx_id", "step_id"]).select("label", "step", "path", "time_active", "bytes")


def run_api_breakdown(spark: SparkSession, tx_path: str, step_path: str, requests_path: str, dirs: StreamDirs,
                      max_files: int | None = None, once: bool = True):
    """Two chained queries: matched API requests to a file sink, then their sums per label and path."""
    matched = api_requests_stream(stream_table(spark, tx_path, TX_SCHEMA, max_files), stream_table(spark, step_path, STEP_SCHEMA, max_files),
                                  stream_table(spark, requests_path, REQUESTS_SCHEMA, max_files))
    sink = dirs.table("api_requests")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"])
    first = matched.writeStream.format("parquet").option("path", sink).option("checkpointLocation", dirs.checkpoint("api_requests"))
    q1 = (first.trigger(availableNow=True) if once else first.trigger(processingTime="10 seconds")).start()
    if once:
        _finish(q1)
    second = stats.api_sums(spark.readStream.schema(API_REQUEST_SCHEMA).parquet(sink))
    q2 = _run_complete(second, dirs.table("api_sums"), dirs.checkpoint("api_sums"), once)
    if once:
        _finish(q2)
    return q1, q2


def api_breakdown_result(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return stats.api_figures(latest_version(spark, dirs.table("api_sums"), API_SUMS_SCHEMA)).drop("first_step")
