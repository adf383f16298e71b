"""Load-once run store and the cross-run results table.

Run store layout (``<store>``):

* ``<table>.parquet/run_name=<run>/`` for ``scripts``, ``tx``, ``step`` and
  ``object``, written with dynamic partition overwrite, so writing a run
  replaces exactly that run's partition and leaves other runs alone. Rows keep
  the name of their file: a table for which the run's file has no rows isn't
  overwritten, and what an interrupted load of another file left there doesn't count;
* ``rejects.parquet/run_name=<run>/``: tuples and statements of the run that did not load;
* ``_runs.parquet``: the manifest, one row per completely stored run,
  appended only after all four tables of the run are written.

A run is stored when it is in the manifest. A load stopped part-way leaves no
manifest row, so the next start loads the run again and its partitions are
overwritten: each run's rows are stored exactly once whatever the sequence of
stops and restarts. All pending runs load together, one write per table, so
the number of jobs does not grow with the number of runs. Before a write, the rows
of a run are brought together, so the number of files grows with the runs and
not with runs times tasks.

The results table keeps versions (``v=<n>/``) and an append-only log of
committed versions; a merge writes a new version and then logs it, so a
reader never sees a half-written merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loadlens.functions import run_name
from loadlens.operators.relations import checked_broadcast
from loadlens.sources.dump import DUMP_TABLES, parse_dump

MANIFEST_SCHEMA = "run_name string, file_name string"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """``spark.read.parquet(path)``, or an empty frame of ``schema`` when nothing is there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)  # declared types: run name 0012 stays text
        df.schema  # resolve now, so a missing path fails here
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_files(lines: DataFrame) -> DataFrame:
    """Each file with its run name; ``n_lines`` and how many files hold the same run."""
    from pyspark.sql import Window

    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    per_file = per_file.withColumn("run_name", run_name("file_name"))
    # One row per file: a window over run names of the (small) file list.
    return per_file.withColumn("n_files_in_run", F.count(F.lit(1)).over(Window.partitionBy("run_name"))) \
        .select("file_name", "run_name", "n_lines", "n_files_in_run")


def chosen_files(lines: DataFrame) -> DataFrame:
    """One file per run (the smallest name), as ``run_name, file_name``."""
    files = lines.select("file_name").distinct().withColumn("run_name", run_name("file_name"))
    return files.groupBy("run_name").agg(F.min("file_name").alias("file_name"))


def stored_runs(spark: SparkSession, store: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{store}/_runs.parquet", MANIFEST_SCHEMA).dropDuplicates(["run_name"])


def write_runs(rows: DataFrame, folder: str) -> None:
    """Replace the partitions of the runs in ``rows``. Each gets few files, however many tasks had rows of it."""
    (rows.hint("rebalance", "run_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_name").parquet(folder))


def ingest_once(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Load every run not yet stored; return ``run_name, table_name, file_name, n_rows``."""
    done = stored_runs(spark, store)
    pending = chosen_files(lines).join(done.select("run_name"), on="run_name", how="left_anti")
    pending = checked_broadcast(pending)
    pending_lines = lines.join(pending.select("file_name"), on="file_name", how="left_semi")
    parsed = parse_dump(pending_lines, staging=f"{store}/_staging/{uuid.uuid4().hex}")
    outputs = {t: parsed.rows(t) for t in DUMP_TABLES} | {"rejects": parsed.rejects}
    for table, found in outputs.items():
        rows = found.join(pending, on="file_name", how="inner")
        write_runs(rows, f"{store}/{table}.parquet")
    pending.select("run_name", "file_name").write.mode("append").parquet(f"{store}/_runs.parquet")
    return store_counts(spark, store)


def read_store_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A stored table of every completely stored run, with ``run_name``."""
    schema = ", ".join([f"{c} {t.simpleString()}" for c, t in DUMP_TABLES[table]] + ["file_name string", "run_name string"])
    df = read_parquet_or_empty(spark, f"{store}/{table}.parquet", schema)
    return df.join(stored_runs(spark, store), on=["run_name", "file_name"], how="left_semi").drop("file_name")


def store_counts(spark: SparkSession, store: str) -> DataFrame:
    """Stored row count per run and table, with the file each run came from."""
    runs = stored_runs(spark, store)
    parts = None
    for table in DUMP_TABLES:
        c = read_store_table(spark, store, table).groupBy("run_name").agg(F.count(F.lit(1)).alias("n_rows"))
        grid = runs.withColumn("table_name", F.lit(table)).join(c, on="run_name", how="left")
        parts = grid if parts is None else parts.unionByName(grid)
    return parts.select("run_name", "table_name", "file_name",
                        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def stored_run(spark: SparkSession, store: str):
    """The stored runs as one multi-run ``Run`` keyed by ``run_name`` (``object`` as requests)."""
    from loadlens.model import Run

    return Run(
        scripts=read_store_table(spark, store, "scripts"),
        tx=read_store_table(spark, store, "tx"),
        step=read_store_table(spark, store, "step"),
        requests=read_store_table(spark, store, "object"),
        by=("run_name",),
    )


# --- results table ---------------------------------------------------------------

LOG_SCHEMA = "version bigint"


def current_results(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The latest committed version of the results table (empty before the first merge)."""
    log = read_parquet_or_empty(spark, f"{table_dir}/_log.parquet", LOG_SCHEMA)
    latest = log.agg(F.max("version")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table_dir}/v={int(latest)}")


def merge_run_results(spark: SparkSession, table_dir: str, new_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Replace the rows of ``runs`` (a frame of ``run_name``) by ``new_rows``; keep other runs.

    Labels of a processed run that are gone are deleted, new labels inserted.
    Rerunning the same merge gives the same table.
    """
    schema = new_rows.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    current = current_results(spark, table_dir, schema)
    kept = current.join(runs.select("run_name").distinct(), on="run_name", how="left_anti")
    merged = kept.unionByName(new_rows)
    log = read_parquet_or_empty(spark, f"{table_dir}/_log.parquet", LOG_SCHEMA)
    version = (log.agg(F.max("version")).first()[0] or 0) + 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={version}")
    spark.createDataFrame([(version,)], LOG_SCHEMA).write.mode("append").parquet(f"{table_dir}/_log.parquet")
    return spark.read.parquet(f"{table_dir}/v={version}")
