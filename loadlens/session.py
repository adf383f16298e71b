"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster), each run in a fresh sub-folder so concurrent or repeated runs never
overwrite each other's files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and partition counts at
# runtime from real shuffle sizes and splits skewed join partitions. Letting
# a join on (tx_id, step_id) reuse a side already hash-partitioned on tx_id
# means the request table is the only one shuffled for request-to-step joins.
# Streams keep every key they have seen (late rows are never dropped), so
# their state lives in RocksDB, off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app_name: str = "loadlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered as the checkpoint folder, so local runs work out of
    the box. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="loadlens-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write tables")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "loadlens", purpose, uuid.uuid4().hex)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back, so that what follows neither repeats it nor depends on lost executors."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
