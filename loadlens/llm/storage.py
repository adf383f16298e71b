"""Tables written half-way through a job, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.session import checkpoint_root


def staged(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on shuffle files of executors that may be lost. Spark reads thousands of rows of a file at once,
    so rows of many megabytes need a small ``rows_per_file`` (0: no bound).
    """
    folder = f"{checkpoint_root(df.sparkSession)}/loadlens-llm/{purpose}-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(written: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A staged table of narrow rows, marked for broadcast only if it has ``most_rows`` rows or fewer.

    Beyond that Spark shuffles both sides of the join.
    """
    return F.broadcast(written) if written.count() <= most_rows else written


def about(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """All of ``rows``, or about ``most`` of them, chosen by a hash of their key: the same ones in every run."""
    n = rows.count()
    return rows if n <= most else rows.where(F.pmod(F.xxhash64(key, F.lit(1)), F.lit(1 << 40)) < int(most / n * (1 << 40)))
