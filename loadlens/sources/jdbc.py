"""Reading run tables from, and appending results to, a relational database.

The caller supplies the connection (``url`` and ``properties`` such as
``user``, ``password`` and ``driver``); nothing here names a server.

* ``jdbc_scan`` reads a table in parallel partitions split on a numeric key.
  Spark's JDBC partitioning makes the first and last partitions open-ended
  (and the first also takes NULL keys), so no row is lost or doubled at the
  partition boundaries whatever bounds are used; the bounds only shape the
  split. Without bounds, they are read from the table with one small query.
* ``jdbc_append`` appends rows in batches (``batchsize``) and never
  truncates or overwrites the target.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]):
    """``(min, max)`` of ``column`` in ``table``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return row[0], row[1]


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str = "tx_id",
              num_partitions: int = 8, properties: Mapping[str, str] | None = None,
              lower: int | None = None, upper: int | None = None, fetchsize: int = 10_000) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``partition_column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    if lower is None or upper is None:
        lo, hi = jdbc_bounds(spark, url, table, partition_column, props)
        if lo is None:
            return spark.read.jdbc(url, table, properties=props)
        lower, upper = int(lo), int(hi)
    if upper <= lower:
        upper = lower + 1
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batchsize: int = 5_000, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` in batched inserts; existing rows stay as they are.

    ``num_partitions`` caps the number of concurrent connections.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batchsize)
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode="append", properties=props)
