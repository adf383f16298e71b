"""Report ordering: a stable 1-based ``position`` column without a single-task sort.

``Window.orderBy(...)`` with no partition moves every row to one task. Here
the rows are range-partitioned on the sort keys (equal keys share a
partition), sorted and numbered within each partition, and written once. What
was written fixes which row is in which partition, so the row counts of the
lower partitions, added to the numbers, give gapless positions. There is one count per partition, a
bound fixed by the shuffle settings, so they are broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.session import new_work_dir


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order``; ties get consecutive numbers."""
    order = list(order)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    folder = new_work_dir(df.sparkSession, "ordered")
    placed.write.parquet(folder)
    written = df.sparkSession.read.schema(placed.schema).parquet(folder)
    # monotonically_increasing_id keeps the partition above bit 33 and the row's place in it below.
    written = written.withColumn("_part", F.shiftright("_at", 33)).withColumn("_row", F.col("_at").bitwiseAND((1 << 33) - 1))
    counts = written.groupBy("_part").agg(F.count(F.lit(1)).alias("_count"))
    lower = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_count").over(lower), F.lit(0)).alias("_offset"))
    out = written.join(F.broadcast(offsets), "_part", "left")
    offset = F.coalesce("_offset", F.raise_error(F.lit("a partition has no row count")).cast("long"))
    return out.withColumn(name, (offset + F.col("_row") + 1).cast(kind)).drop("_part", "_row", "_at", "_offset")


def asc(c: str) -> Column:
    """Ascending with NULLs first (Spark's default, written out)."""
    return F.col(c).asc_nulls_first()


def desc_nulls_first(c: str) -> Column:
    return F.col(c).desc_nulls_first()
