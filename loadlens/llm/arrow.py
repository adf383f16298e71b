"""Run a function on Arrow batches of a table and add what it returns as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python ``BATCH_ROWS`` rows at a time; Spark's usual 10,000 long texts would fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` but for ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def add_columns(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, pa.Array]], added: str,
                drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns that ``make`` computes from each batch.

    ``added`` is their schema as DDL text. An input column with the name of an
    added one is replaced; the columns in ``drop`` reach ``make`` but not the result.
    """
    small_batches(df.sparkSession)
    new: StructType = _parse_datatype_string(added)
    keep = without(df, [*new.names, *drop])
    schema = StructType([*(df.schema[c] for c in keep), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(batch)
            columns = [batch.column(batch.schema.get_field_index(c)) for c in keep] + [made[c] for c in new.names]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *new.names])

    return df.mapInArrow(run, schema)


def text_column(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name`` as a string column, so that NULL-typed columns are accepted too."""
    return df.withColumn(name, F.col(name).cast("string"))


def larger_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of whole groups, and where each group begins and the last one ends.

    A group is a run of rows with one value in the first column, by which the partition is sorted.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(0)[0].as_py() != keys[0]:
            cuts = np.concatenate(([0], cuts))
        if len(cuts):
            yield _with_cuts(pa.concat_batches([*held, batch.slice(0, cuts[-1])]))
            held = []
        held.append(batch.slice(cuts[-1] if len(cuts) else 0))
    if held:
        yield _with_cuts(pa.concat_batches(held))


def _with_cuts(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    keys = batch.column(0).to_numpy()
    return batch, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
