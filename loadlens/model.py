"""Tables of a load-test run: schemas, the ``Run`` holder and column checks.

``scripts`` 1:N ``tx`` 1:N ``step`` 1:N ``requests``. A step is keyed by
``(tx_id, step_id)``; requests have no key. Durations are whole milliseconds.
Rows repeating a key are exact copies and count once (``tx`` by ``tx_id``,
``step`` by ``(tx_id, step_id)``); request rows count as often as they occur.

Every operator accepts a ``by`` tuple of extra key columns (such as
``run_name``) present in all four tables, so that many runs can be processed
in one plan without mixing.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCRIPTS_SCHEMA = T.StructType([
    T.StructField("script_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("script_name", T.StringType()),
])

TX_SCHEMA = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("script_id", T.LongType()),
    T.StructField("success", T.IntegerType()),
    T.StructField("err_msg", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
])

STEP_SCHEMA = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("step_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("time_active", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("start_ts", T.TimestampType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("step_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("time_active", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("start_ts", T.TimestampType()),
])

SCHEMAS = {
    "scripts": SCRIPTS_SCHEMA,
    "tx": TX_SCHEMA,
    "step": STEP_SCHEMA,
    "requests": REQUESTS_SCHEMA,
}

# Columns the reports cannot do without; start_ts is needed only by the
# time-based analyses.
REQUIRED = {
    "scripts": ("script_id", "script_name"),
    "tx": ("tx_id", "script_id", "success", "err_msg"),
    "step": ("tx_id", "step_id", "step", "label", "time_active", "bytes"),
    "requests": ("tx_id", "step_id", "path", "url", "time_active", "bytes"),
}

KEYS = {
    "scripts": ("script_id",),
    "tx": ("tx_id",),
    "step": ("tx_id", "step_id"),
    "requests": (),
}


class MissingColumnsError(ValueError):
    """A table lacks columns an operator needs."""


def require_columns(df: DataFrame, table: str, columns=None) -> DataFrame:
    """Fail fast when ``df`` lacks any of the columns ``table`` must carry."""
    wanted = tuple(columns) if columns is not None else REQUIRED[table]
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise MissingColumnsError(f"table {table!r} lacks column(s) {', '.join(missing)}")
    return df


def conform(df: DataFrame, table: str, by=()) -> DataFrame:
    """Select the table's known columns (plus ``by``) cast to their types.

    Extra columns are dropped; required columns must exist; optional ones
    that are absent are added as NULL.
    """
    from pyspark.sql import functions as F

    require_columns(df, table)
    cols = [F.col(c) for c in by]
    for f in SCHEMAS[table].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass(frozen=True)
class Run:
    """The four tables of one or more load-test runs.

    ``by`` names the columns that identify a run when several runs share the
    tables; it is empty for a single run.
    """

    scripts: DataFrame | None
    tx: DataFrame | None
    step: DataFrame | None
    requests: DataFrame | None
    by: tuple[str, ...] = field(default=())

    def with_tables(self, **tables) -> "Run":
        return replace(self, **tables)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(table_path(folder, name))
    if name in REQUIRED:
        require_columns(df, name)
    return df


def read_run(spark: SparkSession, folder: str, tables=("scripts", "tx", "step", "requests")) -> Run:
    """Read a run's tables lazily; tables not asked for stay ``None``."""
    loaded = {name: read_table(spark, folder, name) for name in tables}
    return Run(
        scripts=loaded.get("scripts"),
        tx=loaded.get("tx"),
        step=loaded.get("step"),
        requests=loaded.get("requests"),
    )
