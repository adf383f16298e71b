"""Data-quality checks and clean-up of a run's tables.

* ``run_integrity_check``: per table, rows, NULL keys, repeated rows, keys
  held by differing rows, and rows whose parent is missing.
* ``orphan_requests`` / ``steps_without_requests``: anti joins on the step key.
* ``dedup_tables``: write ``tx`` and ``step`` with one row per key, failing
  the write (``raise_error`` inside the plan) if two copies of a key differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.model import KEYS, REQUIRED, Run, require_columns
from loadlens.operators import relations as rel

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType)
_EXPECTED_FAMILY = {
    "script_id": _INTEGRAL, "tx_id": _INTEGRAL, "step_id": _INTEGRAL, "step": _INTEGRAL,
    "success": _INTEGRAL, "time_active": _INTEGRAL, "bytes": _INTEGRAL,
    "title": (T.StringType,), "script_name": (T.StringType,), "err_msg": (T.StringType,),
    "label": (T.StringType,), "path": (T.StringType,), "url": (T.StringType,),
}


def check_table(df: DataFrame, table: str) -> DataFrame:
    """Fail when a required column is missing or has a type of the wrong family."""
    require_columns(df, table)
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in REQUIRED[table]:
        family = _EXPECTED_FAMILY.get(c)
        if family and not isinstance(types[c], family):
            raise TypeError(f"column {table}.{c} has type {types[c].simpleString()}")
    return df


def orphan_requests(step: DataFrame, requests: DataFrame) -> DataFrame:
    """Request rows with no step of equal ``(tx_id, step_id)``; NULL keys never match."""
    keys = step.select("tx_id", "step_id").dropDuplicates()
    return requests.join(keys, on=["tx_id", "step_id"], how="left_anti")


def steps_without_requests(step: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct steps that issued no request."""
    keys = requests.select("tx_id", "step_id").where(
        F.col("tx_id").isNotNull() & F.col("step_id").isNotNull()).dropDuplicates()
    s = rel.unique_steps(step.select("tx_id", "step_id", "step", "label", "time_active"))
    return s.join(keys, on=["tx_id", "step_id"], how="left_anti")


def _table_counts(df: DataFrame, table: str, orphans: DataFrame | None) -> DataFrame:
    """One row of counts for one table."""
    cols = df.columns
    key = list(KEYS[table])
    null_key = F.lit(False)
    for k in key or [c for c in ("tx_id", "step_id") if c in cols]:
        null_key = null_key | F.col(k).isNull()
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    basic = distinct_rows.agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(null_key, F.col("_copies"))).alias("null_key"),
    )
    parts = [basic.select("rows", "_distinct", "null_key")]
    if key:
        parts.append(distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_variants")).agg(
            F.count(F.when(F.col("_variants") > 1, F.lit(1))).alias("key_conflicts")))
    if orphans is not None:
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphans")))
    # One-row aggregates stacked and folded into one row, without a join.
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    one = stacked.agg(*[F.max(c).alias(c) for c in ("rows", "_distinct", "null_key", "key_conflicts", "orphans")
                        if c in stacked.columns])
    zero = F.lit(0).cast("bigint")
    return one.select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows"), zero).cast("bigint").alias("rows"),
        F.coalesce(F.col("null_key"), zero).cast("bigint").alias("null_key"),
        (F.coalesce(F.col("rows"), zero) - F.coalesce(F.col("_distinct"), zero)).cast("bigint").alias("repeated"),
        (F.coalesce(F.col("key_conflicts"), zero) if "key_conflicts" in one.columns else zero).alias("key_conflicts"),
        (F.coalesce(F.col("orphans"), zero) if "orphans" in one.columns else zero).alias("orphans"),
    )


def run_integrity_check(run: Run) -> DataFrame:
    """Counts of missing keys, repeats, key conflicts and orphans per table."""
    scripts = check_table(run.scripts, "scripts")
    tx = check_table(run.tx, "tx")
    step = check_table(run.step, "step")
    requests = check_table(run.requests, "requests")
    known_scripts = rel.checked_broadcast(scripts.select("script_id").where(F.col("script_id").isNotNull())
                                          .dropDuplicates())
    tx_orphans = tx.join(known_scripts, on="script_id", how="left_anti")
    tx_keys = tx.select("tx_id").where(F.col("tx_id").isNotNull()).dropDuplicates()
    step_orphans = step.join(tx_keys, on="tx_id", how="left_anti")
    req_orphans = orphan_requests(step, requests)
    parts = [
        _table_counts(scripts, "scripts", None),
        _table_counts(tx, "tx", tx_orphans),
        _table_counts(step, "step", step_orphans),
        _table_counts(requests, "requests", req_orphans),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_table(df: DataFrame, key: list[str], table: str) -> DataFrame:
    """One row per key; the plan raises an error if two rows of a key differ.

    ``min`` and ``max`` of the whole row as a struct are both partial
    aggregates, so copies collapse map-side before the shuffle.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(*key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    checked = F.when(
        ~F.col("_lo").eqNullSafe(F.col("_hi")),
        F.raise_error(F.concat(F.lit(f"conflicting copies in {table} for key "),
                               F.to_json(F.struct(*[F.col(k) for k in key])))),
    ).otherwise(F.col("_lo"))
    return agg.select(checked.alias("_row")).select(*[F.col("_row").getField(c).alias(c) for c in cols])


def dedup_tables(spark: SparkSession, tx: DataFrame, step: DataFrame, out_dir: str) -> DataFrame:
    """Write cleaned ``tx`` and ``step`` under ``out_dir``; return rows in and out per table."""
    results = []
    for name, df, key in (("tx", tx, ["tx_id"]), ("step", step, ["tx_id", "step_id"])):
        path = f"{out_dir}/{name}.parquet"
        dedup_table(df, key, name).write.mode("overwrite").parquet(path)
        rows_in = df.count()
        rows_out = spark.read.parquet(path).count()
        results.append((name, rows_in, rows_out))
    schema = "table_name string, rows_in bigint, rows_out bigint"
    return spark.createDataFrame(results, schema)
