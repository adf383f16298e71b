"""Exact tail percentiles by the project's rank rule.

For one group (a label, say) with ``n`` rows, NULL durations included, and
``below(v)`` = number of its rows with a non-NULL duration strictly less than
``v``, the X-th percentile is the smallest observed ``v`` with
``below(v) * 100 > X * n``; 0 when no value qualifies. This is none of Spark's
built-ins: on 1..100 it gives 87, 92 and 97 where ``percentile_disc`` gives
85, 90, 95. The comparison is made on exact integers.

Plan, built for groups that hold a large share of all rows:

1. ``latency_histogram``: rows are pre-aggregated to one row per group and
   distinct duration (map-side partial aggregation), so a hot label costs as
   many rows as it has distinct durations, not as many as it has steps.
2. ``count_below``: the running count of smaller rows is a two-level prefix
   sum. Durations are cut into buckets of ``2**bucket_bits`` ms; a window
   over ``(group, bucket)`` counts rows below within the bucket, and a window
   over the per-bucket totals of each group adds the rows of lower buckets.
   No window partition holds more than one bucket's distinct durations or
   one group's non-empty buckets.
3. The percentile is a grouped ``min(when(...))``: one partial aggregate for
   all thresholds at once.

Only built-in expressions are used, so every stage stays in whole-stage code
generation, and the number of jobs does not depend on the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PCTS = (85, 90, 95)
DEFAULT_BUCKET_BITS = 10


def latency_histogram(df: DataFrame, keys: Sequence[str] = ("label",), value: str = "time_active") -> DataFrame:
    """Row count ``r`` per group and distinct ``value`` (NULL is a value of its own)."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("r"))


def group_totals(df: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    """Row count ``n`` per group, rows with a NULL value included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _prefix_counts(hist: DataFrame, keys: Sequence[str], value: str, bucket_bits: int) -> DataFrame:
    """Histogram rows with ``below`` (rows with a smaller non-NULL value) and ``n`` (all rows).

    ``hist`` has one row per ``keys`` + ``value`` with count ``r``; NULL values
    are kept so that they count in ``n``. Rows with a NULL value get a
    meaningless ``below`` and must be ignored by the caller.
    """
    keys = list(keys)
    h = hist.withColumn("_bucket", F.shiftright(F.col(value), bucket_bits))
    within = (Window.partitionBy(*keys, "_bucket").orderBy(F.col(value).asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    h = h.withColumn("_in_bucket", F.coalesce(F.sum("r").over(within), F.lit(0)))

    totals = h.groupBy(*keys, "_bucket").agg(F.sum("r").alias("_bucket_rows"))
    lower = (Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*keys)
    totals = totals.select(
        *[F.col(k).alias(f"_t_{k}") for k in keys], F.col("_bucket").alias("_t_bucket"),
        F.coalesce(F.sum("_bucket_rows").over(lower), F.lit(0)).alias("_before_bucket"),
        F.sum("_bucket_rows").over(whole).alias("_n"),
    )
    # NULL keys and the NULL bucket (NULL values) join null-safely, so that
    # every histogram row, NULL values included, carries its group's n.
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys]
    cond.append(F.col("_bucket").eqNullSafe(F.col("_t_bucket")))
    joined = h.join(totals, on=cond, how="inner")
    return joined.select(
        *keys, value, "r",
        (F.col("_before_bucket") + F.col("_in_bucket")).cast("bigint").alias("below"),
        F.col("_n").cast("bigint").alias("n"),
    )


def count_below(df: DataFrame, keys: Sequence[str] = ("label",), value: str = "time_active",
                bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Per group and distinct non-NULL value other than the group's smallest:
    ``below`` = rows of the group with a non-NULL value strictly smaller.

    Groups whose values are all NULL or all equal give no rows.
    """
    p = _prefix_counts(latency_histogram(df, keys, value), keys, value, bucket_bits)
    return p.where(F.col(value).isNotNull() & (F.col("below") > 0)).select(*keys, value, "below")


def share_below(df: DataFrame, keys: Sequence[str] = ("label",), value: str = "time_active",
                bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """``count_below`` plus the group's row count ``n`` (NULLs included) and ``below / n``."""
    p = _prefix_counts(latency_histogram(df, keys, value), keys, value, bucket_bits)
    p = p.where(F.col(value).isNotNull() & (F.col("below") > 0))
    return p.select(*keys, value, "below", "n", (F.col("below") / F.col("n")).alias("share"))


def percentile_candidates(df: DataFrame, pct: int = 85, keys: Sequence[str] = ("label",),
                          value: str = "time_active", bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Values whose share of strictly smaller rows exceeds ``pct`` percent (exact integers)."""
    p = _prefix_counts(latency_histogram(df, keys, value), keys, value, bucket_bits)
    keep = F.col(value).isNotNull() & (F.col("below") * 100 > F.col("n") * F.lit(int(pct)))
    return p.where(keep).select(*keys, value, "below", "n")


def rank_rule_percentiles(df: DataFrame, keys: Sequence[str] = ("label",), value: str = "time_active",
                          pcts: Sequence[int] = DEFAULT_PCTS, bucket_bits: int = DEFAULT_BUCKET_BITS,
                          prefix: str = "p") -> DataFrame:
    """One row per group: ``n`` and ``p<X>`` (raw units) for each X in ``pcts``.

    A group whose values are all NULL, or in which no value qualifies for a
    threshold, gets 0 for it. So ``p95`` can be below ``p85``, and every
    percentile is 0 for groups under 7, 11 and 21 rows respectively.
    """
    p = _prefix_counts(latency_histogram(df, keys, value), keys, value, bucket_bits)
    aggs = [
        F.coalesce(
            F.min(F.when(F.col(value).isNotNull() & (F.col("below") * 100 > F.col("n") * F.lit(int(x))),
                         F.col(value))),
            F.lit(0),
        ).cast("bigint").alias(f"{prefix}{x}")
        for x in pcts
    ]
    return p.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)


def step_percentiles(step: DataFrame, keys: Sequence[str] = ("label",), pcts: Sequence[int] = DEFAULT_PCTS,
                     bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Tail percentiles of step duration in seconds (``p85_s`` ...), unrounded.

    ``step`` must already be free of copies; any filter (all transactions or
    successful ones only) is the caller's choice.
    """
    raw = rank_rule_percentiles(step, keys, "time_active", pcts, bucket_bits)
    return raw.select(*keys, *[(F.col(f"p{x}") / F.lit(1000.0)).alias(f"p{x}_s") for x in pcts])
