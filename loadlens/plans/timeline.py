"""How a test behaved over time: hourly step latency, load per minute, error
rate per hour and slowdown between the two halves of a soak test.

Time buckets are computed from the instant (epoch seconds), so they are UTC
whatever the session time zone. A late-arriving row counts in the bucket of
its own ``start_ts``; nothing here depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions import ratio_half_up
from loadlens.operators import relations as rel
from loadlens.operators.percentiles import percentile_candidates

DEFAULT_SPLIT = datetime(2026, 3, 5, 12, 0, 0, tzinfo=timezone.utc)


def truncate_utc(ts: Column | str, seconds: int) -> Column:
    """``ts`` truncated to a multiple of ``seconds`` since the epoch (UTC buckets)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.unix_seconds(col)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def step_stats_hourly(step: DataFrame, tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per label and UTC hour: count, mean (half-up, 1 place) and max of step duration in seconds."""
    steps = rel.steps_of_successful_tx(
        step.select(*by, "tx_id", "step_id", "label", "time_active", "start_ts"), tx, by)
    steps = steps.where(F.col("start_ts").isNotNull()).withColumn("hour", truncate_utc("start_ts", 3600))
    agg = steps.groupBy(*by, "label", "hour").agg(
        F.count("time_active").alias("n"), F.sum("time_active").alias("_sum"), F.max("time_active").alias("_max"))
    return agg.select(
        *by, "label", "hour", "n",
        ratio_half_up("_sum", F.col("n") * F.lit(1000), 1).alias("avg_s"),
        (F.col("_max") / F.lit(1000.0)).alias("max_s"),
    )


def throughput_per_minute(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Transactions started per UTC minute and script id, and how many succeeded."""
    t = rel.unique_tx(tx.select(*by, "tx_id", "script_id", "success", "start_ts"), by)
    t = t.where(F.col("start_ts").isNotNull()).withColumn("minute", truncate_utc("start_ts", 60))
    return t.groupBy(*by, "minute", "script_id").agg(
        F.count(F.lit(1)).alias("n_started"),
        F.count(F.when(F.col("success") == 1, F.lit(1))).alias("n_success"),
    )


def error_rate_hourly(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per UTC hour: transactions, successes and the share that did not succeed."""
    t = rel.unique_tx(tx.select(*by, "tx_id", "success", "start_ts"), by)
    t = t.where(F.col("start_ts").isNotNull()).withColumn("hour", truncate_utc("start_ts", 3600))
    agg = t.groupBy(*by, "hour").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count(F.when(F.col("success") == 1, F.lit(1))).alias("n_success"),
    )
    return agg.withColumn("error_rate", (F.col("n_tx") - F.col("n_success")) / F.col("n_tx"))


def soak_drift(step: DataFrame, tx: DataFrame, split: datetime = DEFAULT_SPLIT, by: Sequence[str] = ()) -> DataFrame:
    """Per label: mean step time before and after ``split`` and their ratio, unrounded."""
    if split.tzinfo is None:
        split = split.replace(tzinfo=timezone.utc)
    split_us = int(split.timestamp()) * 1_000_000 + split.microsecond
    steps = rel.steps_of_successful_tx(
        step.select(*by, "tx_id", "step_id", "label", "time_active", "start_ts"), tx, by)
    steps = steps.where(F.col("start_ts").isNotNull() & F.col("time_active").isNotNull())
    first = F.unix_micros(F.col("start_ts")) < F.lit(split_us)
    agg = steps.groupBy(*by, "label").agg(
        F.count(F.when(first, F.lit(1))).alias("n_first"),
        F.count(F.when(~first, F.lit(1))).alias("n_second"),
        F.sum(F.when(first, F.col("time_active"))).alias("_s1"),
        F.sum(F.when(~first, F.col("time_active"))).alias("_s2"),
    )
    a1 = F.when(F.col("n_first") > 0, F.col("_s1").cast("double") / F.col("n_first") / F.lit(1000.0))
    a2 = F.when(F.col("n_second") > 0, F.col("_s2").cast("double") / F.col("n_second") / F.lit(1000.0))
    out = agg.select(*by, "label", "n_first", "n_second", a1.alias("avg_first_s"), a2.alias("avg_second_s"))
    ratio = F.when(F.col("avg_first_s").isNotNull() & (F.col("avg_first_s") != 0) & F.col("avg_second_s").isNotNull(),
                   F.col("avg_second_s") / F.col("avg_first_s"))
    return out.withColumn("ratio", ratio)


def slow_periods(step: DataFrame, pct: int = 90, weight: int = 4, block_seconds: int = 60) -> DataFrame:
    """Per label, the stretch of time in which it was slow most persistently.

    A step is slow if it took the label's percentile ``pct`` or longer. A stretch scores ``weight`` for each slow step and loses 1 for each
    other one; the best one counts, the earliest in a tie. Its score is the difference of two running totals, so each instant needs only the lowest
    total before it. Totals and lowest totals are taken within blocks of ``block_seconds`` and over the blocks, and no task orders all steps of a label.
    """
    steps = rel.unique_steps(step.select("tx_id", "step_id", "label", "time_active", "start_ts"))
    limits = percentile_candidates(steps, pct).groupBy("label").agg(F.min("time_active").alias("limit"))
    timed = rel.join_null_safe(steps.where("start_ts IS NOT NULL AND time_active IS NOT NULL"), limits, ["label"])
    slow = F.col("time_active") >= F.col("limit")
    instants = timed.groupBy("label", F.unix_micros("start_ts").alias("at")).agg(
        F.sum(F.when(slow, weight).otherwise(-1)).alias("score"), F.count(F.lit(1)).alias("n"), F.count_if(slow).alias("n_slow"), F.sum("time_active").alias("ms"))
    sums = ("score", "n", "n_slow", "ms")
    instants = instants.withColumn("block", F.floor(F.col("at") / (1_000_000 * block_seconds)))
    inside = Window.partitionBy("label", "block").orderBy("at")
    upto, blocks = inside.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("label").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = instants.select("label", "block", "at", *sums, *(F.sum(c).over(upto).alias(f"{c}_to") for c in sums))
    # What lies before an instant in its block; the lowest score comes first in the struct, then the earliest instant.
    before = F.struct((F.col("score_to") - F.col("score")).alias("score"), "at", *((F.col(f"{c}_to") - F.col(c)).alias(c) for c in sums[1:]))
    rows = rows.withColumn("before", before).withColumn("lowest", F.min("before").over(upto))
    per_block = rows.groupBy("label", "block").agg(F.min("before").alias("lowest"), *(F.sum(c).alias(c) for c in sums))
    per_block = per_block.select("label", "block", "lowest", *(F.coalesce(F.sum(c).over(blocks), F.lit(0)).alias(c) for c in sums))

    def shifted(one: str) -> Column:
        """Totals within a block as totals since the first block."""
        return F.struct((F.col(f"{one}.score") + F.col("base.score")).alias("score"), F.col(f"{one}.at").alias("at"), *((F.col(f"{one}.{c}") + F.col(f"base.{c}")).alias(c) for c in sums[1:]))

    per_block = per_block.select("label", "block", F.struct(*sums).alias("base"), "lowest")
    per_block = per_block.select("label", "block", "base", F.min(shifted("lowest")).over(blocks).alias("earlier"))
    rows = rel.join_null_safe(rows, per_block, ["label", "block"])
    start = F.least(shifted("lowest"), "earlier")
    rows = rows.select("label", "at", start.alias("start"), F.struct(*((F.col(f"{c}_to") + F.col(f"base.{c}")).alias(c) for c in sums)).alias("end"), "n", "ms")
    best = F.min(F.struct((F.col("start.score") - F.col("end.score")).alias("loss"), F.col("start.at").alias("from"), F.col("at").alias("to"),
                          *((F.col(f"end.{c}") - F.col(f"start.{c}")).alias(c) for c in sums[1:])))
    found = rows.groupBy("label").agg(best.alias("best"), F.sum("n").alias("n"), F.sum("ms").alias("ms")).where("best.loss < 0")
    others = F.nullif(F.col("n") - F.col("best.n"), F.lit(0))
    return found.select("label", F.timestamp_micros("best.from").alias("from_ts"), F.timestamp_micros("best.to").alias("to_ts"), F.col("best.n").alias("n_steps"),
                        F.col("best.n_slow").alias("n_slow"), (F.col("best.ms") / F.col("best.n") / 1000).alias("avg_s"),
                        ((F.col("ms") - F.col("best.ms")) / others / 1000).alias("avg_other_s"))
