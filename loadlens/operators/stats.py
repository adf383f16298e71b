"""Grouped statistics of steps, requests and transactions.

Every aggregate here is algebraic (count, sum, min, max, the central moments
of ``stddev_pop``), so Spark runs it as a map-side partial aggregate plus a
final merge: a label holding a large share of all rows sends one partial row
per task to the shuffle, not its rows.

Step statistics are reported in seconds, rounded half-up to 1 place on exact
values: means from the integer sum and count, min and max from whole
milliseconds. The deviation is the population deviation (``stddev_pop``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions import ratio_half_up, zero_if_missing
from loadlens.operators import relations as rel
from loadlens.operators.percentiles import DEFAULT_PCTS, rank_rule_percentiles


def _duration_aggs(value: str = "time_active", size: str = "bytes") -> list[Column]:
    return [
        F.count(value).alias("n"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.sum(value).alias("_sum"),
        F.stddev_pop(value).alias("_std"),
        F.sum(size).alias("_bsum"),
        F.count(size).alias("_bn"),
    ]


def _seconds_tenths(keys: Sequence[str], carry: Sequence[str] = ()) -> list[Column]:
    return [
        *[F.col(k) for k in keys],
        *[F.col(c) for c in carry],
        F.col("n"),
        ratio_half_up("_min", F.lit(1000), 1).alias("min_s"),
        ratio_half_up("_max", F.lit(1000), 1).alias("max_s"),
        ratio_half_up("_sum", F.col("n") * F.lit(1000), 1).alias("avg_s"),
        F.round(F.col("_std") / F.lit(1000.0), 1).alias("std_s"),
        ratio_half_up("_bsum", "_bn", 1).alias("avg_bytes"),
    ]


def duration_stats(steps: DataFrame, keys: Sequence[str] = ("label",), extra: Sequence[Column] = (),
                   carry: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n`` non-NULL durations; ``min_s``, ``max_s``, ``avg_s``, ``std_s``
    and ``avg_bytes`` rounded half-up to 1 place, NULL without values.

    ``extra`` are more aggregate columns, kept under their aliases listed in ``carry``.
    """
    agg = steps.groupBy(*keys).agg(*_duration_aggs(), *extra)
    return agg.select(*_seconds_tenths(keys, carry))


def step_labels(step: DataFrame, tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Labels with a step in a successful transaction, with their smallest ordinal."""
    steps = rel.steps_of_successful_tx(step.select(*by, "tx_id", "step_id", "label", "step"), tx, by)
    return steps.groupBy(*by, "label").agg(F.min("step").alias("first_step"))


def _measures(step: DataFrame, by: Sequence[str]) -> DataFrame:
    """Only what statistics use, so that removing copies shuffles no other column."""
    return step.select(*by, "tx_id", "step_id", "label", "time_active", "bytes")


def step_stats(step: DataFrame, tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per label statistics over successful transactions of any script."""
    steps = rel.steps_of_successful_tx(_measures(step, by), tx, by)
    return duration_stats(steps, [*by, "label"])


def step_stats_with_script(step: DataFrame, tx: DataFrame, scripts: DataFrame, by: Sequence[str] = (),
                           unique: bool = False) -> DataFrame:
    """Per label statistics over successful transactions of known scripts.

    Grouped by label only, so scripts sharing a label merge; the script name
    shown is the smallest one (binary order).
    """
    steps = rel.steps_with_script(step if unique else _measures(step, by), tx, scripts, by, unique=unique)
    out = duration_stats(steps, [*by, "label"], extra=[F.min("script_name").alias("script_name")],
                         carry=["script_name"])
    return out.select(*by, "label", "script_name", "n", "min_s", "max_s", "avg_s", "std_s", "avg_bytes")


def script_step_stats(step: DataFrame, tx: DataFrame, scripts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Statistics per script and label, so scripts sharing a label stay apart."""
    steps = rel.steps_with_script(_measures(step, by), tx, scripts, by)
    out = duration_stats(steps, [*by, "script_id", "label"], extra=[F.min("script_name").alias("script_name")],
                         carry=["script_name"])
    return out.select(*by, "script_id", "label", "script_name", "n", "min_s", "max_s", "avg_s", "std_s",
                      "avg_bytes")


def fold_label(c: Column | str) -> Column:
    """Label spelling folded: surrounding white space removed, lower-cased (Unicode rules)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def step_stats_label_folded(step: DataFrame, tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Statistics per folded label (case and surrounding white space ignored)."""
    steps = rel.steps_of_successful_tx(_measures(step, by), tx, by).withColumn("label_folded", fold_label("label"))
    out = duration_stats(steps, [*by, "label_folded"],
                         extra=[F.count_distinct("label").alias("n_variants")], carry=["n_variants"])
    return out.select(*by, "label_folded", "n_variants", "n", "min_s", "max_s", "avg_s", "std_s", "avg_bytes")


def step_percentiles_label_folded(step: DataFrame, pcts: Sequence[int] = DEFAULT_PCTS) -> DataFrame:
    """Rank-rule percentiles per folded label over all steps, with the number ``n`` of its steps."""
    steps = rel.unique_steps(step.select("tx_id", "step_id", "label", "time_active"))
    tails = rank_rule_percentiles(steps.withColumn("label_folded", fold_label("label")), ["label_folded"], pcts=pcts)
    return tails.select("label_folded", "n", *[(F.col(f"p{x}") / F.lit(1000.0)).alias(f"p{x}_s") for x in pcts])


def api_stats(requests_with_steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Request time statistics in ms per label and path, unrounded.

    The mean is the exact integer sum divided once by the count.
    """
    agg = requests_with_steps.groupBy(*by, "label", "path").agg(
        F.sum("time_active").alias("_sum"),
        F.count("time_active").alias("_n"),
        F.min("time_active").alias("min_ms"),
        F.max("time_active").alias("max_ms"),
        F.stddev_pop("time_active").alias("std_ms"),
        F.sum("bytes").alias("_bsum"),
        F.count("bytes").alias("_bn"),
    )
    return agg.select(
        *by, "label", "path",
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n")).alias("avg_ms"),
        "min_ms", "max_ms", "std_ms",
        F.when(F.col("_bn") > 0, F.col("_bsum").cast("double") / F.col("_bn")).alias("avg_bytes"),
    )


def api_sums(requests_with_steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per label and path, the sums that ``api_breakdown`` is made from; a stream can keep them as its state."""
    return requests_with_steps.groupBy(*by, "label", "path").agg(
        F.min("step").alias("first_step"),
        F.sum("time_active").alias("_sum"),
        F.count("time_active").alias("_n"),
        F.min("time_active").alias("_min"),
        F.max("time_active").alias("_max"),
        F.stddev_pop("time_active").alias("_std"),
        F.sum("bytes").alias("_bsum"),
        F.count("bytes").alias("_bn"),
    )


def api_figures(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The figures of ``api_breakdown`` from the result of ``api_sums``."""
    return sums.select(
        *by, "label", "path", "first_step",
        zero_if_missing(ratio_half_up("_sum", "_n", 4)).alias("avg_ms"),
        zero_if_missing(F.col("_min")).alias("min_ms"),
        zero_if_missing(F.col("_max")).alias("max_ms"),
        zero_if_missing(F.round(F.col("_std"), 4)).alias("std_ms"),
        zero_if_missing(ratio_half_up("_bsum", "_bn", 4)).alias("avg_bytes"),
    )


def api_breakdown(requests_with_steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per label and path: request statistics rounded half-up to 4 places, 0 when missing,
    plus ``first_step``, the smallest step ordinal of the group (for ordering)."""
    return api_figures(api_sums(requests_with_steps, by), by)


def error_counts(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Transactions per exact error message; NULL is one group with ``err_count`` 0."""
    t = rel.unique_tx(tx.select(*by, "tx_id", "err_msg"), by)
    return t.groupBy(*by, "err_msg").agg(
        F.count("err_msg").alias("err_count"), F.count(F.lit(1)).alias("n_tx")
    )


def error_summary(tx_scripts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per message over ``tx_by_script`` rows: count and one representative script.

    ``script_id`` is the smallest transaction script id of the group;
    ``script_name`` is that script's name, or, for a group of scripts that
    never ran, the smallest name among them.
    """
    agg = tx_scripts.groupBy(*by, "err_msg").agg(
        F.count("err_msg").alias("err_count"),
        F.min("tx_script_id").alias("script_id"),
        F.min_by("script_name", "tx_script_id").alias("_rep_name"),
        F.min("script_name").alias("_min_name"),
    )
    name = F.when(F.col("script_id").isNotNull(), F.col("_rep_name")).otherwise(F.col("_min_name"))
    return agg.select(*by, "err_msg", "err_count", "script_id", name.alias("script_name"))


def error_counts_by_script(tx: DataFrame, scripts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Transactions and failures per known script and exact message."""
    t = rel.unique_tx(tx.select(*by, "tx_id", "script_id", "success", "err_msg"), by)
    names = rel.checked_broadcast(scripts.select(*by, "script_id", "script_name"))
    agg = t.groupBy(*by, "script_id", "err_msg").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count(F.when(F.col("success") == 0, F.lit(1))).alias("n_failed"),
    )
    return agg.join(names, on=[*by, "script_id"], how="inner").select(
        *by, "script_id", "err_msg", "script_name", "n_tx", "n_failed"
    )


def script_tx_summary(tx: DataFrame, scripts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outcome counts per script id found in ``scripts`` or ``tx`` (NULL id is a group)."""
    t = rel.unique_tx(tx.select(*by, "tx_id", "script_id", "success"), by)
    agg = t.groupBy(*by, "script_id").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count(F.when(F.col("success") == 1, F.lit(1))).alias("n_success"),
        F.count(F.when(F.col("success") == 0, F.lit(1))).alias("n_failed"),
    )
    names = scripts.select(*by, "script_id", "script_name")
    joined = rel.join_null_safe(agg, names, [*by, "script_id"], how="full")
    n_tx = F.coalesce(F.col("n_tx"), F.lit(0)).cast("bigint")
    n_success = F.coalesce(F.col("n_success"), F.lit(0)).cast("bigint")
    n_failed = F.coalesce(F.col("n_failed"), F.lit(0)).cast("bigint")
    return joined.select(
        *by, "script_id", "script_name",
        n_tx.alias("n_tx"), n_success.alias("n_success"), n_failed.alias("n_failed"),
        (n_tx - n_success - n_failed).alias("n_other"),
        F.when(n_tx > 0, n_success / n_tx).alias("success_rate"),
    )


def group_representative(df: DataFrame, keys: Sequence[str], column: str, by: str | None = None) -> DataFrame:
    """One value of ``column`` per group, chosen deterministically.

    With ``by``, the value on the row with the smallest ``by`` (``min_by``);
    otherwise the smallest value. Both are partial aggregates.
    """
    pick = F.min_by(column, by) if by else F.min(column)
    return df.groupBy(*keys).agg(pick.alias(column))
