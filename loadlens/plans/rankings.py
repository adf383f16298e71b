"""Top-k with ties and tail percentiles of whole transactions.

``rank = 1 + number of rows with a greater value`` is the rank rule's
``below`` count taken on the negated value, so these reuse the skew-safe
prefix count of ``loadlens.operators.percentiles``: values are
pre-aggregated to a histogram, and no window ever holds one group's rows.
The rows kept are then found with an equi-join on the (group, value) pairs
that rank within k, of which there are at most k per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.operators import relations as rel
from loadlens.operators.percentiles import _prefix_counts, latency_histogram, rank_rule_percentiles


def rank_desc_within(df: DataFrame, value: str, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose rank within their group is at most ``k``, with ``rank``.

    Rows with a NULL value are left out; ties at the boundary are all kept.
    The rank of every distinct value comes from the histogram; the rows
    themselves are found with a filter ``value >= threshold`` (a scalar
    subquery for one group, a join with one row per group otherwise), so the
    large input is scanned, never shuffled whole.
    """
    keys = list(keys)
    neg = df.where(F.col(value).isNotNull()).select(*keys, (-F.col(value)).alias("_neg"))
    ranks = _prefix_counts(latency_histogram(neg, keys, "_neg"), keys, "_neg", 10)
    kept = ranks.where(F.col("below") < F.lit(k)).select(
        *[F.col(c).alias(f"_k_{c}") for c in keys],
        (-F.col("_neg")).alias("_k_value"),
        (F.col("below") + 1).cast("bigint").alias("rank"),
    )
    if keys:
        thresholds = kept.groupBy(*[f"_k_{c}" for c in keys]).agg(F.min("_k_value").alias("_threshold"))
        cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys]
        cand = df.join(thresholds, on=cond, how="inner").where(F.col(value) >= F.col("_threshold"))
        cand = cand.drop(*[f"_k_{c}" for c in keys], "_threshold")
        ranked_values = kept
    else:
        threshold = kept.agg(F.min("_k_value")).scalar()
        cand = df.where(F.col(value) >= threshold)
        # At most k distinct values rank within k: a proven bound.
        ranked_values = F.broadcast(kept)
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys] + [F.col(value) == F.col("_k_value")]
    out = cand.join(ranked_values, on=cond, how="inner")
    return out.drop(*[f"_k_{c}" for c in keys], "_k_value")


def slowest_requests_top(requests: DataFrame, k: int = 100) -> DataFrame:
    """The slowest request rows, ties at rank k kept, repeats as often as they occur."""
    req = requests.select("tx_id", "step_id", "path", "url", "time_active")
    out = rank_desc_within(req, "time_active", k)
    return out.select("rank", "tx_id", "step_id", "path", "url", "time_active")


def tx_durations(step: DataFrame, tx: DataFrame, scripts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Successful transactions of known scripts with their total step time and step count.

    ``duration_ms`` is NULL for a transaction without any non-NULL step duration
    (including one without steps).
    """
    ok = rel.successful_tx_keys(tx, by)
    known = rel.checked_broadcast(scripts.select(*by, "script_id").dropDuplicates())
    ok = ok.join(known, on=[*by, "script_id"], how="left_semi")
    steps = rel.unique_steps(step.select(*by, "tx_id", "step_id", "time_active"), by)
    per_tx = steps.groupBy(*by, "tx_id").agg(
        F.sum("time_active").alias("duration_ms"), F.count(F.lit(1)).alias("n_steps"))
    out = ok.join(per_tx, on=[*by, "tx_id"], how="left")
    return out.select(*by, "script_id", "tx_id", "duration_ms",
                      F.coalesce(F.col("n_steps"), F.lit(0)).cast("bigint").alias("n_steps"))


def slowest_tx_per_script(step: DataFrame, tx: DataFrame, scripts: DataFrame, k: int = 5,
                          by: Sequence[str] = ()) -> DataFrame:
    """Per script, the successful transactions with the longest total step time (ties kept)."""
    d = tx_durations(step, tx, scripts, by).where(F.col("duration_ms").isNotNull())
    out = rank_desc_within(d, "duration_ms", k, [*by, "script_id"])
    return out.select(*by, "script_id", "tx_id", "duration_ms", "n_steps", "rank")


def tx_duration_percentiles(step: DataFrame, tx: DataFrame, scripts: DataFrame,
                            by: Sequence[str] = ()) -> DataFrame:
    """Rank-rule percentiles of end-to-end transaction time per script, in seconds."""
    d = tx_durations(step, tx, scripts, by)
    raw = rank_rule_percentiles(d, [*by, "script_id"], "duration_ms")
    return raw.select(*by, "script_id", "n",
                      *[(F.col(f"p{x}") / F.lit(1000.0)).alias(f"p{x}_s") for x in (85, 90, 95)])
