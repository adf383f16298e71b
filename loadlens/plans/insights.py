"""Approximate summaries, latency bands, a failure model and tail-latency attribution.

* ``approx_step_percentiles``: Spark's ``percentile_approx`` (a mergeable
  quantile sketch, so partial aggregation applies) with an accuracy whose
  rank error is far inside one percent.
* ``approx_distinct_paths``: HyperLogLog++ (``approx_count_distinct``).
* ``top_endpoints``: exact counts per path (a partial aggregate) and a
  bounded top-k (``TakeOrderedAndProject``); exact counts are within any
  error bound.
* ``latency_bands``: optimal split of labels sorted by mean time into three
  contiguous bands (1-D k-means, solved exactly). Its input has one row per
  label, so the solver runs on one small group.
* ``tx_failure_model``: per-transaction features from steps and requests,
  a gradient-boosted tree classifier from Spark ML.
* ``slow_step_root_cause``: per label, which endpoints account for the extra
  time of the label's slow (p90 and above) steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.operators import relations as rel
from loadlens.operators.percentiles import rank_rule_percentiles

APPROX_ACCURACY = 10_000  # relative rank error 1/accuracy = 0.01 %


def approx_step_percentiles(steps: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per label: ``n`` non-NULL durations and approximate 85th/90th/95th percentiles in seconds.

    Each answer is an observed duration whose rank is within ``n / accuracy``
    of the exact quantile's rank.
    """
    valid = steps.where(F.col("time_active").isNotNull())
    agg = valid.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("time_active", [0.85, 0.90, 0.95], accuracy).alias("_q"),
    )
    return agg.select(
        "label", "n",
        *[(F.col("_q").getItem(i) / F.lit(1000.0)).alias(name) for i, name in enumerate(("q85_s", "q90_s", "q95_s"))],
    )


def approx_distinct_paths(step: DataFrame, requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per label: estimated number of distinct non-NULL request paths (HyperLogLog++)."""
    steps = rel.unique_steps(step.select("tx_id", "step_id", "label"))
    req = requests.select("tx_id", "step_id", "path").where(F.col("path").isNotNull())
    joined = req.join(steps, on=["tx_id", "step_id"], how="inner")
    return joined.groupBy("label").agg(F.approx_count_distinct("path", rsd).cast("double").alias("n_paths"))


def top_endpoints(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested paths with their counts, ranked from 1."""
    counts = requests.where(F.col("path").isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("est_count"))
    top = counts.orderBy(F.col("est_count").desc(), F.col("path").asc()).limit(k)
    # At most k rows here: a single-partition window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("est_count").desc(), F.col("path").asc())).cast("int"))
    return ranked.select("rank", "path", "est_count")


def _optimal_bands(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """Exact 1-D k-means with contiguous bands over sorted means (prefix-sum DP)."""
    pdf = pdf.sort_values(["mean_s", "_order"], kind="mergesort").reset_index(drop=True)
    x = pdf["mean_s"].to_numpy(dtype=float)
    m = len(x)
    bands = min(k, m)
    if m == 0:
        return pdf.assign(band=pd.Series(dtype="int32"))[["label", "mean_s", "band"]]
    s1 = np.concatenate([[0.0], np.cumsum(x)])
    s2 = np.concatenate([[0.0], np.cumsum(x * x)])

    def cost(i, j):
        # squared deviations of x[i:j] from their mean (vectorised over arrays)
        n = j - i
        return (s2[j] - s2[i]) - (s1[j] - s1[i]) ** 2 / n

    inf = float("inf")
    best = np.full((bands + 1, m + 1), inf)
    cut = np.zeros((bands + 1, m + 1), dtype=int)
    best[0, 0] = 0.0
    for b in range(1, bands + 1):
        for j in range(b, m + 1):
            i = np.arange(b - 1, j)
            c = best[b - 1, i] + cost(i, np.full_like(i, j))
            idx = int(np.argmin(c))
            best[b, j] = c[idx]
            cut[b, j] = i[idx]
    labels = np.zeros(m, dtype=int)
    j = m
    for b in range(bands, 0, -1):
        i = cut[b, j]
        labels[i:j] = b
        j = i
    return pdf.assign(band=labels.astype("int32"))[["label", "mean_s", "band"]]


def latency_bands(step: DataFrame, tx: DataFrame, k: int = 3) -> DataFrame:
    """Labels grouped into ``k`` latency bands (1 fastest) minimising within-band squared deviation."""
    steps = rel.steps_of_successful_tx(step.select("tx_id", "step_id", "label", "time_active"), tx)
    means = steps.where(F.col("time_active").isNotNull()).groupBy("label").agg(
        (F.sum("time_active").cast("double") / F.count(F.lit(1)) / F.lit(1000.0)).alias("mean_s"))
    # A stable tie order for labels with equal means, NULL label first.
    means = means.withColumn("_order", F.coalesce(F.concat(F.lit("1"), F.col("label")), F.lit("0")))
    one = means.withColumn("_all", F.lit(1))
    return one.groupBy("_all").applyInPandas(
        lambda pdf: _optimal_bands(pdf, k), schema="label string, mean_s double, band int")


def failure_features(step: DataFrame, requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Per transaction with success 0 or 1: telemetry features and the ``failed`` label."""
    t = rel.unique_tx(tx.select("tx_id", "script_id", "success")).where(F.col("success").isin(0, 1))
    steps = rel.unique_steps(step.select("tx_id", "step_id", "step", "time_active", "bytes"))
    s = steps.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.max("step").alias("max_step"),
        F.coalesce(F.sum("time_active"), F.lit(0)).alias("step_ms"),
        F.coalesce(F.max("time_active"), F.lit(0)).alias("max_step_ms"),
        F.count(F.when(F.col("bytes") == 0, F.lit(1))).alias("zero_byte_steps"),
        F.count(F.when(F.col("time_active").isNull(), F.lit(1))).alias("null_time_steps"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("step_bytes"),
    )
    r = requests.select("tx_id", "time_active", "bytes").groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("time_active"), F.lit(0)).alias("req_ms"),
        F.coalesce(F.max("time_active"), F.lit(0)).alias("max_req_ms"),
        F.count(F.when(F.col("time_active").isNull(), F.lit(1))).alias("null_time_requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("req_bytes"),
    )
    feats = t.join(s, on="tx_id", how="left").join(r, on="tx_id", how="left").fillna(0)
    return feats.withColumn("failed", (F.col("success") == 0).cast("double")).withColumn(
        "script_key", F.coalesce(F.col("script_id"), F.lit(-1)).cast("double"))


FEATURES = ["n_steps", "max_step", "step_ms", "max_step_ms", "zero_byte_steps", "null_time_steps", "step_bytes",
            "n_requests", "req_ms", "max_req_ms", "null_time_requests", "req_bytes", "script_key"]


def tx_failure_model(step: DataFrame, requests: DataFrame, tx: DataFrame, holdout_mod: int = 10) -> DataFrame:
    """Train on transactions with ``tx_id % holdout_mod != 0``; return ``p_fail`` for the rest."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = failure_features(step, requests, tx)
    for c in FEATURES:
        feats = feats.withColumn(c, F.col(c).cast("double"))
    held_out = F.pmod(F.col("tx_id"), F.lit(holdout_mod)) == 0
    train = feats.where(~held_out)
    score = feats.where(held_out)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="failed", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("tx_id", vector_to_array("probability").getItem(1).alias("p_fail"))


def slow_step_root_cause(step: DataFrame, requests: DataFrame, tx: DataFrame, pct: int = 90) -> DataFrame:
    """Per label and request path: how much of the slow steps' extra time the path explains.

    A step is slow when its duration is at least the label's ``pct``-th
    percentile (rank rule, successful transactions). For each path, the mean
    request time per step is compared between slow and other steps;
    ``excess_ms`` is the difference and ``share_of_excess`` its part of the
    label's own slow-minus-other step time. Rows are ranked per label.
    """
    steps = rel.steps_of_successful_tx(step.select("tx_id", "step_id", "label", "time_active"), tx)
    steps = steps.where(F.col("time_active").isNotNull())
    cut = rank_rule_percentiles(steps, ["label"], "time_active", pcts=(pct,)).select(
        F.col("label").alias("_cl"), F.col(f"p{pct}").alias("_cut"))
    # One row per label: broadcast once its size is checked, so the step rows
    # of a hot label are not shuffled into one partition.
    cut = rel.checked_broadcast(cut)
    tagged = steps.join(cut, on=[steps["label"].eqNullSafe(F.col("_cl"))], how="inner").drop("_cl")
    tagged = tagged.withColumn("slow", (F.col("_cut") > 0) & (F.col("time_active") >= F.col("_cut")))
    per_label = tagged.groupBy("label").agg(
        F.count(F.when(F.col("slow"), F.lit(1))).alias("slow_steps"),
        F.count(F.when(~F.col("slow"), F.lit(1))).alias("other_steps"),
        F.avg(F.when(F.col("slow"), F.col("time_active"))).alias("slow_step_ms"),
        F.avg(F.when(~F.col("slow"), F.col("time_active"))).alias("other_step_ms"),
    )
    req = requests.select("tx_id", "step_id", "path", "time_active").withColumnRenamed("time_active", "req_ms")
    joined = req.join(tagged.select("tx_id", "step_id", "label", "slow"), on=["tx_id", "step_id"], how="inner")
    per_path = joined.groupBy("label", "path").agg(
        F.sum(F.when(F.col("slow"), F.col("req_ms"))).alias("_slow_sum"),
        F.sum(F.when(~F.col("slow"), F.col("req_ms"))).alias("_other_sum"),
        F.count(F.when(F.col("slow"), F.lit(1))).alias("slow_requests"),
    )
    out = rel.join_null_safe(per_path, per_label, ["label"], how="inner")
    slow_per_step = F.coalesce(F.col("_slow_sum"), F.lit(0)) / F.when(F.col("slow_steps") > 0, F.col("slow_steps"))
    other_per_step = F.coalesce(F.col("_other_sum"), F.lit(0)) / F.when(F.col("other_steps") > 0, F.col("other_steps"))
    out = out.select(
        "label", "path", "slow_steps", "other_steps", "slow_requests",
        slow_per_step.alias("slow_ms_per_step"), other_per_step.alias("other_ms_per_step"),
        (slow_per_step - other_per_step).alias("excess_ms"),
        (F.col("slow_step_ms") - F.col("other_step_ms")).alias("label_excess_ms"),
    ).withColumn("share_of_excess", F.col("excess_ms") / F.when(F.col("label_excess_ms") != 0, F.col("label_excess_ms")))
    order = Window.partitionBy("label").orderBy(F.col("excess_ms").desc_nulls_last(), F.col("path").asc_nulls_first())
    return out.withColumn("rank", F.row_number().over(order).cast("int"))
