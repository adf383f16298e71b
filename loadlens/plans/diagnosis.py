"""Where and when an application fails or slows down: the step at which transactions
fail, latency by load, scripts that slow each other down, time spent waiting for requests, the
build that changed a step, and whether a change from one run to the next is more than noise.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.operators import relations as rel
from loadlens.operators.percentiles import rank_rule_percentiles


def _most_frequent(counts: DataFrame, keys: list[str], value: str, n: str, name: str) -> DataFrame:
    """Per group the non-NULL ``value`` with the highest ``n``; the smallest one in a tie."""
    best = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(n)).alias("n"), F.col(value).alias("v"))))
    return counts.groupBy(*keys).agg(best.getField("v").alias(name))


def failure_points(step: DataFrame, tx: DataFrame, scripts: DataFrame) -> DataFrame:
    """Per script and step ordinal: transactions that got there, those that failed there, and why.

    A transaction with ``success = 0`` failed at its step with the highest ``step_id``. One
    without steps counts under a NULL ordinal. Labels and messages are counted before
    the most frequent one is chosen, so no group's texts are held together.
    """
    keys = ["script_id", "step"]
    steps = rel.unique_steps(step.select("tx_id", "step_id", "step", "label"))
    txs = rel.unique_tx(tx.select("tx_id", "script_id", "success", "err_msg"))
    per_tx = Window.partitionBy("tx_id")
    rows = txs.join(steps, "tx_id", "left").select(
        *keys, "label", "err_msg",
        (F.row_number().over(Window.partitionBy("tx_id", "step").orderBy("step_id")) == 1).alias("arrived"),
        ((F.col("success") == 0) & F.col("step_id").eqNullSafe(F.max("step_id").over(per_tx))).alias("failed"))
    by_label = rows.groupBy(*keys, "label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("arrived").alias("arrived"), F.count_if("failed").alias("failed"))
    by_error = rows.where("failed").groupBy(*keys, "err_msg").agg(F.count(F.lit(1)).alias("n"))
    totals = by_label.groupBy(*keys).agg(F.sum("arrived").alias("n_reached"), F.sum("failed").alias("n_failed"))
    out = rel.join_null_safe(totals, _most_frequent(by_label, keys, "label", "n", "label"), keys, "left")
    out = rel.join_null_safe(out, _most_frequent(by_error, keys, "err_msg", "n", "top_err_msg"), keys, "left")
    names = scripts.groupBy("script_id").agg(F.min("script_name").alias("script_name"))
    return out.join(names, "script_id", "left").select(
        *keys, "script_name", "label", "n_reached", "n_failed", "top_err_msg")


def _end(start: str, ms: str) -> Column:
    """Microseconds since the epoch at which something ends that started at ``start``."""
    return F.unix_micros(start) + F.greatest(F.coalesce(F.col(ms), F.lit(0)), F.lit(0)) * 1000


def _flights(steps: DataFrame, txs: DataFrame) -> DataFrame:
    """``txs`` with the microseconds ``start`` and ``end`` between which each was in flight: until the latest end of its steps."""
    ends = steps.groupBy("tx_id").agg(F.max(_end("start_ts", "time_active")).alias("last"))
    return txs.where("start_ts IS NOT NULL").join(ends, "tx_id", "left").withColumns(
        {"start": F.unix_micros("start_ts"), "end": F.greatest(F.unix_micros("start_ts"), "last")})


def load_response_curve(step: DataFrame, tx: DataFrame) -> DataFrame:
    """Step duration and failures by the number of transactions in flight when the step started.

    Starts, steps and ends are put in order of time. Running counts are taken within each
    second, and added to those of the seconds before: one task never holds more than a
    second of events, or one number for each second of the test.
    """
    steps = rel.unique_steps(step.select("tx_id", "step_id", "label", "time_active", "start_ts"))
    txs = rel.unique_tx(tx.select("tx_id", "success", "start_ts"))
    flights = _flights(steps, txs)
    # Both instants belong to a flight: at one time, starts come before steps and steps before ends.
    changes = flights.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(0).alias("turn"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(2).alias("turn"), F.lit(-1).alias("change")))).alias("e")).select("e.*")
    started = steps.where("start_ts IS NOT NULL").join(txs.select("tx_id", "success"), "tx_id").select(
        F.unix_micros("start_ts").alias("at"), F.lit(1).alias("turn"), F.lit(0).alias("change"), "label", "time_active", "success")
    second = F.floor(F.col("at") / 1_000_000).alias("second")
    earlier = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = changes.groupBy(second).agg(F.sum("change").alias("change"))
    running = Window.partitionBy("second").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    # A second without starts and ends has no row of its own, so each second with events is listed.
    seconds = before.unionByName(started.select(second, F.lit(0).cast("long").alias("change")).distinct())
    before = seconds.groupBy("second").agg(F.sum("change").alias("change")).select(
        "second", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    events = started.unionByName(changes, allowMissingColumns=True).select("*", second).withColumn("running", F.sum("change").over(running))
    loaded = events.where("turn = 1").join(before, "second").select(
        "label", (F.col("before") + F.col("running")).alias("load"), "time_active", "success")
    keys = ["label", "load"]
    means = loaded.groupBy(*keys).agg(
        F.count_if(F.col("success") == 0).alias("n_failed"),
        (F.avg(F.when(F.col("success") == 1, F.col("time_active"))) / 1000).alias("avg_s"))
    tails = rank_rule_percentiles(loaded, keys, pcts=(90,))
    return rel.join_null_safe(tails, means, keys).select(
        *keys, F.col("n").alias("n_steps"), "n_failed", "avg_s", (F.col("p90") / 1000).alias("p90_s"))


def _in_flight(flights: DataFrame, moments: DataFrame, block_seconds: int) -> DataFrame:
    """For each script and each of ``moments`` (column ``at``) at which it has transactions in flight, their number ``load``.

    Running counts are taken within blocks of time and added to the number in flight when the block began.
    """
    block = F.floor(F.col("at") / (1_000_000 * block_seconds)).alias("block")
    # The last instant still belongs to a flight, so it is over a microsecond later.
    changes = flights.where("script_id IS NOT NULL").select("script_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change")))).alias("e")).select("script_id", "e.*", block)
    in_order = Window.partitionBy("script_id").orderBy("block")
    blocks = changes.groupBy("script_id", "block").agg(F.sum("change").alias("change")).select(
        "script_id", "block", "change", F.sum("change").over(in_order).alias("after"), F.lead("block").over(in_order).alias("next"))
    # Flights also go through blocks in which none starts or ends.
    between = blocks.where("after > 0 AND next > block + 1").select(
        "script_id", F.explode(F.sequence(F.col("block") + 1, F.col("next") - 1)).alias("block"), F.col("after").alias("before"))
    blocks = blocks.select("script_id", "block", (F.col("after") - F.col("change")).alias("before")).unionByName(between)
    asked = moments.select("at", block).distinct().join(blocks, "block").withColumn("change", F.lit(0))
    upto = Window.partitionBy("script_id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    events = asked.unionByName(changes, allowMissingColumns=True).withColumn("running", F.sum("change").over(upto))
    return events.where("before IS NOT NULL").select("script_id", "at", (F.col("before") + F.col("running")).alias("load")).where("load > 0")


def script_interference(step: DataFrame, tx: DataFrame, block_seconds: int = 10) -> DataFrame:
    """Per label and script, how the label's steps slow down with the number of that script's transactions in flight.

    A step's own transaction doesn't count. Slope and correlation come from whole-number sums, to which steps without such
    transactions add nothing but their durations; so only pairs of a step and a script in flight at its start are formed.
    """
    steps = rel.unique_steps(step.select("tx_id", "step_id", "label", "time_active", "start_ts"))
    txs = rel.unique_tx(tx.select("tx_id", "script_id", "success", "start_ts"))
    own = txs.where("success = 1").select("tx_id", "script_id", F.unix_micros("start_ts").alias("began"))
    taken = steps.where("start_ts IS NOT NULL AND time_active IS NOT NULL").join(own, "tx_id").select(
        "label", F.unix_micros("start_ts").alias("at"), F.col("time_active").cast("decimal(38,0)").alias("ms"),
        F.when(F.col("began") <= F.unix_micros("start_ts"), F.col("script_id")).alias("own"))
    others = F.col("load") - F.when(F.col("own") == F.col("script_id"), 1).otherwise(0)
    pairs = taken.join(_in_flight(_flights(steps, txs), taken, block_seconds), "at").select(
        "label", "script_id", "ms", others.cast("decimal(38,0)").alias("c")).where("c > 0")

    def total(column: Column, name: str) -> Column:
        return F.sum(column.cast("decimal(28,0)")).alias(name)

    c, ms = F.col("c"), F.col("ms")
    sums = pairs.groupBy("label", "script_id").agg(total(c, "c"), total(c * c, "cc"), total(c * ms, "cy"))
    totals = taken.groupBy("label").agg(F.count(F.lit(1)).alias("n_steps"), total(ms, "y"), total(ms * ms, "yy"))
    rows = rel.join_null_safe(sums, totals, ["label"])
    spread = rows.select("label", "script_id", "n_steps", (F.col("c").cast("double") / F.col("n_steps")).alias("avg_in_flight"),
                         *(F.expr(f"n_steps * {ab} - {a} * {b}").cast("double").alias(ab) for ab, a, b in (("cc", "c", "c"), ("cy", "c", "y"), ("yy", "y", "y"))))
    return spread.select("label", "script_id", "n_steps", "avg_in_flight",
                         F.when(F.col("cc") > 0, F.col("cy") / F.col("cc") / 1000).alias("slope_s"),
                         F.when((F.col("cc") > 0) & (F.col("yy") > 0), F.col("cy") / F.sqrt("cc") / F.sqrt("yy")).alias("corr"))


def step_request_coverage(step: DataFrame, tx: DataFrame, requests: DataFrame) -> DataFrame:
    """Per label, the part of successful steps' time in which at least one of their requests ran.

    The requests of a step are cut to the step and taken in order of their start; each adds
    the time after the latest end before it, so overlaps count once.
    """
    steps = rel.steps_of_successful_tx(step.select("tx_id", "step_id", "label", "time_active", "start_ts"), tx)
    steps = steps.where("start_ts IS NOT NULL AND time_active > 0").select(
        "tx_id", "step_id", "label", "time_active", F.unix_micros("start_ts").alias("from"), _end("start_ts", "time_active").alias("to"))
    calls = requests.where("start_ts IS NOT NULL AND time_active > 0").select(
        "tx_id", "step_id", F.unix_micros("start_ts").alias("start"), _end("start_ts", "time_active").alias("end"))
    rows = steps.join(calls, ["tx_id", "step_id"], "left")
    inside = (F.col("start") < F.col("to")) & (F.col("end") > F.col("from"))
    rows = rows.withColumn("start", F.when(inside, F.greatest("start", "from"))).withColumn(
        "end", F.when(F.col("start").isNotNull(), F.least("end", "to")))
    in_order = Window.partitionBy("tx_id", "step_id").orderBy("start")
    latest = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select("label", F.when(F.row_number().over(in_order) == 1, F.col("time_active")).alias("ms"),
                       F.greatest(F.lit(0), F.col("end") - F.greatest("start", latest)).alias("covered"))
    sums = rows.groupBy("label").agg(F.count("ms").alias("n_steps"), F.sum("ms").alias("ms"),
                                     F.sum("covered").alias("covered"))
    return sums.select("label", "n_steps", (F.col("ms") / F.col("n_steps") / 1000).alias("avg_s"),
                       (F.col("covered") / F.col("n_steps") / 1_000_000).alias("avg_covered_s"),
                       (F.col("covered") / (F.col("ms") * 1000)).alias("covered_share"))


def run_means(step: DataFrame, tx: DataFrame) -> DataFrame:
    """Mean duration in seconds per run and label over successful transactions, with the time the run began.

    Runs without any transaction time, and labels without durations in a run, are left out.
    """
    by = ("run_name",)
    steps = rel.steps_of_successful_tx(step.select("run_name", "tx_id", "step_id", "label", "time_active"), tx, by)
    means = steps.groupBy("run_name", "label").agg((F.avg("time_active") / 1000).alias("value"))
    began = tx.groupBy("run_name").agg(F.min("start_ts").alias("began")).where("began IS NOT NULL")
    return means.where("value IS NOT NULL").join(began, "run_name")


def change_points(means: DataFrame) -> DataFrame:
    """Per label, the run that splits its values in time best into two levels.

    The best split leaves the least squared deviation from the means of both parts. With
    values centred on their mean, that is the split with the largest ``s * s * n / (a * b)``: ``s`` is the
    sum of the earlier part, ``a`` and ``b`` are the sizes of the parts. Input has one row per run and label.
    """
    label = Window.partitionBy("label")
    order = label.orderBy("began", "run_name")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = means.select("*", F.count("value").over(label).alias("n"), (F.row_number().over(order) - 1).alias("a"),
                        (F.max("value").over(label) > F.min("value").over(label)).alias("varies"),
                        (F.col("value") - F.avg("value").over(label)).alias("centred"),
                        F.avg("value").over(earlier).alias("avg_before_s"),
                        F.avg("value").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("avg_after_s"))
    s = F.sum("centred").over(earlier)
    gain = s * s * F.col("n") / (F.col("a") * (F.col("n") - F.col("a"))) / F.sum(F.col("centred") * F.col("centred")).over(label)
    rows = rows.select("*", F.when(F.col("varies") & (F.col("a") > 0), gain).alias("explained")).where("a > 0")
    # Rounding keeps equal splits equal, so that the earliest one wins.
    rank = F.struct(-F.round(F.coalesce("explained", F.lit(0.0)), 12), "a")
    best = F.min_by(F.struct("n", F.col("run_name").alias("change_run"), "avg_before_s", "avg_after_s", "explained"), rank)
    return rows.groupBy("label").agg(best.alias("best")).select(
        "label", F.col("best.n").alias("n_runs"), "best.change_run", "best.avg_before_s", "best.avg_after_s", "best.explained")


REDRAWS = 2000


def _redrawn_means(pdf: pd.DataFrame) -> pd.DataFrame:
    """The mean of one run's durations of a label, and its means when they are redrawn with replacement ``REDRAWS`` times.

    Input has a row per distinct duration, so its size depends on how long steps take and not on how many there are.
    """
    pdf = pdf.sort_values("time_active")
    values, counts = pdf["time_active"].to_numpy(float), pdf["n"].to_numpy(np.int64)
    n, first = int(counts.sum()), pdf.iloc[0]
    random = np.random.default_rng([zlib.crc32(repr((first["run_name"], first["label"])).encode()), n])
    # Drawing each value takes less time than drawing how often each distinct one comes, unless most values are repeated.
    few = n < 20 * len(values)
    each = np.repeat(values, counts) if few else values
    at_once = max(1, 1_000_000 // len(each))
    sizes = [min(at_once, REDRAWS - i) for i in range(0, REDRAWS, at_once)]
    means = [each[random.integers(0, n, (k, n), np.int32)].sum(1) if few else random.multinomial(n, counts / n, k) @ values for k in sizes]
    return pd.DataFrame({"run_name": [first["run_name"]], "label": [first["label"]], "n": [n], "mean_s": [float(counts @ values) / n / 1000],
                         "redrawn": [np.concatenate(means) / n / 1000]})


def run_differences(step: DataFrame, tx: DataFrame) -> DataFrame:
    """Per label and run, the change of its mean duration since the run before, with a 95 % bootstrap interval.

    An interval without 0 means that the change is more than noise. Runs follow one another by the time they began; runs
    without any transaction time are left out. Random numbers depend on the names of run and label only, so results repeat.
    """
    by = ("run_name",)
    steps = rel.steps_of_successful_tx(step.select("run_name", "tx_id", "step_id", "label", "time_active"), tx, by)
    durations = steps.where("time_active IS NOT NULL").groupBy("run_name", "label", "time_active").agg(F.count(F.lit(1)).alias("n"))
    # These rows are few and small but take long, so their number of partitions is given and not derived from their size.
    partitions = int(step.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    means = durations.repartition(partitions, "run_name", "label").groupBy("run_name", "label").applyInPandas(
        _redrawn_means, "run_name string, label string, n long, mean_s double, redrawn array<double>")
    began = tx.groupBy("run_name").agg(F.min("start_ts").alias("began")).where("began IS NOT NULL")
    in_order = Window.partitionBy("label").orderBy("began", "run_name")
    before = F.lag(F.struct("run_name", "n", "mean_s", "redrawn")).over(in_order)
    rows = means.join(began, "run_name").withColumn("prev", before).where("prev IS NOT NULL")
    changes = F.sort_array(F.zip_with("redrawn", "prev.redrawn", lambda a, b: a - b))
    rows = rows.withColumn("changes", changes)
    return rows.select("label", "run_name", F.col("prev.run_name").alias("prev_run"), "n", F.col("prev.n").alias("n_prev"),
                       (F.col("mean_s") - F.col("prev.mean_s")).alias("diff_s"),
                       F.col("changes")[REDRAWS * 25 // 1000].alias("low_s"), F.col("changes")[REDRAWS * 975 // 1000 - 1].alias("high_s"))
