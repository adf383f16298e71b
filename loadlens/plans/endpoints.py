"""Which endpoints an application has, and which of them its users wait for."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.operators import relations as rel
from loadlens.session import stored


def _templates(paths: DataFrame, most_segments: int, least_percent: int) -> DataFrame:
    """``path, template`` of each row of ``paths`` (``path, n``; each path once).

    Segments are decided from the left, as in a tree whose nodes are the templates so far. A node with more than
    ``most_segments`` distinct next segments keeps only those with ``least_percent`` of its requests; the others become ``*``.
    Only counts per node and segment are gathered, and a level without such a node costs no join.
    """
    rows = paths.select("path", "n", F.split("path", "/", -1).alias("segments"), F.lit("").alias("node"))
    depth = rows.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(depth):
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        counts = rows.where("segment IS NOT NULL").groupBy("node", "segment").agg(F.sum("n").alias("n"))
        nodes = counts.groupBy("node").agg(F.count(F.lit(1)).alias("segments"), F.sum("n").alias("total"))
        wide = stored(nodes.where(F.col("segments") > most_segments).select("node", "total"), "wide-nodes")
        name = F.col("segment")
        if not wide.isEmpty():
            # At most 100 / least_percent segments of a node are kept.
            kept = counts.join(wide, "node").where(F.col("n") * 100 >= F.col("total") * least_percent).select("node", "segment", F.lit(True).alias("kept"))
            rows = rows.join(wide, "node", "left").join(kept, ["node", "segment"], "left")
            name = F.when(F.col("total").isNotNull() & F.col("kept").isNull(), F.lit("*")).otherwise(name)
        node = F.when(F.col("segment").isNotNull(), F.concat("node", name, F.lit("/"))).otherwise(F.col("node"))
        rows = rows.select("path", "n", "segments", node.alias("node"))
        if not wide.isEmpty():
            rows = stored(rows, "path-nodes")
    return rows.select("path", F.expr("substring(node, 1, length(node) - 1)").alias("template"))


def path_templates(step: DataFrame, tx: DataFrame, requests: DataFrame, most_segments: int = 50, least_percent: int = 2) -> DataFrame:
    """Request statistics per step label and path template, over successful transactions.

    Requests are summed up per label and path first; whole-number sums of values and squares merge exactly into those of a template.
    """
    steps = rel.steps_of_successful_tx(step.select("tx_id", "step_id", "label"), tx)
    taken = requests.where("path IS NOT NULL").select("tx_id", "step_id", "path", "time_active", "bytes").join(steps, ["tx_id", "step_id"])
    ms = F.col("time_active").cast("decimal(18,0)")
    sums = stored(taken.groupBy("label", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count("time_active").alias("timed"), F.sum("time_active").alias("ms"), F.sum(ms * ms).cast("decimal(38,0)").alias("squares"),
        F.min("time_active").alias("min_ms"), F.max("time_active").alias("max_ms"), F.sum("bytes").alias("bytes"), F.count("bytes").alias("sized")), "path-sums")
    templates = _templates(sums.groupBy("path").agg(F.sum("n").alias("n")), most_segments, least_percent)
    found = sums.join(templates, "path").groupBy("label", "template").agg(
        F.count(F.lit(1)).alias("n_paths"), F.sum("n").alias("n"), F.sum("timed").alias("timed"), F.sum("ms").alias("ms"), F.sum("squares").alias("squares"),
        F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"), F.sum("bytes").alias("bytes"), F.sum("sized").alias("sized"))
    spread = (F.expr("cast(timed as decimal(18,0)) * squares - cast(ms as decimal(19,0)) * cast(ms as decimal(19,0))")).cast("double")
    timed, sized = F.nullif("timed", F.lit(0)), F.nullif("sized", F.lit(0))
    return found.select("label", "template", "n_paths", "n", (F.col("ms") / timed).alias("avg_ms"), "min_ms", "max_ms",
                        (F.sqrt(spread) / timed).alias("std_ms"), (F.col("bytes") / sized).alias("avg_bytes"))


def _waited_for(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chooses each request that ends before the one chosen last begins. Rows come step by step, the latest end first."""
    step, begin = None, 0
    for batch in batches:
        chosen = []
        for i, (tx, number, start, end) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(4)))):
            if (tx, number) != step or end <= begin:
                step, begin = (tx, number), start
                chosen.append(i)
        yield batch.take(pa.array(chosen, pa.int64()))


def request_critical_path(step: DataFrame, tx: DataFrame, requests: DataFrame) -> DataFrame:
    """Per step label and path, the time that steps spent waiting for such a request and nothing later.

    A step waits for the request that ends last, before that for the one ending last before this one starts, and so on. Requests are
    cut to their step. One pass over the sorted requests finds them; it remembers only the request chosen last, so a step may have any number.
    """
    steps = rel.steps_of_successful_tx(step.select("tx_id", "step_id", "label", "time_active", "start_ts"), tx)
    steps = steps.where("start_ts IS NOT NULL AND time_active > 0").select(
        "tx_id", "step_id", "label", "time_active", F.unix_micros("start_ts").alias("from"), (F.unix_micros("start_ts") + F.col("time_active") * 1000).alias("to"))
    calls = requests.where("start_ts IS NOT NULL AND time_active > 0").select(
        "tx_id", "step_id", "path", F.unix_micros("start_ts").alias("start"), (F.unix_micros("start_ts") + F.col("time_active") * 1000).alias("end"))
    inside = steps.join(calls, ["tx_id", "step_id"]).where("start >= `from` AND start < `to`")
    inside = inside.select("tx_id", "step_id", "start", F.least("end", "to").alias("end"), "label", "path")
    in_order = inside.repartition("tx_id", "step_id").sortWithinPartitions("tx_id", "step_id", F.desc("end"), "start", F.asc_nulls_first("path"))
    chosen = in_order.mapInArrow(_waited_for, inside.schema)
    per_step = chosen.groupBy("tx_id", "step_id", "label", "path").agg(F.sum(F.col("end") - F.col("start")).alias("waited"))
    found = per_step.groupBy("label", "path").agg(F.count(F.lit(1)).alias("n_steps"), F.sum("waited").alias("waited"))
    totals = steps.groupBy("label").agg(F.sum("time_active").alias("ms"))
    return rel.join_null_safe(found, totals, ["label"]).select(
        "label", "path", "n_steps", (F.col("waited") / 1_000_000).alias("critical_s"), (F.col("waited") / (F.col("ms") * 1000)).alias("share"))
