"""What failures have in common: the form of their messages, and the steps that lead to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.operators import relations as rel
from loadlens.session import stored

SEPARATOR = " > "


def message_form(message: str) -> Column:
    """A message without case (A-Z), digits, repeated lines and extra white space."""
    text = F.translate(message, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lines = F.split(F.regexp_replace(text, "[0-9]+", "#"), "\n", -1)
    lines = F.transform(lines, lambda line: F.trim(F.regexp_replace(line, "[ \t\r]+", " ")))
    return F.array_join(F.array_distinct(F.filter(lines, lambda line: line != "")), " ")


def error_templates(tx: DataFrame, least_words: int = 10) -> DataFrame:
    """Error messages grouped by template: their form with ``*`` for each variable word.

    A word is variable if ``least_words`` distinct words stand in its place in forms that are otherwise equal. Forms without the word at
    one place are compared by a 64-bit hash, which is taken out of the form's hash, so a long stack trace costs no more than its length.
    """
    failed = rel.unique_tx(tx.select("tx_id", "script_id", "err_msg", "start_ts")).where("err_msg IS NOT NULL")
    messages = failed.groupBy("err_msg", "script_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_ts").alias("first_ts"), F.max("start_ts").alias("last_ts"))
    messages = stored(messages.withColumn("form", message_form("err_msg")), "error-messages")
    forms = messages.select("form").distinct().withColumn("words", F.split("form", " ", -1))
    hashes = F.transform("words", lambda word, at: F.xxhash64(at, word))
    forms = forms.where(F.size("words") > 1).withColumn("hashes", hashes)
    whole = F.aggregate("hashes", F.lit(0).cast("long"), lambda total, one: total.bitwiseXOR(one))
    places = forms.withColumn("whole", whole).select("form", F.size("words").alias("size"), "whole", F.posexplode("hashes").alias("at", "one"))
    places = places.select("form", "size", "at", F.col("whole").bitwiseXOR(F.col("one")).alias("rest"))
    open_places = places.groupBy("size", "at", "rest").agg(F.count(F.lit(1)).alias("n_words")).where(F.col("n_words") >= least_words)
    variable = places.join(open_places, ["size", "at", "rest"]).groupBy("form").agg(F.collect_set("at").alias("variable"))
    template = F.array_join(F.transform(F.split("form", " ", -1), lambda word, at: F.when(F.array_contains("variable", at), F.lit("*")).otherwise(word)), " ")
    named = messages.join(variable, "form", "left").withColumn("template", F.when(F.col("variable").isNull(), F.col("form")).otherwise(template))
    return named.groupBy("template").agg(
        F.count_distinct("err_msg").alias("n_messages"), F.sum("n").alias("n_tx"), F.count_distinct("script_id").alias("n_scripts"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def failing_step_sequences(step: DataFrame, tx: DataFrame, least_percent: int = 1) -> DataFrame:
    """Sequences of step labels with which ``least_percent`` of the failed transactions end, and how often each occurs at all.

    Transactions that took the same steps are counted together first. Scripts prescribe the steps, so few different flows are left, however many
    transactions ran. A flow's labels are one array: a transaction has as many steps as its script.
    """
    txs = rel.unique_tx(tx.select("tx_id", "success")).where("success IN (0, 1)")
    steps = rel.unique_steps(step.select("tx_id", "step_id", "label"))
    labels = F.array_sort(F.collect_list(F.when(F.col("step_id").isNotNull(), F.struct("step_id", F.coalesce("label", F.lit("")).alias("label")))))
    flows = txs.join(steps, "tx_id", "left").groupBy("tx_id", "success").agg(labels.getField("label").alias("labels"))
    flows = stored(flows.groupBy("success", "labels").agg(F.count(F.lit(1)).alias("n")), "step-flows")
    failed = flows.where("success = 0")
    ends = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda k: F.array_join(F.slice("labels", -k, k), SEPARATOR))
    ending = failed.where("size(labels) > 0").select("n", F.explode(F.array_distinct(ends)).alias("sequence")).groupBy("sequence").agg(F.sum("n").alias("n_failed_here"))
    total = failed.agg(F.sum("n")).first()[0] or 0
    ending = stored(ending.where(F.col("n_failed_here") * 100 >= total * least_percent), "failing-ends")
    separators = (F.length("sequence") - F.length(F.replace("sequence", F.lit(SEPARATOR)))) / len(SEPARATOR)
    longest = int(ending.agg(F.max(separators)).first()[0] or 0) + 1
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.size("labels") - i + 1)), lambda k: F.array_join(F.slice("labels", i, k), SEPARATOR))))
    anywhere = flows.where("size(labels) > 0").select("success", "n", F.explode(F.array_distinct(runs)).alias("sequence")).join(ending, "sequence")
    counts = anywhere.groupBy("sequence", "n_failed_here").agg(
        F.sum(F.when(F.col("success") == 0, F.col("n")).otherwise(0)).alias("n_failed"), F.sum(F.when(F.col("success") == 1, F.col("n")).otherwise(0)).alias("n_success"))
    return counts.select("sequence", "n_failed_here", "n_failed", "n_success", (F.col("n_failed_here") / (F.col("n_failed") + F.col("n_success"))).alias("fail_rate"))


def error_history(tx: DataFrame) -> DataFrame:
    """Per script and error message, the first and last run that had it, over transactions of many runs (column ``run_name``).

    Runs are ordered by their first transaction, then by name; runs without any time are left out. ``n_runs_before`` and
    ``n_runs_after`` count the script's runs outside that span, so a message with runs after it is gone. Windows hold one row per run, not transactions.
    """
    txs = rel.unique_tx(tx.select("run_name", "tx_id", "script_id", "err_msg", "start_ts"), ("run_name",))
    began = txs.groupBy("run_name").agg(F.min("start_ts").alias("began")).where("began IS NOT NULL")
    counts = stored(txs.groupBy("run_name", "script_id", "err_msg").agg(F.count(F.lit(1)).alias("n")).join(began, "run_name"), "run-errors")
    script = Window.partitionBy("script_id")
    runs = counts.select("script_id", "run_name", "began").distinct().select(
        "script_id", "run_name", F.row_number().over(script.orderBy("began", "run_name")).alias("at"), F.count(F.lit(1)).over(script).alias("runs"))
    rows = rel.join_null_safe(counts.where("err_msg IS NOT NULL"), runs, ["script_id", "run_name"])
    found = rows.groupBy("script_id", "err_msg").agg(
        F.min(F.struct("at", "run_name")).alias("first"), F.max(F.struct("at", "run_name")).alias("last"), F.count(F.lit(1)).alias("n_runs"),
        F.sum("n").alias("n_tx"), F.max("runs").alias("runs"))
    return found.select("script_id", "err_msg", F.col("first.run_name").alias("first_run"), F.col("last.run_name").alias("last_run"), "n_runs", "n_tx",
                        (F.col("first.at") - 1).cast("long").alias("n_runs_before"), (F.col("runs") - F.col("last.at")).alias("n_runs_after"))
