"""Load-once store and results table: restarts, reruns, deletions. Dump text is made up."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from loadlens.operators import relations as rel
from loadlens.operators.percentiles import step_percentiles
from loadlens.plans import failures
from loadlens.sources import dump, histograms, store

CREATE_SCRIPTS = ["CREATE TABLE `scripts` (", "  `script_id` bigint NOT NULL,", "  `title` varchar(255),",
                  "  `script_name` varchar(255),", "  PRIMARY KEY (`script_id`)", ");"]


def dump_file(tx_ids, script=1):
    tx = ",".join(f"({t},{script},1,NULL,'2026-03-02 10:00:00')" for t in tx_ids)
    steps = ",".join(f"({t},1,1,'login',{100 + t},10,NULL)" for t in tx_ids)
    return [*CREATE_SCRIPTS, f"INSERT INTO `scripts` VALUES ({script},'t','flow');",
            f"INSERT INTO `tx` (`tx_id`,`script_id`,`success`,`err_msg`,`start_ts`) VALUES {tx};",
            "INSERT INTO `step` (`tx_id`,`step_id`,`step`,`label`,`time_active`,`bytes`,`start_ts`) "
            f"VALUES {steps};"]


def lines_of(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, text string")


def counts(df):
    return {(r.run_name, r.table_name): r.n_rows for r in df.collect()}


def test_ingest_once_skips_stored_runs_and_redoes_interrupted_ones(spark, scratch):
    files = {"a.sql": dump_file([1, 2, 3]), "A.SQL": dump_file([1, 2, 3]), "b.sql": dump_file([7, 8], script=2)}
    target = f"{scratch}/store"
    first = counts(store.ingest_once(spark, lines_of(spark, {"a.sql": files["a.sql"]}), target))
    assert first[("a", "tx")] == 3 and first[("a", "step")] == 3
    # A load of run b stopped part-way: its tx rows were written twice and the
    # manifest never got its row.
    partial = dump.parse_dump(lines_of(spark, {"b.sql": files["b.sql"]})).rows("tx")
    partial = partial.withColumn("run_name", F.lit("b")).drop("file_name")
    partial.unionByName(partial).write.mode("append").partitionBy("run_name").parquet(f"{target}/tx.parquet")
    again = counts(store.ingest_once(spark, lines_of(spark, files), target))
    assert again[("a", "tx")] == 3 and again[("b", "tx")] == 2 and again[("b", "step")] == 2
    assert again[("a", "scripts")] == 1 and again[("b", "object")] == 0
    manifest = {r.run_name: r.file_name for r in store.stored_runs(spark, target).collect()}
    assert manifest == {"a": "a.sql", "b": "b.sql"}
    # Nothing is left to load; a third start changes nothing.
    assert counts(store.ingest_once(spark, lines_of(spark, files), target)) == again


def test_runs_spread_over_many_tasks_get_one_file_each(spark, scratch):
    rows = spark.range(400).select("id", F.concat(F.lit("r"), F.col("id") % 5).alias("run_name")).repartition(8)
    store.write_runs(rows, f"{scratch}/t")
    assert [len(list(d.glob("*.parquet"))) for d in Path(scratch, "t").glob("run_name=*")] == [1] * 5
    assert spark.read.parquet(f"{scratch}/t").count() == 400


def test_results_upsert_replaces_deletes_and_is_idempotent(spark, scratch):
    schema = "run_name string, label string, n bigint"
    table = f"{scratch}/results"
    runs = lambda *names: spark.createDataFrame([(n,) for n in names], "run_name string")
    store.merge_run_results(spark, table, spark.createDataFrame([("a", "x", 1), ("a", "y", 2)], schema), runs("a"))
    store.merge_run_results(spark, table, spark.createDataFrame([("b", "x", 5)], schema), runs("b"))
    out = store.merge_run_results(spark, table, spark.createDataFrame([("a", "x", 3)], schema), runs("a"))
    assert sorted(tuple(r) for r in out.select("run_name", "label", "n").collect()) == [("a", "x", 3), ("b", "x", 5)]
    again = store.merge_run_results(spark, table, spark.createDataFrame([("a", "x", 3)], schema), runs("a"))
    assert sorted(tuple(r) for r in again.select("run_name", "label", "n").collect()) == [("a", "x", 3), ("b", "x", 5)]
    gone = store.merge_run_results(spark, table, spark.createDataFrame([], schema), runs("b"))
    assert [tuple(r) for r in gone.select("run_name", "label", "n").collect()] == [("a", "x", 3)]


def test_rows_of_an_interrupted_load_of_another_file_do_not_count(spark, scratch):
    # The first load took c.SQL and stopped before the run was complete; then only c.sql, which has no steps, is there.
    target = f"{scratch}/store"
    left_over = dump.parse_dump(lines_of(spark, {"c.SQL": dump_file([1, 2])})).rows("step").withColumn("run_name", F.lit("c"))
    left_over.write.partitionBy("run_name").parquet(f"{target}/step.parquet")
    found = counts(store.ingest_once(spark, lines_of(spark, {"c.sql": dump_file([1, 2, 3])[:-1]}), target))
    assert found["c", "tx"] == 3 and found["c", "step"] == 0


def test_percentiles_over_runs_add_each_run_once(spark, scratch):
    target = f"{scratch}/store"
    files = {"a.sql": dump_file(range(1, 40)), "b.sql": dump_file(range(20, 90)), "c.sql": dump_file([5])}
    for arrived in (["b.sql"], ["b.sql", "a.sql"], ["c.sql", "a.sql"]):
        store.ingest_once(spark, lines_of(spark, {name: files[name] for name in arrived}), target)
        histograms.add_histograms(spark, target)
    found = histograms.percentiles_over_runs(spark, target).first()
    steps = rel.unique_steps(store.read_store_table(spark, target, "step"), ("run_name",))
    assert tuple(found) == ("login", 3, 110, *step_percentiles(steps).first()[1:])


def test_error_history(spark):
    day = "2026-03-0{} 10:00:00".format
    rows = [("3", 1, 7, "timeout", day(1)), ("3", 1, 7, "timeout", day(1)), ("3", 2, 7, None, day(1)), ("1", 1, 7, None, day(2)), ("2", 1, 7, "timeout", day(3)),
            ("2", 2, 7, "timeout", day(3)), ("2", 3, None, "", day(3)), ("4", 1, 7, "other", day(4)), ("5", 1, 7, "timeout", None), ("6", 1, 8, None, day(5))]
    tx = spark.createDataFrame(rows, "run_name string, tx_id long, script_id long, err_msg string, start_ts string").withColumn("start_ts", F.to_timestamp("start_ts"))
    assert {tuple(r) for r in failures.error_history(tx).collect()} == {
        (7, "timeout", "3", "2", 2, 3, 0, 1), (None, "", "2", "2", 1, 1, 0, 0), (7, "other", "4", "4", 1, 1, 3, 0)}
