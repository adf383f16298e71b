"""Typed tables, keyed update and exports."""

from __future__ import annotations

import glob

from golden import golden_run
from loadlens.jobs import outputs
from loadlens.plans import reports
from loadlens.sources import sinks


def test_summary_sink_rounds_and_overwrites(spark, scratch):
    rows = spark.createDataFrame(
        [("a'b\t", 3, 1.23456, 2.0, 1.5, 0.0871, 0.0, 0.0, 0.12345, 10.00005), (None, 0, 0.0, 0.0, 0.0, 0.0, 0.0,
                                                                              0.0, 0.0, 0.0)],
        "label string, n bigint, min_s double, max_s double, avg_s double, p85_s double, p90_s double, "
        "p95_s double, std_s double, avg_bytes double")
    sinks.summary_table_sink(spark, rows, f"{scratch}/s")
    out = sinks.summary_table_sink(spark, rows, f"{scratch}/s")
    got = {r.label: r for r in out.collect()}
    assert set(got) == {"a'b\t", None}
    assert got["a'b\t"].min_s == 1.2346 and got["a'b\t"].std_s == 0.1235 and got["a'b\t"].avg_bytes == 10.0001
    assert dict(out.dtypes) == {"label": "string", "n": "bigint", "min_s": "double", "max_s": "double",
                                "avg_s": "double", "p85_s": "double", "p90_s": "double", "p95_s": "double",
                                "std_s": "double", "avg_bytes": "double"}


def test_percentile_update_is_keyed_and_inserts_nothing(spark, scratch):
    base = spark.createDataFrame([("a", 1, 0.0), (None, 2, 0.0), ("c", 3, 0.5)], "label string, n bigint, p85_s double")
    base.write.parquet(f"{scratch}/v1")
    upd = spark.createDataFrame([("a", 9.5), (None, 7.0), ("zzz", 1.0)], "label string, p85_s double")
    out = sinks.percentile_update(spark, f"{scratch}/v1", upd, f"{scratch}/v2", columns=("p85_s",))
    assert sorted(out.collect(), key=lambda r: r.n) == [("a", 1, 9.5), (None, 2, 7.0), ("c", 3, 0.5)]


def test_legacy_job_exports_display_headers(spark, scratch):
    stored = outputs.write_legacy_summary(spark, golden_run(spark), f"{scratch}/legacy")
    assert {r.label: (r.n, r.p85_s) for r in stored.collect()} == {"login": (4, 9.0), "query": (1, 0.0),
                                                                     "user's cart": (1, 0.0)}
    text = open(glob.glob(f"{scratch}/legacy/summary_csv/*.csv")[0]).read().splitlines()
    assert text[0] == "Steps,Count,Min,Max,Avg,85th,90th,95th,Std Dev,Avg Bytes"
    assert "login,4,1.0,1.6,1.3,9.0,0.0,0.0,0.2,175.0" in text
    assert all("E" not in line for line in text[1:])


def test_report_export_formats_and_empty_sections(spark, scratch):
    run = golden_run(spark)
    empty = run.with_tables(tx=run.tx.where("success = 1 and tx_id < 0"))
    for fmt in ("parquet", "csv", "json"):
        sections = {"overall": reports.overall_report(empty), "errors": reports.error_summary_report(run),
                    "breakdown": reports.page_breakdown_report(empty)}
        out = sinks.report_export(spark, sections, f"{scratch}/{fmt}", fmt)
        out = sinks.report_export(spark, sections, f"{scratch}/{fmt}", fmt)
        assert {r.section: r.n_rows for r in out.collect()} == {"overall": 0, "errors": 3, "breakdown": 0}
    back = spark.read.parquet(f"{scratch}/parquet/overall")
    assert back.columns[:2] == ["position", "label"]


def test_csv_report_reads_back_exactly(spark, scratch):
    rows = [(1, " LOGIN"), (2, "login\t"), (3, 'say "hi", twice'), (4, "two\nlines"), (5, ""), (6, None), (7, "back\\slash")]
    df = spark.createDataFrame(rows, "n int, label string")
    counts = sinks.report_export(spark, {"labels": df}, scratch, "csv").first()
    assert counts.n_rows == len(rows)
    back = spark.read.schema(df.schema).options(**sinks.CSV_REPORT).csv(f"{scratch}/labels")
    assert sorted(tuple(r) for r in back.collect()) == rows
