"""Every job that has reference SQL returns the same rows as that SQL run on DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from loadlens.jobs import dumps, insights, outputs, run_analyses, run_reports, streams
from loadlens.jobs.reference import reference_names, reference_sql

MODULES = (run_reports, run_analyses, outputs, streams, dumps, insights)
TABLES = ("scripts", "tx", "step", "requests", "dump_lines")


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.001/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_root, duck, name):
    df = job(name)(spark, f"{data_root}/sf0.001")
    got = as_rows(df.collect())
    want = as_rows(duck.execute(reference_sql(name)).fetchall())
    assert df.columns == [d[0] for d in duck.description]
    assert got == want
