"""Reference SQL for the jobs, one ``sql/<job>.sql`` file per job.

Each file states, in plain SQL over the tables registered under their own
names (``scripts``, ``tx``, ``step``, ``requests``, ``dump_lines``), what the
job of the same name returns. The tests run them on DuckDB and compare with
the Spark job, so the two are written differently on purpose (for example,
percentiles from ``rank()`` over raw rows rather than a histogram).
"""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    folder = resources.files("loadlens.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("loadlens.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
