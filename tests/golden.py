"""A small hand-made run with known reports.

The rows are made up for the tests: four scripts (one never runs, one
always fails), an unknown script id, a NULL duration, a label with an
apostrophe and an upper-case API path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from loadlens.model import Run

SCRIPTS = [(1, "Search flow", "search"), (2, "Checkout flow", "checkout"), (3, "Idle flow", "idle"),
           (4, "Broken flow", "broken")]
TX = [(10, 1, 1, None), (11, 1, 1, None), (12, 1, 0, "timeout"), (20, 2, 1, None), (21, 2, 0, "timeout"),
      (40, 4, 0, "http 500"), (90, 9, 1, None)]
STEP = [(10, 1, 1, "login", 1000, 100), (10, 2, 2, "query", 2250, 400), (11, 1, 1, "login", 1300, 200),
        (11, 2, 2, "query", None, None), (12, 1, 1, "login", 9000, 0), (20, 1, 1, "login", 1600, 300),
        (20, 2, 6, "user's cart", 450, 50), (21, 1, 1, "login", 8000, 0), (40, 1, 1, "login", 7000, 0),
        (90, 1, 1, "login", 1100, 100)]
OBJECT = [(10, 1, "/app/api/auth", 200, 10), (10, 1, "/static/a.css", 50, 90), (11, 1, "/app/api/auth", 400, 30),
          (11, 2, "/APP/API/find", 700, 70), (12, 1, "/app/api/auth", 8000, 0), (20, 2, "/app/api/cart", 300, 20),
          (90, 1, "/app/api/me", 500, 40)]


def golden_run(spark: SparkSession, repeat_copies: bool = False) -> Run:
    """The golden run; with ``repeat_copies`` every tx and step row appears twice."""
    tx = TX + (TX if repeat_copies else [])
    step = STEP + (STEP if repeat_copies else [])
    return Run(
        scripts=spark.createDataFrame(SCRIPTS, "script_id bigint, title string, script_name string"),
        tx=spark.createDataFrame([(*t, None) for t in tx],
                                 "tx_id bigint, script_id bigint, success int, err_msg string, start_ts timestamp"),
        step=spark.createDataFrame([(*s, None) for s in step],
                                   "tx_id bigint, step_id bigint, step int, label string, time_active bigint, "
                                   "bytes bigint, start_ts timestamp"),
        requests=spark.createDataFrame(
            [(t, s, p, "https://example.test" + p, ta, b, None) for t, s, p, ta, b in OBJECT],
            "tx_id bigint, step_id bigint, path string, url string, time_active bigint, bytes bigint, "
            "start_ts timestamp"),
    )
