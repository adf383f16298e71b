"""The user-facing reports of a run.

Each report is one lazy plan over the run's tables; nothing passes through
the driver, and the number of Spark jobs does not grow with the number of
labels or scripts.

* ``overall_report``: step statistics of successful transactions of known
  scripts, with a script name and tail percentiles over all transactions.
* ``step_summary_report``: the same statistics for any script, percentiles
  attached by a keyed update, missing values shown as 0, in step order.
* ``api_breakdown_report``: request statistics per label and API path for the
  early steps, slowest first within a step.
* ``error_summary_report``: error messages with counts and a representative
  script, scripts that never ran included.
* ``page_breakdown_report``: every step and request of one sampled successful
  transaction per script.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions import zero_if_missing
from loadlens.model import Run
from loadlens.operators import relations as rel
from loadlens.operators import stats
from loadlens.operators.ordering import with_position
from loadlens.operators.percentiles import step_percentiles

OVERALL_COLUMNS = ["label", "script_name", "n", "min_s", "max_s", "avg_s", "std_s", "avg_bytes",
                   "p85_s", "p90_s", "p95_s"]
SUMMARY_COLUMNS = ["label", "n", "min_s", "max_s", "avg_s", "p85_s", "p90_s", "p95_s", "std_s", "avg_bytes"]
API_COLUMNS = ["label", "path", "avg_ms", "min_ms", "max_ms", "std_ms", "avg_bytes"]
ERROR_COLUMNS = ["err_msg", "err_count", "script_id", "script_name"]
BREAKDOWN_COLUMNS = ["label", "path", "url", "tx_id", "time_active", "script_id", "script_name"]

API_PREFIX = "/app/api"
EARLY_STEPS = (1, 2, 3, 4, 5)


def all_step_percentiles(step: DataFrame, by: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """Percentiles over every distinct step row of a label, any transaction."""
    steps = step.select(*by, "tx_id", "step_id", "label", "time_active")
    if not unique:
        steps = rel.unique_steps(steps, by)
    return step_percentiles(steps, [*by, "label"])


def successful_step_percentiles(step: DataFrame, tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Percentiles over the steps of successful transactions only."""
    steps = rel.steps_of_successful_tx(step.select(*by, "tx_id", "step_id", "label", "time_active"), tx, by)
    return step_percentiles(steps, [*by, "label"])


STEP_COLUMNS = ["tx_id", "step_id", "step", "label", "time_active", "bytes"]


def shared_steps(run: Run) -> DataFrame:
    """Distinct steps with the columns every step report needs, shuffled once on ``tx_id``."""
    return rel.unique_steps(run.step.select(*run.by, *STEP_COLUMNS), run.by)


def attach_percentiles(stats_df: DataFrame, percentiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of percentiles by label (NULL matches NULL); a missing one becomes 0."""
    joined = rel.join_null_safe(stats_df, percentiles, keys, how="left")
    for c in ("p85_s", "p90_s", "p95_s"):
        joined = joined.withColumn(c, zero_if_missing(c))
    return joined


def overall_stats(run: Run) -> DataFrame:
    """The overall report without ``position`` (one row per run key and label)."""
    by = run.by
    steps = shared_steps(run)
    s = stats.step_stats_with_script(steps, run.tx, run.scripts, by, unique=True)
    p = all_step_percentiles(steps, by, unique=True)
    return attach_percentiles(s, p, [*by, "label"]).select(*by, *OVERALL_COLUMNS)


def overall_report(run: Run) -> DataFrame:
    """Flagship report, ordered by label (NULL first)."""
    out = with_position(overall_stats(run), [*[F.col(b).asc_nulls_first() for b in run.by],
                                              F.col("label").asc_nulls_first()])
    return out.select("position", *run.by, *OVERALL_COLUMNS)


def step_summary(run: Run) -> DataFrame:
    """Legacy summary rows with ``first_step``; statistics missing are 0."""
    by = run.by
    shared = shared_steps(run)
    steps = rel.steps_of_successful_tx(shared, run.tx, by, unique=True)
    s = stats.duration_stats(steps, [*by, "label"], extra=[F.min("step").alias("first_step")],
                             carry=["first_step"])
    for c in ("min_s", "max_s", "avg_s", "std_s", "avg_bytes"):
        s = s.withColumn(c, zero_if_missing(c))
    p = all_step_percentiles(shared, by, unique=True)
    return attach_percentiles(s, p, [*by, "label"])


def step_summary_report(run: Run) -> DataFrame:
    """Legacy per-label summary in step order (smallest ordinal, then label)."""
    s = step_summary(run)
    out = with_position(s, [*[F.col(b).asc_nulls_first() for b in run.by],
                            F.col("first_step").asc_nulls_first(), F.col("label").asc_nulls_first()])
    return out.select("position", *run.by, *SUMMARY_COLUMNS)


def api_breakdown(run: Run, prefix: str = API_PREFIX, ordinals: Iterable[int] = EARLY_STEPS) -> DataFrame:
    """API statistics per label and path with ``first_step``, unordered."""
    by = run.by
    early = rel.step_range_filter(run.step.select(*by, "tx_id", "step_id", "label", "step"), ordinals)
    api = rel.path_prefix_filter(run.requests, prefix)
    joined = rel.requests_with_step(api, early, run.tx, by)
    return stats.api_breakdown(joined, by)


def api_breakdown_report(run: Run, prefix: str = API_PREFIX, ordinals: Iterable[int] = EARLY_STEPS) -> DataFrame:
    """Slowest API endpoints within each early step."""
    b = api_breakdown(run, prefix, ordinals)
    order = [*[F.col(c).asc_nulls_first() for c in run.by], F.col("first_step").asc_nulls_first(),
             F.col("avg_ms").desc_nulls_first(), F.col("label").asc_nulls_first(),
             F.col("path").asc_nulls_first()]
    return with_position(b, order).select("position", *run.by, *API_COLUMNS)


def error_summary(run: Run) -> DataFrame:
    by = run.by
    return stats.error_summary(rel.tx_by_script(run.tx, run.scripts, by), by)


def error_summary_report(run: Run) -> DataFrame:
    """Error messages with counts and one representative script, by script name."""
    order = [*[F.col(c).asc_nulls_first() for c in run.by], F.col("script_name").asc_nulls_first(),
             F.col("err_msg").asc_nulls_first()]
    return with_position(error_summary(run), order).select("position", *run.by, *ERROR_COLUMNS)


def page_breakdown(run: Run) -> DataFrame:
    """Steps and requests of the sampled transactions, unordered.

    The sample has at most one transaction per script, so it is broadcast
    (after a bounded check on the script table) and the step and request
    tables are filtered map-side, without a shuffle of either.
    """
    by = run.by
    sample = rel.sample_tx_per_script(run.tx, run.scripts, by)
    sample_b = rel.checked_broadcast(sample, size_of=run.scripts)
    steps = run.step.select(*by, "tx_id", "step_id", "label").join(
        sample_b.select(*by, "tx_id"), on=[*by, "tx_id"], how="left_semi")
    steps = rel.unique_steps(steps, by)
    req = run.requests.select(*by, "tx_id", "step_id", "path", "url", "time_active").join(
        sample_b.select(*by, "tx_id"), on=[*by, "tx_id"], how="left_semi")
    rows = steps.join(req, on=[*by, "tx_id", "step_id"], how="left")
    names = rel.checked_broadcast(run.scripts.select(*by, "script_id", "script_name"))
    rows = rows.join(sample_b, on=[*by, "tx_id"], how="inner").join(names, on=[*by, "script_id"], how="inner")
    return rows.select(*by, *BREAKDOWN_COLUMNS)


def page_breakdown_report(run: Run) -> DataFrame:
    """Every step and request of one sampled successful transaction per script."""
    order = [F.col(c).asc_nulls_first() for c in [*run.by, "script_name", "tx_id", "label", "path", "url",
                                                   "time_active"]]
    return with_position(page_breakdown(run), order).select("position", *run.by, *BREAKDOWN_COLUMNS)


def step_labels_report(run: Run) -> DataFrame:
    """Labels of successful steps in the order of their first ordinal."""
    labels = stats.step_labels(run.step, run.tx, run.by)
    order = [*[F.col(c).asc_nulls_first() for c in run.by], F.col("first_step").asc_nulls_first(),
             F.col("label").asc_nulls_first()]
    return with_position(labels, order).select("position", *run.by, "label", "first_step")
