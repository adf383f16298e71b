"""Filters, joins and de-duplication of run tables.

Plan shape, chosen for very large ``step`` and ``requests`` tables:

* Copies are removed right after one shuffle on ``tx_id``: ``distinct``
  runs as a hash aggregate inside those partitions, and the join on
  ``tx_id`` that follows reuses the same partitioning, so removing copies
  costs no extra shuffle. A frame of distinct steps can feed several
  branches (statistics and percentiles) that then share one exchange.
* ``scripts`` is a dimension table. It is broadcast only after a bounded
  row count proves it small (``checked_broadcast``); otherwise Spark plans a
  sort-merge join.
* Joins on keys that may be NULL (labels) use null-safe equality, which Spark
  still plans as an equi-join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task, in rows. A script catalog
# has tens to hundreds of rows; anything larger goes through a shuffle join.
BROADCAST_MAX_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, size_of: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` if ``df`` provably has at most ``max_rows`` rows, else ``df``.

    The proof is a count over ``limit(max_rows + 1)``, a job whose cost is
    bounded by ``max_rows`` rows whatever the table size. ``size_of`` names a
    frame with at least as many rows as ``df`` (the script table for a
    one-row-per-script sample) to count instead of ``df`` itself.
    """
    probe = df if size_of is None else size_of
    n = probe.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _keys(by: Sequence[str], *names: str) -> list[str]:
    return [*by, *names]


def unique_tx(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``tx_id``, hash-partitioned on ``tx_id``.

    Rows repeating a ``tx_id`` are exact copies (``dedup_tables`` checks
    that), so a ``distinct`` after one shuffle on ``tx_id`` removes them: a
    hash aggregate with no sort, whose partitioning a later join on
    ``tx_id`` reuses.
    """
    return tx.repartition(*by, "tx_id").distinct()


def unique_steps(step: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``(tx_id, step_id)``, hash-partitioned on ``tx_id`` (copies are exact).

    Select every column needed downstream before calling: a ``distinct``
    frame keeps its columns, so several branches over it share one exchange.
    The key is never NULL; stating that here keeps the filter a join would
    infer inside this shared part of the plan.
    """
    keyed = step.where(F.col("tx_id").isNotNull() & F.col("step_id").isNotNull())
    return keyed.repartition(*by, "tx_id").distinct()


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; key columns appear once.

    The key columns are taken from the left side (the right side for a right
    join, either side for a full join). Spark plans ``<=>`` as an equi-join.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    key_cols = []
    for k in keys:
        if how in ("right", "right_outer", "rightouter"):
            key_cols.append(F.col(f"__r_{k}").alias(k))
        elif how in ("full", "full_outer", "outer", "fullouter"):
            key_cols.append(F.coalesce(left[k], F.col(f"__r_{k}")).alias(k))
        else:
            key_cols.append(left[k].alias(k))
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [F.col(c) for c in renamed.columns if not c.startswith("__r_")]
    return joined.select(*key_cols, *rest_left, *rest_right)


# --- filters -----------------------------------------------------------------


def successful_tx(tx: DataFrame) -> DataFrame:
    """Transactions with ``success = 1`` exactly; NULL, 0, 2 and others drop out.

    The predicate reaches the parquet scan as a pushed filter.
    """
    return tx.filter(F.col("success") == 1)


def step_range_filter(step: DataFrame, ordinals: Iterable[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Steps whose ordinal (column ``step``, not ``step_id``) is in ``ordinals``."""
    return step.filter(F.col("step").isin(*[int(o) for o in ordinals]))


def path_prefix_filter(requests: DataFrame, prefix: str = "/app/api", ignore_case: bool = True) -> DataFrame:
    """Requests whose path starts with ``prefix``; a plain string, not a pattern.

    Case is ignored for ASCII letters only, as a collation would: the path is
    folded with ``translate`` over A-Z. NULL paths never match.

    Every case variant of the prefix sorts between the all-upper form and the
    all-lower form, so a range on ``path`` that the parquet reader can use
    (``PushedFilters``) is added in front of the exact folded test.
    """
    path = F.col("path")
    if not ignore_case:
        return requests.filter(path.startswith(F.lit(prefix)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = "abcdefghijklmnopqrstuvwxyz"
    low_bound = prefix.translate(str.maketrans(lower, upper))
    folded_prefix = prefix.translate(str.maketrans(upper, lower))
    cond = path >= F.lit(low_bound)
    if folded_prefix and ord(folded_prefix[-1]) < 0x10FFFF:
        high_bound = folded_prefix[:-1] + chr(ord(folded_prefix[-1]) + 1)
        cond = cond & (path < F.lit(high_bound))
    return requests.filter(cond & F.translate(path, upper, lower).startswith(F.lit(folded_prefix)))


def key_lookup(df: DataFrame, **keys) -> DataFrame:
    """Rows whose columns equal the given values exactly (AND of equalities).

    Values are bound as literals, never pasted into SQL text, so labels with
    apostrophes work. A NULL column never matches.
    """
    cond: Column | None = None
    for name, value in keys.items():
        term = F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def label_lookup(step: DataFrame, label: str = "login", by: Sequence[str] = ()) -> DataFrame:
    """All distinct step rows of one label, matched exactly (case, spaces, tabs)."""
    return unique_steps(key_lookup(step, label=label), by)


def script_catalog(scripts: DataFrame) -> DataFrame:
    """Script id and display title of every script, run or not."""
    return scripts.select("script_id", "title")


# --- joins ---------------------------------------------------------------------


def successful_tx_keys(tx: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = ("script_id",)) -> DataFrame:
    """Distinct successful transactions, projected to ``by``, ``tx_id`` and ``columns``."""
    return unique_tx(successful_tx(tx).select(*by, "tx_id", *columns), by)


def steps_of_successful_tx(step: DataFrame, tx: DataFrame, by: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """Distinct steps of transactions with ``success = 1``, with the transaction's script id.

    Both sides are hash-partitioned on ``tx_id`` once (copies removed within
    the partitions), so the join adds no exchange. Pass ``unique=True`` for
    steps that are already free of copies, such as ``unique_steps`` output
    shared with another branch of the plan.
    """
    ok = successful_tx_keys(tx, by)
    step_cols = [c for c in step.columns if c not in ("script_id",)]
    steps = step.select(*step_cols)
    if not unique:
        steps = unique_steps(steps, by)
    return steps.join(ok, on=_keys(by, "tx_id"), how="inner")


def steps_with_script(step: DataFrame, tx: DataFrame, scripts: DataFrame, by: Sequence[str] = (),
                      unique: bool = False) -> DataFrame:
    """Steps of successful transactions of known scripts, with the script's name.

    Transactions whose script id is NULL or not in ``scripts`` drop out.
    """
    known = checked_broadcast(scripts.select(*by, "script_id", "script_name"))
    return steps_of_successful_tx(step, tx, by, unique).join(known, on=_keys(by, "script_id"), how="inner")


def requests_with_step(requests: DataFrame, step: DataFrame, tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each request of a step of a successful transaction, with the step's label and ordinal.

    Request rows keep their multiplicity; requests pointing at no step drop out.
    """
    steps = steps_of_successful_tx(step.select(*by, "tx_id", "step_id", "label", "step"), tx, by)
    steps = steps.select(*by, "tx_id", "step_id", "label", "step")
    req = requests.select(*by, "tx_id", "step_id", "path", "url", "time_active", "bytes")
    joined = req.join(steps, on=_keys(by, "tx_id", "step_id"), how="inner")
    return joined.select(*by, "tx_id", "step_id", "label", "step", "path", "url", "time_active", "bytes")


def tx_by_script(tx: DataFrame, scripts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Right outer join: each transaction of a known script, plus scripts that never ran.

    ``tx_script_id`` is the transaction's script id (NULL for a script without
    transactions), ``script_id`` the script's own. Written as an inner join
    against the broadcast script table plus the scripts missing from the
    (partially aggregated) set of script ids that occur in ``tx``, so the
    transaction table is never shuffled for the outer join.
    """
    t = unique_tx(tx.select(*by, "tx_id", "script_id", "success", "err_msg"), by)
    s = checked_broadcast(scripts.select(*by, "script_id", "title", "script_name"))
    matched = t.join(s, on=_keys(by, "script_id"), how="inner").select(
        *by, "tx_id", F.col("script_id").alias("tx_script_id"), "success", "err_msg",
        "script_id", "title", "script_name",
    )
    used = tx.select(*by, "script_id").where(F.col("script_id").isNotNull()).dropDuplicates()
    idle = s.join(used, on=_keys(by, "script_id"), how="left_anti").select(
        *by, F.lit(None).cast("bigint").alias("tx_id"), F.lit(None).cast("bigint").alias("tx_script_id"),
        F.lit(None).cast("int").alias("success"), F.lit(None).cast("string").alias("err_msg"),
        "script_id", "title", "script_name",
    )
    return matched.unionByName(idle)


def successful_tx_by_script(tx: DataFrame, scripts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Successful transactions of known scripts, with the script's title."""
    ok = successful_tx_keys(tx, by)
    known = checked_broadcast(scripts.select(*by, "script_id", "title"))
    return ok.join(known, on=_keys(by, "script_id"), how="inner").select(*by, "tx_id", "script_id", "title")


def sample_tx_per_script(tx: DataFrame, scripts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The lowest successful ``tx_id`` of each known script; scripts with none give no row.

    A partial aggregate on ``script_id`` first, so each task sends at most one
    row per script to the shuffle.
    """
    first = successful_tx(tx).groupBy(*by, "script_id").agg(F.min("tx_id").alias("tx_id"))
    known = checked_broadcast(scripts.select(*by, "script_id").dropDuplicates())
    return first.join(known, on=_keys(by, "script_id"), how="left_semi").select(*by, "script_id", "tx_id")


def restrict_to_sampled_tx(step: DataFrame, sample: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct steps of the sampled transactions (a semi join on ``tx_id``).

    ``sample`` has at most one row per script, so it is broadcast once its
    size is checked and the step table is filtered without being shuffled.
    """
    keys = checked_broadcast(sample.select(*by, "tx_id").dropDuplicates())
    return unique_steps(step.join(keys, on=_keys(by, "tx_id"), how="left_semi"), by)


def steps_with_requests(step: DataFrame, requests: DataFrame, tx: DataFrame, scripts: DataFrame,
                        by: Sequence[str] = ()) -> DataFrame:
    """Every step of the given transactions with its requests, script id and name.

    Steps without requests keep one row with NULL request columns; requests
    pointing at no step are dropped; the script name is NULL for an unknown
    or NULL script.
    """
    steps = steps_of_successful_tx(step.select(*by, "tx_id", "step_id", "label"), tx, by)
    req = requests.select(*by, "tx_id", "step_id", "path", "url",
                          F.col("time_active").alias("req_time_active"))
    with_req = steps.join(req, on=_keys(by, "tx_id", "step_id"), how="left")
    names = checked_broadcast(scripts.select(*by, "script_id", "script_name"))
    out = with_req.join(names, on=_keys(by, "script_id"), how="left")
    return out.select(*by, "label", "path", "url", "tx_id", "step_id",
                      F.col("req_time_active").alias("time_active"), "script_id", "script_name")


def concat_breakdowns(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames with the same columns, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
