"""Scalar column functions.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Rounding is half-up (away from zero on ties) on the exact value:
means are rounded from their integer sum and count, never from a binary
double, so 2.25 s always becomes 2.3 s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_seconds(c: ColumnOrName) -> Column:
    """Milliseconds to seconds as a double, without truncation."""
    return _col(c).cast("double") / F.lit(1000.0)


def ratio_half_up(num: ColumnOrName, den: ColumnOrName, places: int) -> Column:
    """``num / den`` rounded half-up to ``places`` decimals, exactly.

    Works on integer numerator and denominator: with ``a = 2*|num|*10^p + den``
    and ``b = 2*den`` the rounded magnitude is ``a div b``, taken as
    ``(a - pmod(a, b)) / b`` in 38-digit decimals, so no binary or decimal
    rounding can move a tie. NULL when ``den`` is 0 or NULL, or ``num`` is NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = F.lit(2) * F.abs(n) * F.lit(10 ** places) + d
    b = F.lit(2) * d
    magnitude = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    value = F.signum(n) * magnitude.cast("double") / F.lit(float(10 ** places))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def round_half_up(c: ColumnOrName, places: int) -> Column:
    """Half-up rounding of a double (``round``, not banker's ``bround``)."""
    return F.round(_col(c).cast("double"), places)


def stored_precision(c: ColumnOrName) -> Column:
    """The value as stored in a results table: rounded half-up to 4 places."""
    return F.round(_col(c).cast("double"), 4)


def zero_if_missing(c: ColumnOrName) -> Column:
    """A missing statistic is reported as 0."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def cell_text(c: ColumnOrName) -> Column:
    """Render a number as export text: plain digits, no exponent; NULL stays NULL.

    Goes through ``decimal(38,10)`` so that 1e-05 is written 0.00001, then
    trims trailing zeros (keeping one digit after the point).
    """
    col = _col(c).cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(col, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def run_name(file_name: ColumnOrName) -> Column:
    """The run a dump file holds: file name minus its last four characters, lower-cased."""
    f = _col(file_name)
    return F.lower(f.substr(F.lit(1), F.greatest(F.length(f) - F.lit(4), F.lit(0))))
