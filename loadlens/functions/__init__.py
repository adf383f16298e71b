"""Column expressions: unit conversion, exact half-up rounding, export text."""

from loadlens.functions.columns import (
    cell_text,
    ms_to_seconds,
    ratio_half_up,
    round_half_up,
    run_name,
    stored_precision,
    zero_if_missing,
)

__all__ = [
    "cell_text",
    "ms_to_seconds",
    "ratio_half_up",
    "round_half_up",
    "run_name",
    "stored_precision",
    "zero_if_missing",
]
