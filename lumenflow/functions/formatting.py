"""Number formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def format_percent(ratio: Column, digits: int = 2) -> Column:
    """``ratio * 100`` as text with ``digits`` decimals, rounded half to even (3.125 gives '3.12').

    Ratios lie in [0, 1], so no thousands separator appears.
    """
    return F.format_number(ratio * F.lit(100.0), digits)


def correct_flag(prediction: Column, label: Column) -> Column:
    """1 when prediction equals label, otherwise 0 (a null on either side gives 0)."""
    return F.when(prediction == label, 1).otherwise(0)
