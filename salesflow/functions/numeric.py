"""Numeric helpers: missing values and the two rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """The value as double, with NaN treated as missing (null).

    Sales feeds use NaN for an unknown amount; Spark would let it poison sums
    and means, so every measure goes through this first.
    """
    value = _col(c).cast("double")
    return F.nanvl(value, F.lit(None).cast("double"))


def round_half_even(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, ties to even, on the scaled binary value.

    This is the rule of NumPy and pandas ``round``: 0.125 -> 0.12 and, because
    1.015 is stored as 1.01499..., 1.015 -> 1.01.
    """
    factor = float(10**scale)
    return F.rint(_col(c).cast("double") * factor) / factor


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, ties away from zero (Spark's ``round``)."""
    return F.round(_col(c), scale)
