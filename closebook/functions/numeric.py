"""Numeric helpers: half-to-even rounding, guarded ratios and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(value: str | Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals.

    Scales, rounds with ``rint`` and unscales, the way NumPy rounds, so 0.125
    at two places gives 0.12. Adding 0.0 turns a rounded -0.0 into 0.0.
    """
    scale = float(10**places)
    scaled = F.rint(_col(value).cast("double") * F.lit(scale))
    return scaled / F.lit(scale) + F.lit(0.0)


def ratio_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` in double; null for a 0 or null divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")) * F.lit(100.0)


def mean_of(total: str | Column, count: str | Column) -> Column:
    """Mean as double from an exact (decimal or integer) sum and a count; null when the count is 0."""
    return F.try_divide(_col(total).cast("double"), _col(count))


def in_millions(value: str | Column) -> Column:
    """An amount in millions, as double."""
    return _col(value).cast("double") / F.lit(1_000_000.0)
