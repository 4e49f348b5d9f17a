"""Rounding and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, keeping a double."""
    return F.round(col(c).cast("double"), digits).cast("double")


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
