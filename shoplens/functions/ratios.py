"""Exact ratios of aggregates, rounded half up.

Quotients are computed on decimals (never doubles) and rounded half up to a fixed
number of places, then returned as DOUBLE. A zero or NULL denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(19,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate(numerator: Column | str, denominator: Column | str, scale: int = 4) -> Column:
    """``numerator / denominator`` for counts, rounded half up to ``scale`` places."""
    quotient = F.try_divide(_col(numerator).cast(_WHOLE), _col(denominator).cast(_WHOLE))
    return F.round(quotient, scale).cast("double")


def per_unit(amount: Column | str, count: Column | str, scale: int = 6) -> Column:
    """A decimal ``amount`` divided by a ``count``, rounded half up to ``scale`` places."""
    quotient = F.try_divide(_col(amount), _col(count).cast(_WHOLE))
    return F.round(quotient, scale).cast("double")
