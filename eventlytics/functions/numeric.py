"""Exact percentages and ratios.

Shares are reported as decimals rounded half up.  Doubles are not safe for
this (23/80 would round to 28.7), so the rounding is done on integers:
``round_half_up(100 * n / d, s) == (2 * 10**(s+2) * n + d) div (2 * d) / 10**s``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def pct(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """``100 * numerator / denominator`` rounded half up to ``scale`` places.

    Both inputs are non-negative counts.  NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast(DecimalType(38, 0))
    d = denominator.cast(DecimalType(38, 0))
    factor = F.lit(Decimal(2 * 10 ** (scale + 2)))
    quotient = F.floor((n * factor + d) / (d * F.lit(Decimal(2))))
    value = quotient.cast(DecimalType(38, 0)) / F.lit(Decimal(10**scale))
    return F.when(denominator > 0, value.cast(DecimalType(precision, scale)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
