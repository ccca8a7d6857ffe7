"""Numeric helpers: half-to-even rounding of binary values and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Round the binary double ``x * 10^digits`` half to even, then scale back.

    This rounds the stored binary value, so 1.015 (stored just below) gives
    1.01 and 0.545 (stored just above) gives 0.55, while an exact tie such as
    0.125 goes to the even neighbour 0.12. Spark's ``round`` and ``bround``
    work on the decimal expansion and give different answers for these.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
