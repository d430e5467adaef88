"""Exact decimal rounding, half away from zero.

Means that are shown rounded are computed from decimal sums, so a mean that
lies exactly on a half cent rounds the same way on every engine and at every
scale, and near-ties are never moved by floating-point noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type for summing money and ratings: six places hold any double value
# written with up to six decimals exactly, and 38 digits never overflow a sum.
SUM_DECIMAL = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_sum(c: Column | str) -> Column:
    """Exact sum of a double column, as decimal(38,6)."""
    return F.sum(_col(c).cast(SUM_DECIMAL))


def rounded_mean(total: Column, count: Column, places: int = 2) -> Column:
    """``round(total / count, places)`` exactly, half away from zero, as a decimal.

    ``total`` has scale 6 (see :func:`decimal_sum`). Null when the count is 0 or
    the total is null. The quotient is an integral division on decimal(38,0)
    numbers, which Spark computes without loss.
    """
    micro = (total * F.lit(1_000_000)).cast("decimal(38,0)")
    unit = 10 ** (6 - places)
    n = count.cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(micro) * 2 + n * unit, n * (2 * unit))
    signed = F.when(micro < 0, -magnitude).otherwise(magnitude)
    scaled = (signed.cast(f"decimal(38,{places})") / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when(count > 0, scaled)


def mean_of(total: Column, count: Column) -> Column:
    """``total / count`` from an exact decimal sum, as a double.

    The division is in decimal too, so equal means are equal doubles whatever sums
    and counts they come from, and ties in a ranking stay ties.
    """
    return F.try_divide(total.cast("decimal(24,6)"), count.cast("decimal(13,0)")).cast("double")


def round_double(c: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero in decimal, returning a double."""
    return F.round(_col(c).cast("decimal(38,12)"), places).cast("double")


def decimal_of(c: Column | str, precision: int = 20, scale: int = 6) -> Column:
    """The exact decimal form of a short double such as a cost or a cost index."""
    return _col(c).cast(f"decimal({precision},{scale})")


def exact_mean(c: Column | str) -> Column:
    """Mean of a double column from an exact decimal sum, as a double.

    Unlike a floating-point average, the result does not depend on the order in
    which partial sums are merged, so the same mean computed twice is identical.
    """
    return F.avg(_col(c).cast(SUM_DECIMAL)).cast("double")
