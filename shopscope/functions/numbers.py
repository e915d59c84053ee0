"""Exact means: aggregate expressions that avoid binary-float and double rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_double(x: Column) -> Column:
    """Mean as a double: exact decimal (or integer) sum divided by the count."""
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def mean_half_even(x: Column, scale: int, places: int = 2) -> Column:
    """Mean of a non-negative column rounded half-even to ``places``, in exact arithmetic.

    ``scale`` is the number of decimals ``x`` carries (0 for integers). The rational
    mean is rounded with integer division and remainder on decimal(38,0) values, so a
    value just below a tie can never be rounded as a tie.
    """
    units = (F.sum(x) * F.lit(10**scale)).cast("decimal(38,0)")
    num = (units * F.lit(10**places)).cast("decimal(38,0)")
    den = (F.count(x) * F.lit(10**scale)).cast("decimal(38,0)")
    q0 = F.floor(num / den).cast("decimal(38,0)")
    r0 = (num - q0 * den).cast("decimal(38,0)")
    q = F.when(r0 < 0, q0 - 1).otherwise(q0)
    r = F.when(r0 < 0, r0 + den).otherwise(r0)
    up = (r * 2 > den) | ((r * 2 == den) & (F.pmod(q, F.lit(2)) == 1))
    rounded = F.when(up, q + 1).otherwise(q)
    return (rounded.cast("double") / F.lit(float(10**places)))


# Money has four decimals; sums run on exact integer ten-thousandths, which Spark adds as
# primitive longs instead of arbitrary-precision decimals.
MONEY_SCALE = 10_000


def money_units(amount: Column) -> Column:
    """An amount with four decimals as an exact count of ten-thousandths (bigint)."""
    return (amount * F.lit(MONEY_SCALE)).cast("bigint")


def units_to_money(units: Column) -> Column:
    """Ten-thousandths back to a decimal(38,4) amount, exactly."""
    return (units.cast("decimal(38,0)") / F.lit(MONEY_SCALE)).cast("decimal(38,4)")
