"""Numeric expressions with the project's rules for missing values and rounding."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided quantiles of the standard normal distribution.
Z_95 = 1.959964
Z_99 = 2.575829


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values, null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregations skip them."""
    return F.when(is_finite(name), F.col(name))


def floor_at_zero(value: Column) -> Column:
    """Replace negative, null and NaN values with 0."""
    return F.greatest(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def whole_number(value: Column) -> Column:
    """Round to a whole number, half to even, ignoring floating-point error past nine decimals."""
    return F.bround(F.round(value, 9))


def share_of_count(count: Column, share: float, round_up: bool = False) -> Column:
    """Return ``share * count`` rounded down, or up if ``round_up`` is set.

    Uses integer arithmetic so that floating-point error cannot round 7% of 100 up to 8.
    """
    fraction = Fraction(str(share))
    rounding_offset = fraction.denominator - 1 if round_up else 0
    scaled = count.cast("long") * fraction.numerator + rounding_offset
    return F.call_function("div", scaled, F.lit(fraction.denominator))
