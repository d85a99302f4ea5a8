"""Ratios of counts, with exact comparisons that avoid floating-point rounding errors."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_DECIMAL_TYPE = "decimal(38,0)"
_DIGIT_GROUP_BASE = 10**12
_N_DIGIT_GROUPS = 5


def sum_or_zero(column: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to an exact fraction: 0.3 becomes 3/10, not the nearest double."""
    return Fraction(str(threshold))


def multiply_as_decimal(left: Column, right: Column) -> Column:
    """Multiply two counts as 38-digit decimals; 64 bits overflow at about three billion baskets."""
    return left.cast(_WIDE_DECIMAL_TYPE) * right.cast(_WIDE_DECIMAL_TYPE)


def at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check whether a ratio of integers meets a threshold, using exact arithmetic."""
    bound = to_exact_fraction(threshold).limit_denominator(_DIGIT_GROUP_BASE)
    return multiply_as_decimal(
        numerator, F.lit(bound.denominator)
    ) >= multiply_as_decimal(denominator, F.lit(bound.numerator))


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an array sort key that orders ratios of integers exactly.

    The key holds the integer part and 60 decimal places in groups of 12, computed by long division.
    Two distinct ratios with denominators below 1e26 differ within the first 52 decimal places.
    """
    numerator = numerator.cast(_WIDE_DECIMAL_TYPE)
    denominator = denominator.cast(_WIDE_DECIMAL_TYPE)
    digit_groups = []
    for _ in range(1 + _N_DIGIT_GROUPS):
        digit_groups.append(F.call_function("div", numerator, denominator))
        numerator = (numerator % denominator) * _DIGIT_GROUP_BASE
    return F.array(*digit_groups)
