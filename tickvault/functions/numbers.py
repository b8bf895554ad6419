"""Price arithmetic that handles nulls, NaN, infinities and zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, stddev_pop, try_divide, when

PRICE_DECIMALS = 6
PERCENT_DECIMALS = 4


def is_finite(value: Column) -> Column:
    """Check whether a number is neither NaN nor infinite, in a form that supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), value)


def percent_change(first: Column, last: Column) -> Column:
    """Return the percent change from ``first`` to ``last``, or null if ``first`` is zero."""
    return try_divide(100 * (last - first), first)


def change_direction(change: Column) -> Column:
    """Classify a change by sign: ``up``, ``down``, or ``flat`` for zero and null."""
    return when(change > 0, "up").when(change < 0, "down").otherwise("flat")


def stddev_or_null(value: Column | str) -> Column:
    """Compute the population standard deviation, or null if all values are equal.

    Merging partial aggregates can yield a tiny nonzero deviation for equal values, so comparing
    the result to zero is unreliable.
    """
    return when(F.min(value) < F.max(value), stddev_pop(value))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
