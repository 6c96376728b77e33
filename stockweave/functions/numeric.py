"""Flags, ratios and running balances."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    try_divide,
    when,
)


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide using exact integer arithmetic, rounding towards zero."""
    return call_function("div", numerator, denominator)


def ceil_divide(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative values using exact integer arithmetic, rounding up."""
    return integer_divide(numerator + denominator - 1, denominator)


def exclusive_running_sum(amount: Column, window: WindowSpec) -> Column:
    """Sum ``amount`` over the preceding rows of an ordered window: 0 for the first row, null if ``amount`` is null."""
    return (
        F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - amount
    )
