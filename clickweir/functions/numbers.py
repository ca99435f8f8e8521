"""Exact 64-bit arithmetic that gives the same results with and without ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_int64(text: Column) -> Column:
    """Parse an optionally signed string of ASCII digits as a bigint, or return null if invalid or out of range.

    A cast alone would also accept surrounding whitespace.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def non_negative_difference(left: Column, right: Column) -> Column:
    """Return `left - right`, or 0 if the result would be negative or null."""
    return F.when(left > right, saturating_subtract(left, right)).otherwise(0)


def saturating_subtract(left: Column, right: Column) -> Column:
    """Return `left - right`, clamping to the int64 range instead of failing on overflow."""
    bound = F.when(left > right, 2**63 - 1).when(left < right, -(2**63))
    return F.coalesce(F.try_subtract(left, right), bound)


def is_in_values(expression: str, values: Sequence[int]) -> Column:
    """Build an IN predicate for a SQL expression, avoiding the per-value JVM calls that `isin` makes."""
    return (
        F.expr(f"{expression} IN ({', '.join(f'{value}L' for value in values)})")
        if values
        else F.lit(False)
    )
