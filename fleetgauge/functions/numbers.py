"""Numeric expressions whose exact result matters to the published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_tenths(value: Column) -> Column:
    """Round a double to one decimal place, half to even, using its exact binary value.

    ``round`` and ``bround`` use the shortest decimal representation, so they treat 1000.15 as a tie
    although that double is slightly smaller. Here the distance from the midpoint is computed without
    floating-point error: multiplying by 16 and by 4 is exact, and so is subtracting doubles within a
    factor of two of each other.
    """
    tenths = F.floor(value * 10)
    midpoint_delta = (value * 16 - (tenths * 2 + 1)) + value * 4
    increment = (
        F.when(midpoint_delta > 0, 1)
        .when(midpoint_delta == 0, F.pmod(tenths, 2))
        .otherwise(0)
    )
    return (tenths + increment) / 10.0


def exact_mean(column: str) -> Column:
    """Aggregate an integer column to its mean. Summing as integers makes it independent of row order."""
    return F.sum(column) / F.count(column)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
