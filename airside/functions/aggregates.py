"""Aggregate functions with well-defined results for empty and constant groups."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def is_non_constant(value: Column | str) -> Column:
    """Return whether a column has at least two distinct non-null values.

    Compares min and max because merging partial variances can give a constant column a variance
    slightly above 0.
    """
    return coalesce(F.min(value) < F.max(value), lit(False))


def sum_of_squares(value: Column | str) -> Column:
    """Return the sum of squared deviations from the mean, exactly 0 for a constant or empty column."""
    return when(is_non_constant(value), var_pop(value) * count(value)).otherwise(0.0)


def deviation(value: Column | str) -> Column:
    """Return the population standard deviation, exactly 0 for a constant or empty column."""
    return when(is_non_constant(value), stddev_pop(value)).otherwise(0.0)


def z_score_over(value: Column, window: WindowSpec) -> Column:
    """Return the z-score over a window using the population standard deviation, or 0 if all values are equal."""
    z_score = try_divide(
        value - avg(value).over(window), stddev_pop(value).over(window)
    )
    return when(F.min(value).over(window) < F.max(value).over(window), z_score).when(
        value.isNotNull(), 0.0
    )
