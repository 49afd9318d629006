"""Aggregates whose edge cases differ from Spark's defaults."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def value_range(value: Column | str) -> Column:
    """Return the maximum minus the minimum."""
    return F.max(value) - F.min(value)


def sample_std(value: Column | str) -> Column:
    """Return the sample standard deviation.

    The result is null for fewer than two values and exactly 0 if all values are equal.
    """
    all_equal = (F.count(value) > 1) & (F.max(value) == F.min(value))
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean, ignoring null values and their weights."""
    return F.sum(value.cast("double") * weight) / F.sum(
        F.when(value.isNotNull(), weight)
    )
