"""Exact distribution statistics, computed from one row per group and distinct value.

Spark's exact median and mode hold all distinct values of a group in a single task's memory.
Here they are plain aggregates over a cumulative histogram, which can be distributed across any
number of tasks. Apply this module's aggregates to the output of ``cumulative_histogram``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traitforge.operators.ordering import running_totals

# Skewness below this magnitude is treated as floating-point error in a symmetric distribution.
SKEW_NOISE = 1e-7


def cumulative_histogram(
    df: DataFrame,
    by: Sequence[str],
    value_col: str = "value",
    weight_col: str | None = None,
    few_values: bool = False,
) -> DataFrame:
    """Return the count ``n`` per group and ``value``, with ``cum_n``, ``total_n`` and ``total_sum``.

    Rows are weighted by ``weight_col``. Null values get weight 0, which preserves all-null groups.
    Set ``few_values`` to save a shuffle when each group's cardinality is bounded.
    """
    weight = F.when(F.isnull(value_col), 0).otherwise(
        F.col(weight_col) if weight_col else 1
    )
    histogram = df.groupBy(*by, F.col(value_col).alias("value")).agg(
        F.sum(weight).alias("n")
    )
    weighted_value = F.zeroifnull(F.col("value").cast("double") * F.col("n"))
    if not few_values:
        return running_totals(
            histogram, ["value"], {"n": F.col("n"), "sum": weighted_value}, by
        )
    running_window = Window.partitionBy(*by).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.select(
        "*",
        F.sum("n").over(running_window).alias("cum_n"),
        F.sum("n").over(full_window).alias("total_n"),
        F.sum(weighted_value).over(full_window).alias("total_sum"),
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with the named, linearly interpolated quantiles of ``value_col``."""
    histogram = cumulative_histogram(df, by, value_col)
    return histogram.groupBy(*by).agg(
        *[
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )


def quantile(probability: float) -> Column:
    """Return the linearly interpolated quantile; 0.5 gives the median."""
    position = (F.col("total_n") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("cum_n") > index, F.col("value"))).cast("double")
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def mode() -> Column:
    """Return the most frequent value, choosing the smallest on ties."""
    return F.min(F.struct(-F.col("n"), F.col("value")))["value"]


def mean() -> Column:
    """Return the mean, or null if the group has no values."""
    return F.max(F.try_divide("total_sum", "total_n"))


def std() -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    n = F.sum("n")
    stddev = F.when(F.count("value") == 1, 0.0).otherwise(
        F.sqrt(_central_moment(2) * n / (n - 1))
    )
    return F.when(n >= 2, stddev)


def skewness() -> Column:
    """Return the bias-corrected sample skewness: null for fewer than three values, 0 if all are equal."""
    n = F.sum("n").cast("double")
    skew = F.try_divide(
        _central_moment(3) * F.sqrt(n * (n - 1)),
        F.pow(_central_moment(2), 1.5) * (n - 2),
    )
    is_skewed = (F.count("value") > 1) & (F.abs(skew) >= SKEW_NOISE)
    return F.when(n >= 3, F.when(is_skewed, skew).otherwise(0.0))


def _central_moment(order: int) -> Column:
    deviation = F.col("value") - F.try_divide("total_sum", "total_n")
    return F.try_divide(F.sum(F.col("n") * F.pow(deviation, order)), F.sum("n"))
