"""Numeric scaling and categorical encoding. Fit and transform are separate so splits can share a fit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.values import finite, min_max_scale
from traitforge.operators.categories import value_counts, value_sort_keys
from traitforge.operators.ordering import rank_rows
from traitforge.runtime import materialize

Ranges = dict[str, tuple[float | None, float | None]]


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return the minimum and maximum finite value of each column."""
    finite_values = {column: finite(F.col(column).cast("double")) for column in columns}
    range_exprs = [
        F.array(F.min(x), F.max(x)).alias(column) for column, x in finite_values.items()
    ]
    return {
        column: tuple(bounds)
        for column, bounds in df.agg(*range_exprs).first().asDict().items()
    }


def minmax_scale(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Scale columns so their fitted ``ranges`` map to [0, 1]; a constant column becomes 0."""

    def scale_column(column: str) -> Column:
        low, high = (F.lit(bound).cast("double") for bound in ranges[column])
        return min_max_scale(finite(F.col(column)), low, high)

    return df.withColumns({column: scale_column(column) for column in ranges})


def profile_scaled_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, sum and population variance of each min-max scaled column, plus
    ``relative_sum``, the sum min-max scaled across columns.
    """
    stat_exprs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("n_values"),
            F.sum(column).alias("scaled_sum"),
            F.var_pop(column).alias("scaled_variance"),
        )
        for column in columns
    ]
    summary = minmax_scale(df, fit_ranges(df, columns)).agg(
        F.array(*stat_exprs).alias("all")
    )
    sums = F.col("all.scaled_sum")
    relative_sum = min_max_scale(
        F.col("scaled_sum"), F.array_min(sums), F.array_max(sums)
    )
    return (
        summary.select("all", F.inline("all"))
        .withColumn("relative_sum", relative_sum)
        .drop("all")
    )


def fit_ordinal_encoding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table for ``translate`` that maps each column's sorted values to 0-based codes."""
    ranked = rank_rows(
        value_counts(df, columns), value_sort_keys(df, columns), ["column_name"]
    )
    code = (F.col("rank") - 1).cast("int")
    return materialize(
        ranked.select("column_name", "value", code.alias("entry"), "n_rows")
    )
