"""Per-user column profiles: counts, distinct counts, modes and distributions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.aggregates import total
from traitforge.operators import distributions
from traitforge.operators.categories import value_sort_keys
from traitforge.operators.dealing import Dealt
from traitforge.operators.reshape import column_name_at, melt, posexplode_columns
from traitforge.operators.skew import SkewedFrame

# An event log, optionally pre-partitioned by some or all of the keys to avoid a shuffle.
Events = DataFrame | Dealt


def completeness_counts(
    events: Events, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, non-null ``n_filled`` and exact ``n_distinct`` per key and column."""
    agg_exprs = [
        F.sum("n").alias("n_rows"),
        total(F.when(F.isnotnull("value"), F.col("n"))).alias("n_filled"),
        F.count("value").alias("n_distinct"),
    ]
    return _aggregate_value_counts(events, keys, columns, ["column_name"], agg_exprs)


def distinct_counts(
    events: Events, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with each column's exact distinct count as ``<column>_nunique``."""
    agg_exprs = [
        F.expr(f"count(if(position = {position}, value, NULL)) AS {column}_nunique")
        for position, column in enumerate(columns)
    ]
    return _aggregate_value_counts(events, keys, columns, [], agg_exprs)


def most_frequent(
    events: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the mode as a string per key and column, omitting all-null groups.

    Ties are broken by the smallest value.
    """
    frequency = F.when(F.isnotnull("value"), F.col("n"))
    mode = F.min(
        F.when(frequency > 0, F.struct(-frequency, *value_sort_keys(events, columns)))
    )
    agg_exprs = [
        mode["value"].alias("usual_value"),
        F.max(frequency).alias("n_rows"),
        (F.max(frequency) / F.sum(frequency)).alias("share"),
    ]
    return _aggregate_value_counts(
        events, keys, columns, ["column_name"], agg_exprs
    ).filter("n_rows > 0")


def numeric_profile(
    events: Events, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute counts, min, max, sum, mean, exact median, std and skewness per key and column.

    Non-hot keys are shuffled once. Only the values of hot keys are range-partitioned.
    """
    events_df = events.rows if isinstance(events, Dealt) else events
    common_type = events_df.select(F.coalesce(*columns, F.lit(0).cast("long"))).dtypes[
        0
    ][1]
    group_keys = [*keys, "column_name"]
    agg_exprs = [
        F.sum("n").alias("n_values"),
        F.count("value").alias("n_distinct"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        total(F.col("value") * F.col("n")).alias("sum_value"),
        distributions.mean().alias("mean_value"),
        distributions.quantile(0.5).alias("median_value"),
        distributions.std().alias("std_value"),
        distributions.skewness().alias("skew_value"),
    ]

    def summarize(df: DataFrame, few_values: bool = True) -> DataFrame:
        long_df = melt(df, keys, columns, value_type=common_type)
        histogram = distributions.cumulative_histogram(
            long_df, group_keys, few_values=few_values
        )
        return histogram.groupBy(*group_keys).agg(*agg_exprs)

    summarize_hot_keys = partial(summarize, few_values=False)
    if isinstance(events, Dealt):
        return events.per_key(summarize, summarize_hot_keys)
    return SkewedFrame(events, keys).per_key(
        summarize, summarize_hot_keys, len(columns)
    )


def _aggregate_value_counts(
    events: Events,
    keys: Sequence[str],
    columns: Sequence[str],
    extra_keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Count rows per key, ``column_name`` and ``value`` as ``n``, then apply ``agg_exprs``.

    Values are never collected into a set, so there is no limit on per-user cardinality.
    """

    def summarize(df: DataFrame) -> DataFrame:
        return (
            df.select(*keys, posexplode_columns(columns).alias("position", "value"))
            .groupBy(*keys, "position", "value")
            .agg(F.count("*").alias("n"))
            .withColumn("column_name", column_name_at(F.col("position"), columns))
            .groupBy(*keys, *extra_keys)
            .agg(*agg_exprs)
        )

    if isinstance(events, Dealt):
        return events.per_key(summarize)
    return SkewedFrame(events, keys).per_key(summarize, cells_per_row=len(columns))
