"""Approximate statistics in bounded memory, for exploring columns where exact ones are expensive.

Sketches are built map-side and then merged, so a hot value costs only one sketch per task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.operators.reshape import melt


def approx_distinct_users(
    df: DataFrame,
    user: str,
    links: Sequence[str],
    scope: Sequence[str] = (),
    precision: int = 14,
) -> DataFrame:
    """Compute the exact ``n_rows`` and the HyperLogLog estimate ``approx_users`` per link value.

    The standard error is about 1.04 / sqrt(2 ** precision), and small counts are exact.
    """
    long_df = melt(df, [*scope, user], links, "link", "link_value").filter(
        F.isnotnull("link_value")
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(user, precision))
    return long_df.groupBy(*scope, "link", "link_value").agg(
        F.count("*").alias("n_rows"),
        F.least(estimate, F.count("*")).alias("approx_users"),
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``n_values`` and the named approximate quantiles per key and integer column. Each
    estimate is a value from the group, with a relative rank error of at most ``rank_error``.
    """
    long_df = melt(df, keys, columns, value_type="bigint").filter(F.isnotnull("value"))
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return long_df.groupBy(*keys, "column_name").agg(
        F.count("*").alias("n_values"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )


def frequent_values(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Find all values that make up at least ``support`` of their column's non-null rows.

    Values below half of ``support`` are never returned. The sketch tracks enough items to keep
    the error of each frequency estimate within a quarter of ``support``.
    """
    long_df = melt(df, [], columns).filter(F.isnotnull("value"))
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(16 / support)
    sketches = long_df.groupBy("column_name").agg(
        F.count("*").alias("n_filled"),
        F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked})").alias("top"),
    )
    return (
        sketches.select("*", F.inline("top").alias("frequent_value", "approx_rows"))
        .filter(F.col("approx_rows") >= 0.75 * support * F.col("n_filled"))
        .select("column_name", "frequent_value", "n_filled", "approx_rows")
    )
