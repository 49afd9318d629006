"""User mobility features. Input needs ``latitude`` and ``longitude``, both null if unknown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.functions.aggregates import sample_std, value_range

AXES = {"lat": "latitude", "lon": "longitude"}


def extent(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the position count and each coordinate's max, min, range and std per key."""
    agg_funcs = {"max": F.max, "min": F.min, "range": value_range, "std": sample_std}
    return events.groupBy(*keys).agg(
        F.count("latitude").alias("n_positions"),
        *[
            agg_func(column).alias(f"{axis}_{name}")
            for axis, column in AXES.items()
            for name, agg_func in agg_funcs.items()
        ],
    )


def daily_range(events: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Summarize daily coordinate ranges per key: max, mean, std and number of days with data."""
    daily_ranges = events.groupBy(*keys, day).agg(
        *[
            F.when(F.isnotnull(day), value_range(name)).alias(axis)
            for axis, name in AXES.items()
        ]
    )
    agg_funcs = {"max": F.max, "mean": F.avg, "std": sample_std}
    return daily_ranges.groupBy(*keys).agg(
        F.count("lat").alias("n_days"),
        *[
            agg_func(axis).alias(f"{axis}_{name}")
            for axis in AXES
            for name, agg_func in agg_funcs.items()
        ],
    )
