"""Ranks and running totals over groups of any size, up to a whole table.

A plain window function processes each group in a single task. To avoid this, rows are first
range-partitioned by sort order. Windows run within each partition, and only one subtotal per
partition and group is combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traitforge.runtime import materialize


def running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum ``cum_<name>`` and a group total ``total_<name>`` per measure.

    Both are computed per ``by`` group, with null treated as its own group. ``order_by`` should
    be unique within each group, and measures must not be null.
    """
    partitioned = rows.repartitionByRange(*by, *order_by)
    df = materialize(
        partitioned.withColumns(
            {"_group": F.struct(F.lit(0), *by), "_range": F.spark_partition_id()}
        )
    )
    subtotals = df.groupBy("_group", "_range").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_group",
        "_range",
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in measures],
    )
    partition_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    cum_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_partitions = len(df.inputFiles())
    if n_partitions > 1:
        # Hash partitioning on the range ID would give some tasks several ranges and others none.
        df, offsets = (
            side.repartitionById(n_partitions, "_range") for side in (df, offsets)
        )
    return df.join(offsets, ["_group", "_range"]).select(
        *rows.columns,
        *[
            (F.zeroifnull(f"_before_{name}") + F.sum(measure).over(cum_window)).alias(
                f"cum_{name}"
            )
            for name, measure in measures.items()
        ],
        *[f"total_{name}" for name in measures],
    )


def rank_rows(
    rows: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` (the 1-based row number within each group) and ``group_size``."""
    ranked_df = running_totals(rows, order_by, {"ranked": F.lit(1)}, by)
    return ranked_df.withColumnsRenamed(
        {"cum_ranked": "rank", "total_ranked": "group_size"}
    )
