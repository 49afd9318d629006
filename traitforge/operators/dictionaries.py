"""Map the values of multiple columns through a single stored lookup table."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitforge.operators.reshape import melt
from traitforge.operators.skew import skew_aware_lookup
from traitforge.runtime import (
    broadcast_threshold,
    collect_bounded,
    fits_broadcast,
    materialize,
)


def translate(
    df: DataFrame,
    lookup_df: DataFrame,
    outputs: Mapping[str, str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their lookup entries. ``outputs`` maps input to output column names.

    ``lookup_df`` has the ``scope`` columns, ``column_name``, ``value`` (string), ``entry`` and,
    optionally, ``n_rows``, the number of rows in ``df`` with that value.
    Null and unmatched values map to null.

    Columns whose combined entries fit the broadcast threshold use broadcast joins. The rest
    share a single join to avoid one shuffle per column.
    """
    broadcast_cols = _columns_within_threshold(lookup_df, list(outputs))
    shuffle_outputs = {
        column: output
        for column, output in outputs.items()
        if column not in broadcast_cols
    }
    passthrough_cols = [column for column in df.columns if column not in outputs]
    df = df.withColumns({column: F.col(column).cast("string") for column in outputs})
    for column in broadcast_cols:
        entries = lookup_df.filter(F.col("column_name") == column).select(
            *scope, F.col("value").alias(column), F.col("entry").alias(outputs[column])
        )
        df = df.join(F.broadcast(entries), [*scope, column], "left")
    if shuffle_outputs:
        df = _translate_in_long_form(
            df.drop(*broadcast_cols), lookup_df, shuffle_outputs, scope
        )
    return df.select(*passthrough_cols, *outputs.values())


def _columns_within_threshold(lookup_df: DataFrame, columns: list[str]) -> list[str]:
    if fits_broadcast(lookup_df):
        return columns
    row_bytes = F.octet_length("value") + 8 * len(lookup_df.columns)
    grouped = lookup_df.filter(F.col("column_name").isin(columns)).groupBy(
        "column_name"
    )
    sizes = dict(
        collect_bounded(grouped.agg(F.sum(row_bytes)), len(columns), "columns")
    )
    sorted_cols = sorted(columns, key=lambda column: sizes.get(column, 0))
    cumulative_sizes = accumulate(sizes.get(column, 0) for column in sorted_cols)
    threshold = broadcast_threshold(lookup_df.sparkSession)
    return [
        column
        for column, size in zip(sorted_cols, cumulative_sizes)
        if size <= threshold
    ]


def _translate_in_long_form(
    df: DataFrame,
    lookup_df: DataFrame,
    outputs: Mapping[str, str],
    scope: Sequence[str],
) -> DataFrame:
    # Materialize the generated row IDs so they stay stable across task retries.
    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    melted = melt(indexed, ["_row", *scope], list(outputs)).filter(F.isnotnull("value"))
    joined = skew_aware_lookup(
        melted, lookup_df, [*scope, "column_name", "value"], load="n_rows"
    )
    entries = joined.groupBy("_row").agg(
        *[
            F.max(F.when(F.col("column_name") == column, F.col("entry"))).alias(output)
            for column, output in outputs.items()
        ]
    )
    return indexed.join(entries, "_row", "left")
