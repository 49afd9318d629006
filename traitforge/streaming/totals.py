"""Streaming aggregations with exact distinct counts, without storing a set of values per key."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.operators.reshape import melt, union_all


def compute_running_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    distinct: Mapping[str, str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_rows``, the ``aggregates`` and the ``distinct`` counts for each key.

    Each (key, value) pair has its own state row, so the values of a hot key are distributed across
    tasks; only first occurrences are counted. The aggregates also receive these first-occurrence
    markers as null-padded rows and must ignore them. No watermark is set, so late rows always count.
    """
    melted_df = melt(events, keys, list(distinct.values())).filter(F.isnotnull("value"))
    distinct_values = _deduplicate_within_batches(melted_df).dropDuplicates()
    first_occurrences = distinct_values.select(
        *keys, F.col("column_name").alias("_first_of")
    )
    return (
        union_all([events, first_occurrences])
        .groupBy(*keys)
        .agg(
            F.count_if(F.isnull("_first_of")).alias("n_rows"),
            *aggregates,
            *[
                F.count_if(F.col("_first_of") == column).alias(alias)
                for alias, column in distinct.items()
            ],
        )
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication alone shuffles every row, sending all duplicates of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
