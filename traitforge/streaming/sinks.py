"""Streaming sinks that write each micro-batch to a stored table exactly once.

The checkpoint is stored in the table's folder. Spark may replay the last micro-batch after a
restart, so the table's last committed batch ID determines whether to write or skip it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from traitforge.sources.incremental import AppendTable, KeyedTable
from traitforge.sources.store import ROWS


def upsert_stream(aggregated_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Process all available input, upserting the aggregates updated by each micro-batch."""
    _run_query(aggregated_df, "update", table, table.upsert)
    return table.current()


def append_stream(
    stream_df: DataFrame,
    table: AppendTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Process all available input, applying ``transform`` to each micro-batch before appending it."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append({ROWS: transform(batch_df)}, batch_id)

    _run_query(stream_df, "append", table, append_batch)
    return table.appended()


def _run_query(
    stream_df: DataFrame,
    mode: str,
    table: AppendTable,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.progress(default=-1):
            write_batch(batch_df, batch_id)
        else:
            # Spark commits a micro-batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_if_new)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{table.folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
