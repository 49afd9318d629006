"""Streaming sources for input tables: incoming files, or a stored table replayed in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from traitforge.sources.deliveries import split_into_batches
from traitforge.sources.schemas import TABLE_SCHEMAS
from traitforge.sources.store import Version, get_or_build_stage
from traitforge.sources.tables import read_table


def read_parquet_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_table_as_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    staging_dir: str,
    n_batches: int = 3,
    order_by: str | None = None,
) -> DataFrame:
    """Replay all rows of a stored table as a stream, for a backfill or a test run.

    The table is copied to ``staging_dir`` once, in enough files for about ``n_batches`` batches,
    so a restart reads the same files. With ``order_by``, files arrive in the order of that column.
    """
    source_df = read_table(spark, input_dir, table_name)

    def write_replay_files(version: Version) -> None:
        if order_by:
            for batch_df in split_into_batches(source_df, order_by, n_batches):
                batch_df.write.parquet(version.path(), mode="append")
        else:
            rows_per_file = math.ceil(source_df.count() / n_batches)
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                version.path()
            )

    path = get_or_build_stage(spark, staging_dir, write_replay_files).path()
    n_files = len(
        spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path).inputFiles()
    )
    return read_parquet_stream(spark, path, table_name, max(1, n_files // n_batches))
