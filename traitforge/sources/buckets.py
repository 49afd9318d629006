"""Read and write bucketed Parquet so joins and aggregations on the bucket keys avoid a shuffle.

Spark supports bucketing only for catalog tables, so each read or write temporarily registers the
folder as an external table. Dropping that table does not delete the data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def default_buckets(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at Spark's maximum bucket count."""
    conf_keys = "spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets"
    return min(int(spark.conf.get(key)) for key in conf_keys)


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int, compact: bool = False
) -> None:
    """Write bucketed Parquet to a new folder. Each task writes one file per non-empty bucket.

    ``compact`` uses zstd compression and sorts by key. Keeping rows with the same key adjacent
    also improves compression in downstream shuffles.
    """
    writer = df.write.bucketBy(n_buckets, *keys)
    if compact:
        writer = writer.sortBy(*keys).option("compression", "zstd")
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read bucketed Parquet. ``keys`` and ``n_buckets`` must match those used to write it."""
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet"
            f" CLUSTERED BY (`{'`, `'.join(keys)}`) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        # Drop the table qualifier from the columns, or a union of these tables loses its bucketing.
        return spark.table(table_name).toDF(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
