"""Read and enrich the two payment logs, and apply the same transformation to both."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.functions import geohash
from traitforge.functions.text import leading_token
from traitforge.functions.times import day_part, hour_of_day
from traitforge.functions.values import equals_flag
from traitforge.operators.dealing import Buckets, Dealt
from traitforge.operators.links import LinkGraph
from traitforge.operators.reshape import union_with_source
from traitforge.plans.risk.columns import (
    OPERATION_COLUMNS,
    TRANSACTION_COLUMNS,
    LogColumns,
)
from traitforge.runtime import parallel_map
from traitforge.sources.tables import read_table

USER_KEYS = ["uid"]
SPLIT_USER_KEYS = ["split", "uid"]


@dataclass(frozen=True)
class Log:
    """A log's rows and column roles, with an optional copy bucketed by user in ``by_user``."""

    rows: DataFrame
    columns: LogColumns
    by_user: Dealt | None = None

    @cached_property
    def enriched(self) -> DataFrame:
        """The rows with hour, day part, coordinates, geohash cell, brand and placeholder flags."""
        geo_code = F.col("geo_code")
        derived = {
            "hour": hour_of_day(F.col("time_of_day")),
            "latitude": geohash.latitude(geo_code),
            "longitude": geohash.longitude(geo_code),
            "geo_cell": geohash.truncate_geohash(geo_code),
            "brand": leading_token(F.col("device2"), " "),
        }
        for flag, (column, value) in zip(
            self.columns.flags, self.columns.placeholders.items()
        ):
            derived[flag] = equals_flag(F.col(column), value)
        return self.rows.withColumns(derived).withColumn(
            "day_part", day_part(F.col("hour"))
        )

    def per_user(self, aggregate: Callable[["Log"], DataFrame]) -> DataFrame:
        """Apply an aggregation that returns few rows per user. Requires ``by_user`` to be set."""
        return self.by_user.per_key(lambda df: aggregate(Log(df, self.columns)))

    def graph(self, links: Iterable[str]) -> LinkGraph:
        """Build the user-value graph over the ``links`` columns, scoped by train/test split."""
        return LinkGraph(
            self.rows, tuple(links), user="uid", scope=["split"], by_user=self.by_user
        )


def read_log(spark: SparkSession, input_dir: str, columns: LogColumns) -> Log:
    return Log(read_table(spark, input_dir, columns.table), columns)


def read_logs(spark: SparkSession, input_dir: str) -> list[Log]:
    """Read the operation log and the transaction log, in that order."""
    return [
        read_log(spark, input_dir, columns)
        for columns in (OPERATION_COLUMNS, TRANSACTION_COLUMNS)
    ]


def bucket_logs_by_user(logs: Sequence[Log], keys: Sequence[str]) -> list[Log]:
    """Bucket all logs identically, so that per-user features share one shuffle per log."""
    spark = logs[0].rows.sparkSession
    cell_counts = parallel_map(
        spark, lambda log: log.rows.count() * len(log.rows.columns), logs
    )
    buckets = Buckets.sized(spark, keys, max(cell_counts))
    return parallel_map(
        spark,
        lambda log: replace(log, by_user=Dealt.of(log.rows, buckets).stored()),
        logs,
    )


def apply_to_both_logs(
    spark: SparkSession, input_dir: str, transform: Callable[[Log], DataFrame]
) -> DataFrame:
    """Transform both logs in parallel and union the results, with the source in ``log_name``."""
    logs = read_logs(spark, input_dir)
    results = parallel_map(spark, transform, logs)
    return union_with_source(
        {log.columns.name: df for log, df in zip(logs, results)}, "log_name"
    )


def read_labelled_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the users labelled as fraudulent (tag 1) or legitimate (tag 0)."""
    return read_table(spark, input_dir, "risk_users").filter(F.col("tag").isin(0, 1))
