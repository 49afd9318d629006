"""Event-level jobs: data quality checks on the logs and enrichment with derived columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.aggregates import total
from traitforge.functions.geohash import is_geohash
from traitforge.functions.text import leading_token
from traitforge.functions.times import hour_of_day
from traitforge.operators.dictionaries import translate
from traitforge.plans.risk.columns import (
    OPERATION_VALUE_LINKS,
    OPERATION_COLUMNS,
    TRANSACTION_COLUMNS,
)
from traitforge.plans.risk.logs import (
    SPLIT_USER_KEYS,
    Log,
    apply_to_both_logs,
    read_log,
)
from traitforge.runtime import materialize
from traitforge.sources.tables import validate_table_schemas, read_table

EVENT_COLUMNS = ("uid", "split", "day_no", "time_of_day")
UNKNOWN_VERSION = "-1"


@job
def risk_input_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report data quality metrics for each log and split.

    Counts duplicate rows, users missing from ``risk_users``, users with no events, null days, and
    invalid times and geohashes. Fails if a declared column is missing or has the wrong type.
    """
    validate_table_schemas(
        spark,
        input_dir,
        OPERATION_COLUMNS.table,
        TRANSACTION_COLUMNS.table,
        "risk_users",
    )
    users = read_table(spark, input_dir, "risk_users")
    return apply_to_both_logs(
        spark, input_dir, lambda log: _audit_user_coverage(log.rows, users)
    )


@job
def operation_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each operation with its hour, day part, location, brand, major version and flags."""
    major_version = F.coalesce(
        leading_token(F.col("app_version"), "."), F.lit(UNKNOWN_VERSION)
    )
    return read_log(spark, input_dir, OPERATION_COLUMNS).enriched.select(
        *_enriched_columns(),
        major_version.alias("major_version"),
        *OPERATION_COLUMNS.flags,
    )


@job
def transaction_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each transaction with its hour, day part, location, brand and flags."""
    enriched_df = read_log(spark, input_dir, TRANSACTION_COLUMNS).enriched
    return enriched_df.select(*_enriched_columns(), *TRANSACTION_COLUMNS.flags)


@job
def operation_value_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each operation with the distinct user counts of its device and network values."""
    log = read_log(spark, input_dir, OPERATION_COLUMNS)
    popularity = materialize(build_popularity_dictionary(log, OPERATION_VALUE_LINKS))
    events = log.rows.select(*EVENT_COLUMNS, *OPERATION_VALUE_LINKS)
    return attach_popularity(events, popularity, OPERATION_VALUE_LINKS)


def build_popularity_dictionary(log: Log, links: Sequence[str]) -> DataFrame:
    """Build a lookup table of distinct user counts per value and split, for ``translate``."""
    renames = {"link": "column_name", "value_users": "entry", "value_rows": "n_rows"}
    return log.graph(links).popularity().withColumnsRenamed(renames)


def attach_popularity(
    events: DataFrame, popularity: DataFrame, links: Sequence[str]
) -> DataFrame:
    """Replace each link column with its distinct user count, ``<link>_users``.

    ``popularity`` is the materialized output of ``build_popularity_dictionary``.
    """
    return translate(
        events, popularity, {link: f"{link}_users" for link in links}, ["split"]
    )


def _enriched_columns() -> list:
    derived_columns = ("day_part", "latitude", "longitude", "geo_cell", "brand")
    return [
        *EVENT_COLUMNS,
        "geo_code",
        F.col("hour").alias("hour_no"),
        *derived_columns,
    ]


def _audit_user_coverage(events: DataFrame, users: DataFrame) -> DataFrame:
    error_conditions = {
        "n_no_day": F.isnull("day_no"),
        "n_bad_time": hour_of_day(F.col("time_of_day")).isNull(),
        "n_bad_geo": ~is_geohash(F.col("geo_code")),
    }
    row_counts = events.groupBy(*events.columns).agg(F.count("*").alias("n"))
    user_stats = row_counts.groupBy(*SPLIT_USER_KEYS).agg(
        F.sum("n").alias("user_rows"),
        F.count("*").alias("distinct_rows"),
        *[
            F.sum(F.when(condition, F.col("n"))).alias(name)
            for name, condition in error_conditions.items()
        ],
    )
    listed_users = users.select(*SPLIT_USER_KEYS, F.lit(True).alias("is_listed"))
    return (
        user_stats.join(listed_users, SPLIT_USER_KEYS, "full")
        .groupBy("split")
        .agg(
            total("user_rows").alias("n_rows"),
            F.count("user_rows").alias("n_users"),
            total(F.col("user_rows") - F.col("distinct_rows")).alias("n_repeats"),
            F.count_if(F.isnull("is_listed")).alias("n_unlisted_users"),
            F.count_if(F.isnull("user_rows")).alias("n_silent_users"),
            *[total(name).alias(name) for name in error_conditions],
        )
        .filter("n_rows > 0")
    )
