"""Jobs that profile each user from their own events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.values import sentinel_to_null
from traitforge.operators import distributions, geo, profiles
from traitforge.operators.reshape import melt
from traitforge.plans.risk.logs import (
    USER_KEYS,
    SPLIT_USER_KEYS,
    Log,
    apply_to_both_logs,
    read_logs,
)
from traitforge.sources.tables import read_table

# Additive smoothing for both row counts: keeps their ratio defined and damps it for small counts.
RATIO_OFFSET = 0.1
HABIT_COLUMNS = ("hour", "device2", "mac1", "ip1_sub", "geo_cell")
AMOUNT_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


@job
def activity_contrast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each user's operation count with their transaction count."""
    return compare_row_counts(*read_logs(spark, input_dir))


@job
def column_fill_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each user's rows, and their non-null and distinct values in every column."""
    return apply_to_both_logs(
        spark,
        input_dir,
        lambda log: profiles.completeness_counts(
            log.rows, SPLIT_USER_KEYS, log.columns.attributes
        ),
    )


@job
def numeric_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each user's days, amounts and balances, including exact median and skewness."""
    return apply_to_both_logs(
        spark,
        input_dir,
        lambda log: profiles.numeric_profile(
            log.rows, SPLIT_USER_KEYS, log.columns.numeric
        ),
    )


@job
def usual_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each user's most frequent hour, device model, non-placeholder MAC, subnet and area."""

    def compute_modes(log: Log) -> DataFrame:
        valid_mac = sentinel_to_null(F.col("mac1"), [log.columns.placeholders["mac1"]])
        events = log.enriched.withColumn("mac1", valid_mac)
        return profiles.most_frequent(events, USER_KEYS, HABIT_COLUMNS)

    return apply_to_both_logs(spark, input_dir, compute_modes)


@job
def amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact quantiles of amounts and balances per split, to compare the splits."""
    transactions = read_table(spark, input_dir, "transaction_log")
    amounts = melt(transactions, ["split"], ["trans_amt", "bal"], value_type="bigint")
    group_keys = ["split", "column_name"]
    return distributions.exact_quantiles(amounts, group_keys, "value", AMOUNT_QUANTILES)


@job
def geo_extent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the geographic extent of each user's locations."""
    return apply_to_both_logs(
        spark, input_dir, lambda log: geo.extent(log.enriched, USER_KEYS)
    )


@job
def geo_daily_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's daily movement range and its variation across days."""
    return apply_to_both_logs(
        spark, input_dir, lambda log: geo.daily_range(log.enriched, USER_KEYS, "day_no")
    )


def compare_row_counts(operations: Log, transactions: Log) -> DataFrame:
    """Return both row counts per user, their difference and ratio; null if a log lacks the user."""
    op_counts, trans_counts = (
        log.rows.groupBy("uid").agg(F.count("*").alias(f"{log.columns.prefix}_rows"))
        for log in (operations, transactions)
    )
    op_rows = F.col("op_rows")
    trans_rows = F.col("trans_rows")
    ratio = (op_rows + RATIO_OFFSET) / (trans_rows + RATIO_OFFSET)
    joined = op_counts.join(trans_counts, "uid", "full")
    return joined.withColumns({"row_diff": op_rows - trans_rows, "row_ratio": ratio})
