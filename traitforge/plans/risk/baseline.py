"""Baseline risk features: per-user activity timing, event counts and distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.operators import categories, profiles
from traitforge.operators.categories import ValueLists
from traitforge.operators.features import FEATURES, FeatureTable, safe_name
from traitforge.plans.risk.columns import ACCOUNT_IDS, DEVICE_IDS, DEVICE_LINKS
from traitforge.plans.risk.logs import SPLIT_USER_KEYS, Log, read_logs
from traitforge.runtime import resolve_output_folder
from traitforge.sources.store import save_json
from traitforge.sources.tables import read_table

MISSING_FILL_VALUE = -1.0
COUNTED_CATEGORIES = ("channel", "trans_type2", "market_type")
DISTINCT_COUNTS = {
    "operation": (
        *("mode_code", "os", "app_version", "device1", "device2", *DEVICE_IDS, "mac2"),
        *("ip1", "ip2", "ip1_sub", "ip2_sub", "wifi", "geo_code"),
    ),
    "transaction": (
        *("channel", "trans_type1", "trans_type2", "market_type"),
        *(
            "merchant",
            "code1",
            "code2",
            "market_code",
            *ACCOUNT_IDS,
            *DEVICE_LINKS,
            "geo_code",
        ),
    ),
}


@job
def risk_baseline_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one row per user in ``risk_users`` with activity, distinct and category counts.

    Uses both logs. Also saves ``category_lists``, which maps each index of the ``*_counts`` arrays
    to its category.
    """
    operations, transactions = read_logs(spark, input_dir)
    category_lists = fit_category_lists(transactions.rows)
    save_json(
        spark,
        category_lists,
        f"{resolve_output_folder(spark, output_dir)}/category_lists",
    )
    users = read_table(spark, input_dir, "risk_users")
    return add_baseline_features(users, operations, transactions, category_lists)


def fit_category_lists(transactions: DataFrame) -> ValueLists:
    return categories.fit_categories(transactions, COUNTED_CATEGORIES)


def add_baseline_features(
    users: DataFrame, operations: Log, transactions: Log, lists: ValueLists
) -> DataFrame:
    """Left-join the features to ``users``; a log's features are null for users absent from it."""
    feature_blocks = [
        _operation_activity(operations),
        _distinct_counts(operations),
        _transaction_activity(transactions, lists),
        _distinct_counts(transactions),
    ]
    joined_df = users
    for block in feature_blocks:
        joined_df = joined_df.join(block, SPLIT_USER_KEYS, "left")
    array_columns = [_counts_column_name(column) for column in lists]
    scalar_columns = [
        name
        for name in joined_df.columns
        if name not in (*users.columns, *array_columns)
    ]
    return joined_df.select(*users.columns, *scalar_columns, *array_columns)


def baseline_table(
    users: DataFrame,
    operations: Log,
    transactions: Log,
    lists: ValueLists | None = None,
) -> FeatureTable:
    """Assemble the baseline features as model input, filling nulls with ``MISSING_FILL_VALUE``."""
    if lists is None:
        lists = fit_category_lists(transactions.rows)
    features_df = add_baseline_features(users, operations, transactions, lists)
    feature_names = features_df.columns[len(users.columns) : -len(lists)]
    arrays = [F.array(*feature_names)]
    for column, values in lists.items():
        arrays.append(
            F.coalesce(
                _counts_column_name(column), F.array_repeat(F.lit(None), len(values))
            )
        )
        feature_names += [f"trans_{column}_is_{safe_name(value)}" for value in values]
    features = F.transform(
        F.concat(*arrays), lambda value: F.coalesce(value, F.lit(MISSING_FILL_VALUE))
    )
    return FeatureTable(
        features_df.select(*users.columns, features.alias(FEATURES)), feature_names
    )


def _operation_activity(operations: Log) -> DataFrame:
    aggregations = {"max": F.max, "min": F.min, "mean": F.avg}
    mode = F.col("mode_code")
    success = F.col("success")
    return operations.enriched.groupBy(*SPLIT_USER_KEYS).agg(
        *[
            agg_func("day_no").alias(f"op_day_{name}")
            for name, agg_func in aggregations.items()
        ],
        *[
            agg_func("hour").alias(f"op_hour_{name}")
            for name, agg_func in aggregations.items()
        ],
        F.count(mode).alias("op_cnt"),
        F.count(F.when(success == 0, mode)).alias("op_fail_cnt"),
        F.count(F.when(success == 1, mode)).alias("op_success_cnt"),
    )


def _transaction_activity(transactions: Log, lists: ValueLists) -> DataFrame:
    has_day = F.isnotnull("day_no")
    count_exprs = [
        categories.counts_per_category(F.col(name), values, has_day).alias(
            _counts_column_name(name)
        )
        for name, values in lists.items()
    ]
    grouped_by_user = transactions.rows.groupBy(*SPLIT_USER_KEYS)
    return grouped_by_user.agg(F.count("channel").alias("trans_cnt"), *count_exprs)


def _distinct_counts(log: Log) -> DataFrame:
    columns = DISTINCT_COUNTS[log.columns.name]
    counts = profiles.distinct_counts(log.rows, SPLIT_USER_KEYS, columns)
    feature_names = [f"{log.columns.prefix}_{column}_nunique" for column in columns]
    return counts.toDF(*SPLIT_USER_KEYS, *feature_names)


def _counts_column_name(column: str) -> str:
    return f"trans_{column}_counts"
