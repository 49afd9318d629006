"""Jobs for category counts and top-k encoding of high-cardinality columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.values import typed_literal
from traitforge.operators import categories
from traitforge.operators.categories import ValueLists
from traitforge.operators.features import FeatureTable, pivot_features
from traitforge.operators.reshape import union_with_source
from traitforge.plans.risk.columns import OPERATION_COLUMNS, TRANSACTION_COLUMNS
from traitforge.plans.risk.logs import USER_KEYS, Log, apply_to_both_logs, read_logs
from traitforge.runtime import parallel_map, materialize, resolve_output_folder
from traitforge.sources.store import save_json, save_table


@job
def category_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's events per hour, day part, category and placeholder flag.

    Also saves ``category_pivot``: one row per user and one column per category, with null where
    the user has no events in that category.
    """
    counts = materialize(apply_to_both_logs(spark, input_dir, count_categories))
    log_specs = OPERATION_COLUMNS, TRANSACTION_COLUMNS
    prefixes = typed_literal(
        {spec.name: f"{spec.prefix}_" for spec in log_specs}, "map<string,string>"
    )
    attributes = [
        f"{spec.prefix}_{name}"
        for spec in log_specs
        for name in spec.histogram_attributes
    ]
    prefixed_counts = counts.withColumn(
        "attribute", F.concat(prefixes[F.col("log_name")], "attribute")
    )
    wide_df = pivot_categories(prefixed_counts, attributes).wide("bigint")
    save_table(wide_df, f"{resolve_output_folder(spark, output_dir)}/category_pivot")
    return counts


@job
def category_histogram_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the distribution of each user's events across the categories of each attribute."""
    return apply_to_both_logs(
        spark,
        input_dir,
        lambda log: categories.histogram_stats(count_categories(log), USER_KEYS),
    )


@job
def top_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the top 20% of values by frequency for each high-cardinality column."""
    top_df = apply_to_both_logs(
        spark,
        input_dir,
        lambda log: categories.top_fraction(log.rows, log.columns.high_cardinality),
    )
    return top_df.withColumnsRenamed({"rank": "value_rank", "value": "top_value"})


@job
def shared_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the devices, networks and accounts that occur in both the training and test splits."""
    shared_df = apply_to_both_logs(
        spark,
        input_dir,
        lambda log: categories.shared_values(log.rows, log.columns.overlap_links),
    )
    return shared_df.withColumnRenamed("value", "shared_value")


@job
def shared_top_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the most frequent values in the test split that also occur in the training split."""
    top_df = apply_to_both_logs(
        spark,
        input_dir,
        lambda log: categories.shared_top_k(log.rows, log.columns.shared_top_k),
    )
    renames = {"rank": "value_rank", "value": "top_value", "n_rows": "test_rows"}
    return top_df.withColumnsRenamed(renames)


@job
def topk_encoding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode users as event counts for each column's top-k values, plus one for all other values.

    Also saves ``kept_values``, which maps each index of ``kept_counts`` to its value.
    """
    return _encode_logs(spark, input_dir, output_dir, _fit_top_values)


@job
def shared_topk_encoding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode training and test users with the same top-k values, chosen from those in both splits.

    Also saves ``kept_values``, which maps each index of ``kept_counts`` to its value.
    """
    return _encode_logs(spark, input_dir, output_dir, fit_shared_top_values)


def count_categories(log: Log) -> DataFrame:
    return categories.category_counts(
        log.enriched, USER_KEYS, log.columns.histogram_attributes
    )


def pivot_categories(
    counts: DataFrame, attributes: Sequence[str], num_partitions: int | None = None
) -> FeatureTable:
    """Pivot materialized category counts into one feature per observed category."""
    observed = categories.observed_categories(counts, attributes)
    pivot_values = [
        (attribute, value) for attribute, values in observed.items() for value in values
    ]
    partitioned_df = categories.repartition_by_key(counts, USER_KEYS, num_partitions)
    return pivot_features(
        partitioned_df,
        USER_KEYS,
        ["attribute", "category"],
        pivot_values,
        {"n_rows": "{}_is_{}"},
    )


def fit_shared_top_values(log: Log) -> ValueLists:
    k_by_column = log.columns.shared_top_k
    return categories.kept_values(
        categories.shared_top_k(log.rows, k_by_column), k_by_column
    )


def _fit_top_values(log: Log) -> ValueLists:
    k_by_column = log.columns.top_k
    return categories.kept_values(
        categories.top_k(log.enriched, k_by_column), k_by_column
    )


def _encode_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    fit_vocabulary: Callable[[Log], ValueLists],
) -> DataFrame:
    logs = {log.columns.name: log for log in read_logs(spark, input_dir)}
    vocabularies = dict(zip(logs, parallel_map(spark, fit_vocabulary, logs.values())))
    save_json(
        spark, vocabularies, f"{resolve_output_folder(spark, output_dir)}/kept_values"
    )
    encoded_by_log = {
        name: categories.topk_encoding(log.enriched, USER_KEYS, vocabularies[name])
        for name, log in logs.items()
    }
    return union_with_source(encoded_by_log, "log_name")
