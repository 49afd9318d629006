"""Jobs that analyse the labels and screen features before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.values import collapse_rare
from traitforge.operators import categories, metrics, profiles, splits
from traitforge.operators.reshape import melt
from traitforge.plans.risk.columns import OPERATION_COLUMNS
from traitforge.plans.risk.logs import (
    USER_KEYS,
    Log,
    apply_to_both_logs,
    read_labelled_users,
)
from traitforge.runtime import materialize, create_small_table
from traitforge.sources.tables import read_table


@job
def class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weight labelled users so that the rare fraud class and the rest have equal total weight."""
    return splits.add_class_weights(
        read_labelled_users(spark, input_dir).select("uid", "tag"), "tag"
    )


@job
def feature_screening(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each operation column's per-user distinct count as a univariate risk score."""
    columns = OPERATION_COLUMNS.attributes
    operations = read_table(spark, input_dir, OPERATION_COLUMNS.table)
    counts = profiles.distinct_counts(operations, USER_KEYS, columns).toDF(
        "uid", *columns
    )
    users = materialize(
        read_labelled_users(spark, input_dir).join(counts, "uid", "left").fillna(0)
    )
    scores = melt(users, ["uid", "tag"], columns, value="score", value_type="bigint")
    feature_metrics = metrics.ranking_metrics(scores, "uid", "tag", by=["column_name"])
    # Return one row per column, even when there are no labelled users.
    column_names = create_small_table(
        spark, [(column,) for column in columns], "column_name string"
    )
    return column_names.join(feature_metrics, "column_name", "left")


@job
def top_value_tag_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the user fraud rate for each top-k value and for all rarer values combined.

    A rate that differs from the rare-value bucket's indicates a top-value feature worth keeping.
    """
    tags = read_labelled_users(spark, input_dir).select("uid", "tag")

    def compute_tag_rates(log: Log) -> DataFrame:
        k_by_column = log.columns.top_k
        top_values = categories.kept_values(
            categories.top_k(log.enriched, k_by_column), k_by_column
        )
        collapsed = log.enriched.withColumns(
            {
                column: collapse_rare(F.col(column), values)
                for column, values in top_values.items()
            }
        )
        buckets = (
            melt(collapsed, USER_KEYS, list(top_values), value="bucket")
            .distinct()
            .join(tags, "uid")
        )
        return buckets.groupBy("column_name", "bucket").agg(
            F.count("*").alias("n_users"), F.avg("tag").alias("tag_rate")
        )

    return apply_to_both_logs(spark, input_dir, compute_tag_rates)
