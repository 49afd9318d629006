"""Build training examples for the risk models from the input tables."""

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.learning.base import Examples
from traitforge.learning.curves import round_score
from traitforge.operators.features import FEATURES, FeatureTable
from traitforge.operators.splits import add_class_weights
from traitforge.plans.risk.columns import OPERATION_COLUMNS, TRANSACTION_COLUMNS
from traitforge.plans.risk.logs import Log, read_logs
from traitforge.sources.tables import validate_table_schemas, read_table

FeatureBuilder = Callable[[DataFrame, Log, Log], FeatureTable]


def read_users_with_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate all input schemas, then read ``risk_users`` and add a ``target`` column.

    ``target`` equals ``tag`` when the tag is 0 or 1, and is null otherwise.
    """
    validate_table_schemas(
        spark,
        input_dir,
        OPERATION_COLUMNS.table,
        TRANSACTION_COLUMNS.table,
        "risk_users",
    )
    tag = F.col("tag")
    users = read_table(spark, input_dir, "risk_users")
    return users.withColumn("target", F.when(tag.isin(0, 1), tag))


def with_balanced_weights(users: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the two classes, or is 1 if only one is present."""
    weighted_df = add_class_weights(users, "target").drop("class_size")
    return weighted_df.withColumn(
        "weight", F.coalesce(F.nullifzero("weight"), F.lit(1.0))
    )


def build_examples(
    users: DataFrame, input_dir: str, build_features: FeatureBuilder
) -> Examples:
    """Build examples with the given feature builder; ``users`` must have ``target`` and ``fold``."""
    return as_examples(build_features(users, *read_logs(users.sparkSession, input_dir)))


def as_examples(feature_table: FeatureTable) -> Examples:
    return Examples.store(
        with_vectors(feature_table), n_classes=2, n_features=len(feature_table.names)
    )


def with_vectors(feature_table: FeatureTable) -> DataFrame:
    return feature_table.rows.withColumn(FEATURES, array_to_vector(FEATURES))


def with_score(predictions: DataFrame) -> DataFrame:
    """Add a ``score`` column with the predicted probability of fraud."""
    return predictions.withColumn("score", round_score(F.col("probabilities")[1]))
