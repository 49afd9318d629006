"""Cross-fitting and out-of-fold prediction for any learner and fold assignment."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitforge.functions.arrays import argmax
from traitforge.functions.values import typed_literal
from traitforge.learning.base import (
    ALL_FOLDS,
    HOLDOUT_FOLD,
    Examples,
    Learner,
    Models,
    get_passthrough_columns,
)
from traitforge.operators import splits
from traitforge.operators.metrics import class_metrics


@dataclass(frozen=True)
class CrossFit:
    """Fitted per-fold models and the ids of the final models used to score unlabelled rows."""

    examples: Examples
    models: Models
    final_models: tuple[int, ...]

    def out_of_fold(self) -> DataFrame:
        """Return each row's ``probabilities`` and ``mean_label`` (the 1-based predicted class).

        Labelled rows are scored by the model that held out their fold. For unlabelled rows, both
        columns are averaged over the final models.
        """
        df = self.examples.rows
        probabilities = F.col("probabilities")
        model_ids = F.when(
            F.isnull("fold"), _model_ids_literal(self.final_models)
        ).otherwise(F.array("fold"))
        mean_probabilities = [
            F.avg(probabilities[target]) for target in range(self.examples.n_classes)
        ]
        return (
            self.models.score(df.withColumn("models", model_ids))
            .groupBy(*get_passthrough_columns(df))
            .agg(
                F.array(*mean_probabilities).alias("probabilities"),
                F.avg(argmax(probabilities)).alias("mean_label"),
            )
        )

    def report(self) -> DataFrame:
        """Return 'train' and 'validation' metrics for the model of each non-empty fold.

        Rows with fold -1 contain the unweighted mean across folds for each role.
        """
        folds = sorted({fold for fold, _ in self.examples.sizes})
        scored_df = self.models.score(
            self.examples.labelled.withColumn("models", _model_ids_literal(folds))
        )
        role = F.when(F.col("model") == F.col("fold"), "validation").otherwise("train")
        fold_metrics_df = scored_df.groupBy("model", role.alias("role")).agg(
            *class_metrics(F.col("target"), F.col("probabilities"))
        )
        report_df = fold_metrics_df.groupingSets(
            [["role", "model"], ["role"]], "role", "model"
        ).agg(
            F.when(F.grouping("model") == 0, F.sum("n_users")).alias("n_users"),
            *[
                F.avg(metric).alias(metric)
                for metric in ("accuracy", "label_mse", "log_loss")
            ],
        )
        fold = F.coalesce("model", F.lit(ALL_FOLDS)).alias("fold")
        return report_df.select(fold, "*").drop("model")


def cross_fit(
    learner: Learner, examples: Examples, n_folds: int, refit: bool = False
) -> CrossFit:
    """Fit one model per fold.

    If ``refit`` is set, also fit a model on all labelled rows and use it to score unlabelled rows.
    """
    folds = tuple(range(n_folds))
    models = learner.fit(examples, (*folds, ALL_FOLDS) if refit else folds)
    return CrossFit(examples, models, (ALL_FOLDS,) if refit else folds)


def assign_stratified_folds(
    df: DataFrame, key: str, n_folds: int, seed: int | None = splits.SEED
) -> DataFrame:
    """Assign each labelled row a ``fold``, stratified by ``target``."""
    return splits.stratified_folds(df, key, "target", {"fold": n_folds}, seed)


def assign_single_fold(df: DataFrame) -> DataFrame:
    """Assign all labelled rows to the same ``fold``, for training without a holdout."""
    return df.withColumn("fold", F.when(F.isnotnull("target"), 0))


def assign_holdout_split(df: DataFrame, key: str) -> DataFrame:
    """Add the ``role`` and corresponding ``fold`` columns for a 70/30 holdout split."""
    role = F.col("role")
    fold = F.when(role == "holdout", HOLDOUT_FOLD).when(role == "fit", HOLDOUT_FOLD + 1)
    return splits.assign_holdout_roles(df, key, "target").withColumn("fold", fold)


def score_with_model(models: Models, model_id: int, df: DataFrame) -> DataFrame:
    """Score all rows with one model."""
    return models.score(df.withColumn("models", _model_ids_literal([model_id]))).drop(
        "model"
    )


def _model_ids_literal(model_ids: Iterable[int]) -> Column:
    return typed_literal(list(model_ids), "array<int>")
