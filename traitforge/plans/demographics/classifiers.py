"""Jobs that train and evaluate age-group classifiers on installed apps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.arrays import argmax
from traitforge.learning.base import ALL_FOLDS, HOLDOUT_FOLD, Learner
from traitforge.learning.bayes import BernoulliBayes, MultinomialBayes
from traitforge.learning.crossfit import (
    CrossFit,
    cross_fit,
    assign_stratified_folds,
    assign_single_fold,
    score_with_model,
    assign_holdout_split,
)
from traitforge.learning.linear import Hinge, Logistic, Ridge
from traitforge.operators import splits
from traitforge.plans.demographics.examples import (
    N_AGES,
    app_examples,
    users_with_targets,
)
from traitforge.sources.tables import read_table

# Probabilities below this threshold are reported as 0.
MIN_PROBABILITY = 1e-100


@job
def stratified_folds(
    spark: SparkSession, input_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Assign labelled users to shuffled 5-fold and 10-fold splits, stratified by age."""
    users = read_table(spark, input_dir, "age_users").filter(F.isnotnull("age"))
    return splits.stratified_folds(
        users, "uid", "age", {"fold_of_5": 5, "fold_of_10": 10}, seed
    )


@job
def age_logistic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict age probabilities with multinomial logistic regression, using a 30% holdout."""
    scored = _fit_and_score_with_holdout(spark, input_dir, Logistic())
    return scored.select("uid", "age", "role", "probabilities", _label("probabilities"))


@job
def age_linear_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict ages with one-vs-rest linear SVMs, using a 30% holdout."""
    scored = _fit_and_score_with_holdout(spark, input_dir, Hinge()).withColumnRenamed(
        "probabilities", "scores"
    )
    return scored.select("uid", "age", "role", "margins", "scores", _label("margins"))


@job
def age_ridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict ages with ridge regression on +1/-1 targets, using a 30% holdout."""
    scored = _fit_and_score_with_holdout(spark, input_dir, Ridge())
    return scored.select("uid", "age", "role", "margins", _label("margins"))


@job
def age_bernoulli_bayes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict age probabilities with Bernoulli naive Bayes on app presence and absence."""
    return _fit_all_labelled_and_score(spark, input_dir, BernoulliBayes())


@job
def age_multinomial_bayes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict age probabilities with multinomial naive Bayes on app counts."""
    return _fit_all_labelled_and_score(spark, input_dir, MultinomialBayes())


@job
def age_out_of_fold_scores(
    spark: SparkSession,
    input_dir: str,
    learner: Learner = MultinomialBayes(),
    n_folds: int = 5,
    seed: int | None = None,
) -> DataFrame:
    """Score labelled users out of fold, and unlabelled users by averaging all fold models.

    If ``seed`` is None, folds are assigned round-robin in uid order within each age group.
    """
    scores = _run_cross_fit(spark, input_dir, learner, n_folds, seed).out_of_fold()
    return scores.select("uid", "fold", *_probability_columns(), "mean_label")


@job
def age_cross_validation_report(
    spark: SparkSession,
    input_dir: str,
    learner: Learner = MultinomialBayes(),
    n_folds: int = 10,
    seed: int | None = None,
) -> DataFrame:
    """Report a learner's training and validation metrics per fold, with their means as fold -1."""
    return _run_cross_fit(spark, input_dir, learner, n_folds, seed).report()


def _fit_and_score_with_holdout(
    spark: SparkSession, input_dir: str, learner: Learner
) -> DataFrame:
    users = assign_holdout_split(users_with_targets(spark, input_dir), "uid")
    examples = app_examples(users, input_dir, learner.form)
    return score_with_model(
        learner.fit(examples, [HOLDOUT_FOLD]), HOLDOUT_FOLD, examples.rows
    )


def _fit_all_labelled_and_score(
    spark: SparkSession, input_dir: str, learner: Learner
) -> DataFrame:
    users = assign_single_fold(users_with_targets(spark, input_dir))
    examples = app_examples(users, input_dir, learner.form)
    scored = score_with_model(
        learner.fit(examples, [ALL_FOLDS]), ALL_FOLDS, examples.rows
    )
    return scored.select("uid", *_probability_columns(), _label("probabilities"))


def _run_cross_fit(
    spark: SparkSession,
    input_dir: str,
    learner: Learner,
    n_folds: int,
    seed: int | None,
) -> CrossFit:
    users = assign_stratified_folds(
        users_with_targets(spark, input_dir), "uid", n_folds, seed
    )
    return cross_fit(learner, app_examples(users, input_dir, learner.form), n_folds)


def _label(scores_column: str) -> Column:
    return argmax(F.col(scores_column)).alias("label")


def _probability_columns() -> list[Column]:
    probabilities = {
        age: F.col("probabilities")[age - 1] for age in range(1, N_AGES + 1)
    }
    return [
        F.when(p < MIN_PROBABILITY, 0.0).otherwise(p).alias(f"p_{age}")
        for age, p in probabilities.items()
    ]
