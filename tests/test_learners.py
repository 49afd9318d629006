"""Tests for learners against closed-form solutions, optimality conditions and synthetic signals."""

import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.planted import (
    COUNTS,
    FOLDS,
    N_CLASSES,
    N_ROWS,
    N_TOKENS,
    ONE_HOT,
    TARGETS,
    make_bag_examples,
    collect_column,
    make_vector_examples,
)
from traitforge.functions.arrays import count_vector
from traitforge.learning import mllib
from traitforge.learning.bayes import BernoulliBayes, MultinomialBayes
from traitforge.learning.crossfit import cross_fit, score_with_model
from traitforge.learning.mllib import MllibLearner, network

COUNTS_WITH_INTERCEPT = np.c_[COUNTS, np.ones(N_ROWS)]
PENALTY_MATRIX = np.diag([1.0] * N_TOKENS + [0.0])


@pytest.fixture(scope="module")
def bags(spark):
    return make_bag_examples(spark)


@pytest.fixture(scope="module")
def vectors(spark):
    return make_vector_examples(spark)


def recover_fitted_weights(learner, examples, held_out_folds):
    """Recover the weights of the model trained without fold 0 from its margins."""
    margins = collect_column(
        score_with_model(learner.fit(examples, held_out_folds), 0, examples.rows),
        "margins",
    )
    return np.linalg.lstsq(COUNTS_WITH_INTERCEPT, margins)[0]


@pytest.mark.parametrize("learner", [MultinomialBayes(), BernoulliBayes()])
def test_out_of_fold_scores_have_no_label_leakage(spark, bags, learner):
    relabelled = make_bag_examples(spark, np.where(FOLDS == 0, 2, TARGETS))
    before, after = (
        collect_column(cross_fit(learner, examples, 2).out_of_fold(), "probabilities")
        for examples in (bags, relabelled)
    )
    assert after[FOLDS == 0] == pytest.approx(before[FOLDS == 0])
    assert (after[FOLDS == 1] == [0, 0, 1]).all()


def test_network_beats_majority_class_baseline(vectors):
    scores_df = cross_fit(network([6]), vectors, 2).out_of_fold()
    assert (
        collect_column(scores_df, "mean_label") - 1 == TARGETS
    ).mean() > ONE_HOT.mean(axis=0).max()


def test_early_stopping_prevents_overfitting_to_random_labels(vectors):
    random_label = F.pmod(F.xxhash64("features"), F.lit(N_CLASSES)).cast("int")
    examples = replace(vectors, rows=vectors.rows.withColumn("target", random_label))

    def compute_held_out_loss(patience):
        models = network([20], patience=patience).fit(examples, [0])
        scored_df = score_with_model(models, 0, examples.rows.filter("fold = 0"))
        return scored_df.selectExpr(
            "-avg(ln(greatest(probabilities[target], 1e-15)))"
        ).first()[0]

    assert (
        compute_held_out_loss(4) < 1.2 * np.log(N_CLASSES) < compute_held_out_loss(None)
    )


def test_restart_fits_only_missing_models(vectors, tmp_path, monkeypatch):
    fitted_folds = []
    original_fit_without = MllibLearner._fit_without

    def spy_fit_without(learner, examples, fold):
        fitted_folds.append(fold)
        return original_fit_without(learner, examples, fold)

    def fit_and_score(tolerance, held_out_folds):
        models = network([2], tolerance).fit(
            vectors.with_ledger(str(tmp_path)), held_out_folds
        )
        return collect_column(
            score_with_model(models, 0, vectors.rows), "probabilities"
        ).tolist()

    monkeypatch.setattr(MllibLearner, "_fit_without", spy_fit_without)
    assert fit_and_score(0.01, [0]) == fit_and_score(0.01, [0, 1]) and fitted_folds == [
        0,
        1,
    ]
    fit_and_score(0.1, [0])
    assert fitted_folds == [0, 1, 0]


def test_network_respects_max_fit_rows_and_scores_all_rows(vectors, monkeypatch):
    row_counts = []
    original_training_table = mllib.training_table

    def spy_training_table(df, n_values):
        row_counts.append(df.count())
        return original_training_table(df, n_values)

    monkeypatch.setattr(mllib, "training_table", spy_training_table)
    scores_df = cross_fit(network([2], 0.1, max_fit_rows=40), vectors, 2).out_of_fold()
    assert (
        scores_df.count() == N_ROWS
        and len(row_counts) == 1
        and 30 < row_counts[0] <= 40
    )


@pytest.mark.parametrize(
    ("learner", "kind"),
    [
        (network([2]), "vectors"),
        (BernoulliBayes(), "bags"),
    ],
)
def test_learners_return_valid_probabilities_with_empty_training_set(
    request, learner, kind
):
    examples = request.getfixturevalue(kind)
    single_fold = replace(examples, rows=examples.rows.withColumn("fold", F.lit(0)))
    probabilities = collect_column(
        cross_fit(learner, single_fold, 1).out_of_fold(), "probabilities"
    )
    assert probabilities.shape == (N_ROWS, N_CLASSES) and probabilities.min() > 0
    assert probabilities.sum(axis=1) == pytest.approx(1)
