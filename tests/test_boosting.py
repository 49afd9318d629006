"""Tests for boosting and hyperparameter search: NumPy parity, consistency and fit counts."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.planted import (
    N_ROWS,
    TARGETS,
    collect_column,
    make_vector_examples,
)
from traitforge.functions.arrays import count_vector
from traitforge.learning import ledger, search
from traitforge.learning.curves import best_round
from traitforge.learning.sampling import downsample_examples
from traitforge.runtime import materialize

IS_LAST_CLASS = (TARGETS == 2).astype(int)


@pytest.fixture(scope="module")
def vectors(spark):
    return make_vector_examples(spark)


@pytest.fixture(scope="module")
def binary(spark):
    return make_vector_examples(spark, IS_LAST_CLASS, n_classes=2)


def margins(model, examples):
    return collect_column(model.with_margin(examples.rows), "margin")


def test_best_round_respects_early_stopping_patience():
    losses = [3.0, 2.0, 2.0, 2.5, 1.0]
    assert [best_round(losses, patience) for patience in (1, 2, 3)] == [2, 2, 5]


def test_downsampling_is_seeded_stratified_and_independent_of_partitioning(vectors):
    def sample_uids(examples, seed):
        return set(collect_column(downsample_examples(examples, 60, seed).rows, "uid"))

    expected = {stratum: size * 60 // N_ROWS for stratum, size in vectors.sizes.items()}
    assert downsample_examples(vectors, 60, seed=1).sizes == expected
    assert sample_uids(vectors, 1) == sample_uids(
        replace(vectors, rows=vectors.rows.repartition(3)), 1
    )
    assert sample_uids(vectors, 1) != sample_uids(vectors, 2)
    assert set(downsample_examples(vectors, 1, seed=1).sizes.values()) == {1}
    assert (
        downsample_examples(vectors, N_ROWS, seed=1)
        is downsample_examples(vectors, None, 1)
        is vectors
    )


def test_searches_run_each_distinct_fit_once_across_restarts(
    binary, tmp_path, monkeypatch
):
    fitted, failing = [], {(2, 2)}

    def fake_fit_and_measure(examples, learner, fold, with_extent):
        if learner in failing:
            raise InterruptedError(f"{failing.pop()} stopped on purpose")
        fitted.append(learner)
        accuracy = 1 - abs(learner[0] - 2) / 10 - abs(learner[1] - 1) / 100
        return {"accuracy": None if fold else accuracy}

    def build_learner(a, b, unused):
        return a, b

    monkeypatch.setattr(search, "fit_and_measure", fake_fit_and_measure)
    search_space = {"a": [1, 2, 3], "b": [0, 2], "unused": [7, 8]}
    with pytest.raises(InterruptedError):
        search.coordinate_search(
            build_learner, search_space, search.FitQueue(binary, str(tmp_path))
        )
    queue = search.FitQueue(binary, str(tmp_path))
    sweeps = search.coordinate_search(build_learner, search_space, queue)
    assert search.best_trial(sweeps[-1]).settings == {"a": 2, "b": 0, "unused": 7}
    assert sorted(fitted) == [(1, 0), (2, 0), (2, 2), (3, 0)]
    assert queue.tally() == {"grown": 1, "reused": 0, "recalled": 3}

    def sample_settings(n_trials, seed):
        trials = search.random_search(
            build_learner, search_space, queue, 2, n_trials, seed
        )
        return {tuple(trial.settings.values()) for trial in trials}

    assert (
        sample_settings(5, seed=1)
        == sample_settings(5, seed=1)
        != sample_settings(5, seed=2)
    )
    assert (len(sample_settings(5, seed=1)), len(sample_settings(99, seed=1))) == (
        5,
        12,
    )
